"""Command line for the scheduled jobs.

    python -m salesmatch nightly-batch --landing PATH --table NAME --table-path PATH --out FOLDER
                                       [--jdbc-url URL --jdbc-table daily_sale --jdbc-mode append
                                        --jdbc-user USER --jdbc-password-env VAR]
    python -m salesmatch identity-run --consumers PATH --partners PATH --out FOLDER [--rules address,email]
    python -m salesmatch daily-stream --source FOLDER --table NAME --root FOLDER [--continuous]

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and other settings come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from salesmatch.plans.identity import IdentityExports, run_identity_resolution
from salesmatch.plans.sales import JdbcTarget, ReportOutputs, run_nightly_batch
from salesmatch.sources.writers import write_csv
from salesmatch.streaming.daily import start_daily_totals_stream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m salesmatch")
    sub = p.add_subparsers(dest="job", required=True)

    n = sub.add_parser("nightly-batch", help="clean landed CSV files into the stored table, then run the reports")
    n.add_argument("--landing", required=True)
    n.add_argument("--table", required=True)
    n.add_argument("--table-path", required=True)
    n.add_argument("--out", required=True, help="folder for the colour, feature and ranking outputs")
    n.add_argument("--ranking-table", default="customer_quantity_ranking")
    n.add_argument("--jdbc-url")
    n.add_argument("--jdbc-table", default="daily_sale")
    n.add_argument("--jdbc-mode", default="append")
    n.add_argument("--jdbc-user")
    n.add_argument("--jdbc-password-env", help="name of the environment variable holding the password")
    n.add_argument("--jdbc-driver")

    i = sub.add_parser("identity-run", help="standardise, match and report the overlap of two person feeds")
    i.add_argument("--consumers", required=True)
    i.add_argument("--partners", required=True)
    i.add_argument("--out", required=True)
    i.add_argument("--rules", default="address")

    s = sub.add_parser("daily-stream", help="keep daily totals current from arriving invoice files")
    s.add_argument("--source", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--root", required=True, help="folder for the result snapshots and the checkpoint")
    s.add_argument("--max-files-per-trigger", type=int)
    s.add_argument("--continuous", action="store_true", help="keep polling instead of stopping when caught up")
    return p


def _jdbc(args) -> JdbcTarget | None:
    if not args.jdbc_url:
        return None
    props = {}
    if args.jdbc_user:
        props["user"] = args.jdbc_user
    if args.jdbc_password_env:
        props["password"] = os.environ[args.jdbc_password_env]
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    return JdbcTarget(args.jdbc_url, args.jdbc_table, args.jdbc_mode, props)


def main(argv: list[str] | None = None) -> int:
    """Run one job from command-line arguments; returns the exit status."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"salesmatch-{args.job}").getOrCreate()
    if args.job == "nightly-batch":
        out = args.out.rstrip("/")
        outputs = ReportOutputs(
            colour_totals_path=f"{out}/country_color_totals",
            features_path=f"{out}/retail_features",
            ranking_table=args.ranking_table,
            ranking_path=f"{out}/{args.ranking_table}",
            daily_target=_jdbc(args),
        )
        run_nightly_batch(spark, args.landing, args.table, args.table_path, outputs).show(truncate=False)
    elif args.job == "identity-run":
        partners = spark.read.parquet(args.partners)
        consumers = spark.read.parquet(args.consumers)
        rules = [r for r in args.rules.split(",") if r]
        report = run_identity_resolution(spark, consumers, partners, IdentityExports(args.out), rules)
        write_csv(report, f"{args.out.rstrip('/')}/overlap")
        report.show(truncate=False)
    else:
        root = args.root.rstrip("/")
        query = start_daily_totals_stream(
            spark, args.source, args.table, f"{root}/table", f"{root}/checkpoint",
            args.max_files_per_trigger, available_now=not args.continuous,
        )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
