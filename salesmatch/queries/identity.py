"""Named identity-resolution queries over a folder of Parquet tables.

Each query takes ``(spark, folder)``, where ``folder`` holds
``consumer_records.parquet`` and ``partner_records.parquet``.  Queries
whose job exports a stage write it as headed CSV under the session's
shared work folder.

Beside the queries is DuckDB SQL stating the same results with the plain
theta joins (no substring keys), over the same tables registered as views.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage, work_folder
from salesmatch.operators import matching, normalize
from salesmatch.operators.one_to_one import one_to_one
from salesmatch.operators.persons import master_persons
from salesmatch.plans.identity import STAGES, IdentityExports, cluster_records, run_identity_resolution
from salesmatch.sources.csv_files import column_profile, read_exported_csv
from salesmatch.sources.tables import read_table
from salesmatch.sources.writers import write_csv

# ---------------------------------------------------------------- DuckDB statements

CONSUMER_LONG_FORM_SQL = """
SELECT id AS omni_id, 'email' AS id_type, sha256(trim(email)) AS id_value FROM consumer_records
UNION ALL SELECT id, 'name', lower(name) FROM consumer_records
UNION ALL SELECT id, 'address', lower(address) FROM consumer_records
UNION ALL SELECT id, 'phone', phone_number FROM consumer_records
"""


def _json(text: str, key: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN json_extract_string({text}, '$.{key}') END"


PARTNER_FLAT_SQL = f"""
SELECT id AS account_id, email,
       {_json('name', 'first_name')} AS first_name, {_json('name', 'last_name')} AS last_name,
       {_json('address', 'address1')} AS address1, {_json('address', 'city')} AS city,
       {_json('address', 'state')} AS state, {_json('address', 'zip')} AS zip,
       phone_number AS cell_phone
FROM partner_records
"""


def _phone_digits_sql(ph: str) -> str:
    return (f"CASE WHEN length({ph}) = 10 AND NOT regexp_matches({ph}, '[^0-9]') THEN {ph} "
            f"ELSE coalesce(regexp_replace("
            f"nullif(regexp_extract({ph}, '[0-9]{{3}}[-.)][0-9]{{3}}[-.][0-9]{{4}}'), ''), "
            f"'[^0-9]', '', 'g'), regexp_replace({ph}, '[^0-9]', '', 'g')) END")


def _standardized_sql(table: str, id_alias: str) -> str:
    return f"""
WITH f AS (
  SELECT id, email,
         lower(trim({_json('name', 'first_name')})) AS fn, lower(trim({_json('name', 'last_name')})) AS ln,
         {_json('address', 'address1')} AS a1, {_json('address', 'city')} AS city,
         {_json('address', 'state')} AS state, {_json('address', 'zip')} AS zip, phone_number AS ph
  FROM {table})
SELECT id AS {id_alias},
       sha256(trim(email)) AS email,
       CASE WHEN NOT regexp_matches(fn, '[^a-z]') THEN fn ELSE string_split_regex(fn, '[^a-z]')[1] END AS first_name,
       CASE WHEN NOT regexp_matches(ln, '[^a-z]') THEN ln ELSE string_split_regex(ln, '[^a-z]')[2] END AS last_name,
       regexp_replace(lower(trim(a1)), '[^a-z0-9]', '', 'g') AS address1,
       lower(trim(city)) AS city, lower(trim(state)) AS state, substr(lower(trim(zip)), 1, 5) AS zip,
       {_phone_digits_sql('ph')} AS cell_phone
FROM f
"""


STANDARDIZED_PARTNERS_SQL = _standardized_sql("partner_records", "partner_id")
NORMALIZED_NAMES_SQL = f"SELECT partner_id, first_name, last_name FROM ({STANDARDIZED_PARTNERS_SQL})"
NORMALIZED_ADDRESSES_SQL = f"SELECT partner_id, address1, city, state, zip FROM ({STANDARDIZED_PARTNERS_SQL})"
NORMALIZED_PHONES_SQL = f"""
SELECT id AS partner_id, phone_number AS phone, {_phone_digits_sql('phone_number')} AS cell_phone
FROM partner_records
"""

CONSUMER_KEYS_SQL = f"""
SELECT id AS omni_id, sha256(trim(email)) AS email,
       {_json('lower(name)', 'first_name')} AS first_name, {_json('lower(name)', 'last_name')} AS last_name,
       replace({_json('lower(address)', 'address1')}, ' ', '') AS address1,
       {_json('lower(address)', 'city')} AS city, {_json('lower(address)', 'state')} AS state,
       {_json('lower(address)', 'zip')} AS zip, phone_number AS cell_phone
FROM consumer_records
"""


def _rule_sql(consumers: str, partners: str, rule: str) -> str:
    cond = {
        "email": "c.email = p.email AND c.email <> sha256('')",
        "name": "c.first_name = p.first_name AND c.last_name = p.last_name "
                "AND c.first_name <> '' AND c.last_name <> ''",
        "address": "c.address1 <> '' AND contains(p.address1, c.address1) "
                   "AND ((c.city = p.city AND c.state = p.state) OR c.zip = p.zip)",
        "phone": "trim(c.cell_phone) <> '' AND p.cell_phone <> '' AND contains(p.cell_phone, c.cell_phone)",
    }[rule]
    return (f"SELECT c.omni_id, p.partner_id, '{rule}' AS match_type "
            f"FROM ({consumers}) c JOIN ({partners}) p ON {cond}")


def _pairs_sql(consumers: str, partners: str, rules=matching.RULES) -> str:
    return "\nUNION ALL\n".join(_rule_sql(consumers, partners, r) for r in rules)


EMAIL_PAIRS_SQL = _pairs_sql(CONSUMER_KEYS_SQL, STANDARDIZED_PARTNERS_SQL, ["email"])
NAME_PAIRS_SQL = _pairs_sql(CONSUMER_KEYS_SQL, STANDARDIZED_PARTNERS_SQL, ["name"])
ADDRESS_PAIRS_SQL = _pairs_sql(CONSUMER_KEYS_SQL, STANDARDIZED_PARTNERS_SQL, ["address"])
PHONE_PAIRS_SQL = _pairs_sql(CONSUMER_KEYS_SQL, STANDARDIZED_PARTNERS_SQL, ["phone"])
ALL_RULE_PAIRS_SQL = _pairs_sql(CONSUMER_KEYS_SQL, STANDARDIZED_PARTNERS_SQL)
SYMMETRIC_PAIRS_SQL = _pairs_sql(_standardized_sql("consumer_records", "omni_id"), STANDARDIZED_PARTNERS_SQL)


def _detail_sql(pairs: str) -> str:
    return (f"SELECT omni_id, partner_id, array_to_string(list_sort(list(match_type)), ',') AS match_elements "
            f"FROM ({pairs}) GROUP BY omni_id, partner_id")


def _overlap_sql(detail: str) -> str:
    return (f"SELECT match_elements, CAST(count(DISTINCT omni_id) AS BIGINT) AS omni_id_count, "
            f"CAST(count(DISTINCT partner_id) AS BIGINT) AS partner_id_count FROM ({detail}) GROUP BY match_elements")


MATCH_DETAIL_SQL = _detail_sql(ALL_RULE_PAIRS_SQL)
OVERLAP_SQL = _overlap_sql(MATCH_DETAIL_SQL)
ADDRESS_OVERLAP_SQL = _overlap_sql(_detail_sql(ADDRESS_PAIRS_SQL))
SELF_ADDRESS_DETAIL_SQL = _detail_sql(
    _pairs_sql(CONSUMER_KEYS_SQL, _standardized_sql("consumer_records", "partner_id"), ["address"])
)
MATCH_CLUSTERS_SQL = f"""
WITH RECURSIVE
  links AS (SELECT DISTINCT 'c:' || omni_id AS a, 'p:' || partner_id AS b FROM ({ALL_RULE_PAIRS_SQL})),
  edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
  reach(node, label) AS (
    SELECT a, a FROM edges
    UNION
    SELECT e.b, r.label FROM reach r JOIN edges e ON r.node = e.a)
SELECT CASE WHEN node LIKE 'c:%' THEN 'consumer' ELSE 'partner' END AS side,
       substr(node, 3) AS record_id,
       min(label) AS cluster_id
FROM reach GROUP BY node
"""

UNMATCHED_CONSUMERS_SQL = f"""
SELECT DISTINCT id AS omni_id FROM consumer_records
WHERE id NOT IN (SELECT omni_id FROM ({ALL_RULE_PAIRS_SQL}))
"""

MASTER_PERSONS_SQL = f"""
WITH clusters AS MATERIALIZED (SELECT * FROM ({MATCH_CLUSTERS_SQL})),
records AS (SELECT 'consumer' AS side, * FROM consumer_records UNION ALL BY NAME SELECT 'partner' AS side, * FROM partner_records),
persons AS (SELECT coalesce(cluster_id, records.side[1] || ':' || id) AS person_id, phone_number, name, address, email
            FROM records LEFT JOIN clusters ON records.side = clusters.side AND id = record_id),
fields AS (SELECT person_id, 'phone_number' AS field, phone_number AS value FROM persons
           UNION ALL SELECT person_id, 'email', email FROM persons
           UNION ALL SELECT person_id, 'name', CASE WHEN json_valid(name) AND json_type(name) = 'OBJECT' THEN name END FROM persons
           UNION ALL SELECT person_id, 'address', CASE WHEN json_valid(address) AND json_type(address) = 'OBJECT' THEN address END FROM persons),
best AS (SELECT person_id, field, value FROM fields WHERE trim(value) <> '' GROUP BY person_id, field, value
         QUALIFY row_number() OVER (PARTITION BY person_id, field ORDER BY count(*) DESC, value) = 1),
counts AS (SELECT person_id, count(*) AS record_count FROM persons GROUP BY 1)
SELECT person_id, record_count, max(value) FILTER (field = 'phone_number') AS phone_number, max(value) FILTER (field = 'name') AS name,
       max(value) FILTER (field = 'address') AS address, max(value) FILTER (field = 'email') AS email
FROM counts LEFT JOIN best USING (person_id) GROUP BY ALL
"""

# ---------------------------------------------------------------- queries


def _consumers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "consumer_records")


def _partners(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "partner_records")


def _exported(spark: SparkSession, df: DataFrame, stage: str) -> DataFrame:
    df = cut_lineage(df, stage)  # computed once for the export and the caller
    write_csv(df, work_folder(spark, f"{stage}_csv"))
    return df


def identity_long_form(spark: SparkSession, folder: str) -> DataFrame:
    """Four identifier rows per consumer record, exported as headed CSV."""
    return _exported(spark, normalize.long_form(_consumers(spark, folder)), "consumer_long_form")


def identity_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Partner records with their JSON fields flattened, exported as headed CSV."""
    return _exported(spark, normalize.flatten(_partners(spark, folder)), "partner_flat")


def identity_normalize_name(spark: SparkSession, folder: str) -> DataFrame:
    """Partner first and last names as lower-case letter tokens for name matching."""
    return normalize.normalize_name(_partners(spark, folder))


def identity_normalize_address(spark: SparkSession, folder: str) -> DataFrame:
    """Partner street reduced to a-z0-9, trimmed lower-case city and state, 5-character zip."""
    return normalize.normalize_address(_partners(spark, folder))


def identity_normalize_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Partner phones reduced to digits for phone matching."""
    return normalize.normalize_phone(_partners(spark, folder))


def identity_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised partner records, exported as headed CSV."""
    return _exported(spark, normalize.standardize(_partners(spark, folder)), "partner_standardized")


def _one_sided(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return normalize.consumer_keys(_consumers(spark, folder)), normalize.standardize(_partners(spark, folder))


def identity_match_email(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer and partner records whose trimmed emails hash alike."""
    return matching.match_email(*_one_sided(spark, folder))


def identity_match_name(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer and partner records whose first and last names agree after normalisation."""
    return matching.match_name(*_one_sided(spark, folder))


def identity_match_address(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer and partner records whose streets nest and whose city and state, or zip, agree."""
    return matching.match_address(*_one_sided(spark, folder))


def identity_match_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer and partner records where the consumer phone occurs in the partner's digit phone."""
    return matching.match_phone(*_one_sided(spark, folder))


def _all_pairs(spark: SparkSession, folder: str, together: bool = False) -> DataFrame:
    return matching.match(*_one_sided(spark, folder), rules=matching.RULES, together=together)


def identity_match(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of all four rules, exported as headed CSV."""
    return _exported(spark, _all_pairs(spark, folder), "match_pairs")


def identity_match_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Matched rules per id pair, exported as headed CSV."""
    return _exported(spark, matching.match_detail(_all_pairs(spark, folder, together=True)), "match_detail")


def identity_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct consumers and partners per rule combination, exported as headed CSV."""
    detail = matching.match_detail(_all_pairs(spark, folder, together=True))
    return _exported(spark, matching.overlap(detail), "overlap")


def identity_overlap_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The overlap report with HyperLogLog++ distinct counts."""
    return matching.overlap(matching.match_detail(_all_pairs(spark, folder, together=True)), approximate=True)


def identity_resolution_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job on the address rule, exporting six stages; returns the overlap report."""
    exports = IdentityExports(work_folder(spark, "identity_run"))
    return run_identity_resolution(spark, _consumers(spark, folder), _partners(spark, folder), exports)


def identity_self_match(spark: SparkSession, folder: str) -> DataFrame:
    """Likely duplicates within the consumer feed: consumers matched to themselves on address."""
    consumers = _consumers(spark, folder)
    pairs = matching.match(normalize.consumer_keys(consumers), normalize.standardize(consumers), ["address"], together=True)
    return matching.match_detail(pairs)


def identity_match_symmetric(spark: SparkSession, folder: str) -> DataFrame:
    """All four rules with both feeds standardised the same way."""
    consumers = normalize.standardize(_consumers(spark, folder), id_alias="omni_id")
    return matching.match(consumers, normalize.standardize(_partners(spark, folder)))


def identity_unmatched_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer ids no partner record matches under any rule."""
    matched, _, _ = matching.matched_keys(*_one_sided(spark, folder))
    return matching.unmatched(_consumers(spark, folder), matched)


def identity_match_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer and partner ids grouped into persons by chains of matches."""
    return cluster_records(*_one_sided(spark, folder))


def identity_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    """Each consumer with at most one partner record and each partner with at most one consumer."""
    return one_to_one(_all_pairs(spark, folder, together=True))


def identity_master_persons(spark: SparkSession, folder: str) -> DataFrame:
    """One record per person from both feeds, with each person's most frequent phone, name, address and email."""
    clusters = identity_match_clusters(spark, folder)
    return master_persons(_consumers(spark, folder), _partners(spark, folder), clusters)


def identity_export_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The identity job's six exports read back, with each column's rows, NULLs, empty strings and characters."""
    exports = IdentityExports(work_folder(spark, "identity_run"))
    run_identity_resolution(spark, _consumers(spark, folder), _partners(spark, folder), exports)
    profiles = [column_profile(read_exported_csv(spark, exports.path(stage))).select(F.lit(stage).alias("export"), "*") for stage in STAGES]
    return reduce(DataFrame.unionByName, profiles)
