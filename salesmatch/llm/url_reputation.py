"""URL filtering by rules and by the reputation of hosts, with DataFrame functions only.

A host's reputation is its share of bad pages among those with a known
outcome.  Most hosts have few, so shares are shrunk by empirical Bayes: a
beta-binomial prior takes its mean from the level above (all pages, suffix,
registered domain, host) and its weight from how much the groups of a level
really differ.  A host is blocked only if its share is above the limit with
high certainty, that is, if the lower bound of its posterior is.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage

#: Host and path prefixes with a fixed verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Prior weights, in pages, that a level can have.
WEIGHTS = (1.0, 10_000.0)
#: Standard deviations from the posterior mean to its lower bound: 95 % certainty.
CERTAINTY = 1.645


def _after_scheme(url: str) -> Column:
    return F.when(F.contains(F.col(url), F.lit("://")), F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise("")


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)


def path_of(url: str) -> Column:
    """What stands between the host and the next ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _rule(rules: Mapping[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        own = (F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))
        fits.append(F.when(own & F.startswith(F.col("path"), F.lit(slash + path)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _weight(groups: DataFrame, mean: float) -> float:
    """Pages that the prior counts as, from the spread of the groups' shares beyond chance."""
    spread, pages, squares, count = groups.agg(
        F.sum(F.col("n") * (F.col("bad") / F.col("n") - mean) ** 2), F.sum("n"), F.sum(F.col("n") * F.col("n")), F.count("*")).first()
    if not pages or count < 2 or not 0 < mean < 1:
        return WEIGHTS[1]
    chance = mean * (1 - mean)
    beyond = (spread - chance * (count - 1)) / (chance * (pages - squares / pages - (count - 1)) or 1)
    return min(WEIGHTS[1], max(WEIGHTS[0], 1 / beyond - 1)) if beyond > 0 else WEIGHTS[1]


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages per host, from rows ``(host, bad)`` with ``bad`` 0 or 1.

    Returns ``host``, ``n``, ``bad``, ``share`` (posterior mean) and ``low`` (its
    lower bound).  Rows with a null host or outcome don't count.
    """
    hosts = outcomes.where("host is not null and bad is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum("bad").alias("bad"))
    names = F.split("host", r"\.")
    hosts = cut_lineage(hosts.select("host", "n", "bad", F.array_join(F.slice(names, F.greatest(F.lit(1), F.size(names) - 1), 2), ".").alias("domain"),
                                     F.element_at(names, -1).alias("suffix")), "host_outcomes")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    pages, bad = suffixes.agg(F.sum("n"), F.sum("bad")).first()
    mean = bad / pages if pages else 0.5

    def shrunk(groups: DataFrame, prior: Column | str) -> Column:
        weight = _weight(groups, mean)
        return (F.col("bad") + (F.col(prior) if isinstance(prior, str) else prior) * weight) / (F.col("n") + weight)

    suffixes = suffixes.select("suffix", shrunk(suffixes, F.lit(mean)).alias("suffix_share"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(domains, "suffix_share").alias("domain_share"))
    weight = _weight(hosts, mean)
    out = hosts.join(domains, "domain").withColumn("share", shrunk(hosts, "domain_share"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + weight + 1))
    return out.select("host", "n", "bad", "share", F.greatest(F.lit(0.0), F.col("share") - CERTAINTY * deviation).alias("low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Mapping[str, str] = RULES, limit: float = 0.5) -> DataFrame:
    """Allow or block every page: by the longest fitting rule, else by its host's reputation.

    ``pages`` needs ``page_id`` and ``url``, ``outcomes`` has ``host`` and ``bad``.  A rule
    ``host/path`` fits the host and its subdomains if the url's path starts with ``/path``.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``,
    and the host's ``share`` and ``low``, null if no page of it has an outcome.

    A null url, or one without ``://``, has an empty host and path.  Hosts without
    outcomes are allowed.  Repeated rows give repeated results.
    """
    known = host_reputation(outcomes).select("host", "share", "low")
    judged = pages.select("page_id", F.coalesce(host_of("url"), F.lit("")).alias("host"), F.coalesce(path_of("url"), F.lit("")).alias("path"))
    judged = judged.withColumn("rule", _rule(rules)).join(known, "host", "left")
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    by_host = F.when(F.col("low") > limit, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], by_host).alias("verdict"), "share", "low")
