"""Links between two feeds in which every record takes part at most once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage

_IDS = ("omni_id", "partner_id")


def one_to_one(pairs: DataFrame) -> DataFrame:
    """The best-supported partner for each consumer, with no id linked twice.

    Takes ``omni_id, partner_id, match_type``, or records matched ``together``, and returns
    ``omni_id, partner_id, rules_matched``.  The result is that of going through all id pairs, those matched by most rules first, and keeping each
    whose ids are both still free.  Equally supported pairs come in the order of a hash of their ids, so
    reruns agree.  Pairs with a null id take no part.

    Every round keeps the pairs that come first for both of their ids, which is what the walk would do,
    and drops the other pairs of these ids.  Hash order leaves no long chains of pairs that wait for each
    other, so the rounds grow with the logarithm of the pairs.
    """
    pairs = pairs.where("omni_id is not null and partner_id is not null")
    if "match_types" in pairs.columns:
        single = pairs.where(~F.col("repeated")).select(*_IDS, F.size("match_types").alias("rules_matched"))
        pairs = pairs.where("repeated").select(*_IDS, F.explode_outer("match_types").alias("match_type"))
    else:
        single = None
    support = pairs.distinct().groupBy(*_IDS).agg(F.count("*").cast("int").alias("rules_matched"))
    left = cut_lineage(support if single is None else single.unionByName(support), "open_pairs")
    # Worked out anew in every round, since a stored hash would make each pair several times as long.
    place = F.struct((-F.col("rules_matched")).alias("fewest"), F.unhex(F.sha2(F.concat_ws("|", *_IDS), 256)).alias("tie"), *_IDS)
    kept = [left.limit(0)]
    while not left.isEmpty():
        consumers, partners = (left.groupBy(i).agg(F.min(place).alias("place")) for i in _IDS)
        chosen = cut_lineage(consumers.join(partners, "place").select(*_IDS, (-F.col("place.fewest")).alias("rules_matched")), "linked_pairs")
        kept.append(chosen)
        for i in _IDS:
            left = left.join(chosen.select(i), i, "left_anti")
        left = cut_lineage(left.select(*_IDS, "rules_matched"), "open_pairs")
    return reduce(DataFrame.unionByName, kept)
