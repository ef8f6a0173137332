"""Joins whose build side is a derived table of unknown size.

Broadcasting a side is only safe when its size is known.  These helpers
materialise the derived side once as Parquet in the shared folder (so it
is computed once, and read again after an executor loss), count it, and
broadcast it only under a row bound; above the bound the join falls back
to a shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmatch.config import cut_lineage

# Narrow lookup rows (a few keys and ints) of at most this many are broadcast:
# about 50-100 MB in memory, small enough for every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def sized_side(small: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialise ``small`` and mark it for broadcast when it is proven small."""
    small = cut_lineage(small)
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small


def join_sized(big: DataFrame, small: DataFrame, on: Sequence[str] | Column, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to a derived ``small`` side, broadcasting it only under a checked size."""
    return big.join(sized_side(small, max_rows), on, how)
