"""Text column expressions used by the sales reports and the matchers."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour names a product description is tagged with, in the order they are tried
# when two start at the same position (none is a prefix of another).
PRODUCT_COLORS = ("BLACK", "WHITE", "RED", "GREEN", "BLUE")
NO_COLOR = "NOCOLOR"

# Price text: optional sign, digits with an optional decimal part, or a bare decimal part.
_PRICE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Exact type for money: 16 integer digits and 8 decimals, enough for any price text
# the pattern admits in practice; products and sums stay exact in DECIMAL(38, 8).
PRICE_TYPE = "decimal(24,8)"


def col_of(c: Column | str) -> Column:
    """A column from a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (U+0020) only; tabs stay."""
    return F.trim(col_of(c))


def parse_price(c: Column | str) -> Column:
    """Read a price text as an exact decimal, or NULL.

    The text is trimmed of spaces and must be a plain decimal number
    (``1.25``, ``-0.5``, ``3``).  Anything else, such as ``NOVALUE``,
    ``N/A``, ``''`` or a decimal comma, gives NULL.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(_PRICE_PATTERN), t.try_cast(PRICE_TYPE))


def color_tag(description: Column | str, palette: Sequence[str] = PRODUCT_COLORS,
              none_label: str = NO_COLOR) -> Column:
    """The palette colour that starts leftmost in the text, case-sensitively.

    Matches inside longer words too (``HUNDRED`` holds ``RED``).  Text with
    no colour gives ``none_label``; a NULL text stays NULL.
    """
    pattern = "(" + "|".join(re.escape(p) for p in palette) + ")"
    found = F.regexp_extract(col_of(description), pattern, 1)
    return F.when(found == "", F.lit(none_label)).otherwise(found)
