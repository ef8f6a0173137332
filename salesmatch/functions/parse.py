"""Strict text-to-number conversions for landed files.

A field is converted only when its whole text is a value of the type, so a
value with stray characters (``C536379``, ``6.0`` for an integer, ``17 850``)
becomes NULL instead of being silently trimmed or truncated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmatch.functions.text import col_of

_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strict_long(c: Column | str) -> Column:
    """A 64-bit integer when the whole text is an optional sign and digits in range, else NULL."""
    t = col_of(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def strict_int(c: Column | str) -> Column:
    """A 32-bit integer when the whole text is an optional sign and digits in range, else NULL."""
    t = col_of(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))


def strict_double(c: Column | str) -> Column:
    """A double when the whole text is a decimal number (optionally with an exponent), else NULL."""
    t = col_of(c)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))
