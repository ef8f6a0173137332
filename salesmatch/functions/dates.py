"""Date and time column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmatch.functions.text import col_of

# Rendering of an invoice time in the customer ranking: two-digit month and day,
# four-digit year, unpadded 24-hour hour and two-digit minute (07/05/2021 9:05).
RANKING_TIME_FORMAT = "MM/dd/yyyy H:mm"

# Timestamp layouts accepted in landed CSV files when no pattern is given.
CSV_TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm", "yyyy-MM-dd'T'HH:mm:ss")


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Calendar year, month and day of a timestamp as written (no zone shift)."""
    t = col_of(ts)
    return {
        "invoiceYear": F.year(t),
        "invoiceMonth": F.month(t),
        "invoiceDay": F.dayofmonth(t),
    }


def calendar_date(ts: Column | str) -> Column:
    """The calendar date of a timestamp, without a pattern."""
    return F.to_date(col_of(ts))


def render_time(ts: Column | str, pattern: str = RANKING_TIME_FORMAT) -> Column:
    """Render a timestamp as text.

    The ranking layout (``MM/dd/yyyy H:mm``) is built from the time's own
    fields, so a wall-clock time without a zone renders as written in any
    session time zone (``date_format`` would first move it into the session
    zone, shifting times that fall in a daylight-saving gap).
    """
    t = col_of(ts)
    if pattern != RANKING_TIME_FORMAT:
        return F.date_format(t, pattern)
    return F.when(t.isNotNull(), F.concat(
        F.lpad(F.month(t).cast("string"), 2, "0"), F.lit("/"),
        F.lpad(F.dayofmonth(t).cast("string"), 2, "0"), F.lit("/"),
        F.lpad(F.year(t).cast("string"), 4, "0"), F.lit(" "),
        F.hour(t).cast("string"), F.lit(":"),
        F.lpad(F.minute(t).cast("string"), 2, "0"),
    ))


def parse_timestamp(text: Column | str, patterns: Sequence[str] | str = CSV_TIMESTAMP_FORMATS) -> Column:
    """Parse text with the first pattern the whole text fits, else NULL."""
    if isinstance(patterns, str):
        patterns = [patterns]
    t = col_of(text)
    parsed = [F.try_to_timestamp(t, F.lit(p)) for p in patterns]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)
