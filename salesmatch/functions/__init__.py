"""Column expressions: text, prices, colours, dates, strict parsers and JSON fields."""

from salesmatch.functions.dates import calendar_date, date_parts, parse_timestamp, render_time
from salesmatch.functions.parse import strict_double, strict_int, strict_long
from salesmatch.functions.records import json_fields
from salesmatch.functions.text import color_tag, parse_price, trim_spaces

__all__ = [
    "calendar_date",
    "color_tag",
    "date_parts",
    "json_fields",
    "parse_price",
    "parse_timestamp",
    "render_time",
    "strict_double",
    "strict_int",
    "strict_long",
    "trim_spaces",
]
