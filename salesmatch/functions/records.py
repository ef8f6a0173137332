"""JSON fields of person records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmatch.functions.text import col_of


def json_fields(text: Column | str, ddl: str) -> Column:
    """Parse JSON object text once into a struct of string fields.

    A field is NULL when the text is NULL or does not parse, the key is
    missing, or its value is JSON null.  String values come back decoded;
    other values come back as their JSON text.  Parsing once per column
    replaces one path lookup per field.
    """
    # As the only element of an array, an object with text after its closing brace does not parse,
    # unless that text closes the array itself; as a field of an object it then does not parse either.
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    alone = F.from_json(F.concat(F.lit("["), col_of(text), F.lit("]")), f"array<struct<{ddl}>>", options)
    field = F.from_json(F.concat(F.lit('{"value":'), col_of(text), F.lit("}")), f"value struct<{ddl}>", options)["value"]
    closes = F.rlike(col_of(text), F.lit(r"\}\s*\]"))
    return F.when((F.size(alone) == 1) & (~closes | field.isNotNull()), alone[0])
