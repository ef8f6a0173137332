"""Normalisation of person records for matching.

Consumer records are matched as they come (one-sided normalisation):
email hashed after trimming, name and address JSON lower-cased, street
stripped of spaces only, phone raw.  Partner records are standardised:
name tokens, street reduced to ``a-z0-9``, trimmed lower-case city and
state, 5-character zip and a digit-only phone.  ``standardize`` can also
be applied to consumers for a symmetric match.

"Trimming" removes leading and trailing space characters only, never tabs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmatch.functions.records import json_fields
from salesmatch.functions.text import col_of, trim_spaces
from salesmatch.schemas import ADDRESS_JSON, NAME_JSON

ID_TYPES = ("email", "name", "address", "phone")

# Phone layout searched for when a phone is not 10 bare digits:
# 3 digits, one of - . ), 3 digits, one of - ., 4 digits.
PHONE_GROUP = r"[0-9]{3}[-.)][0-9]{3}[-.][0-9]{4}"
_NOT_LETTER = "[^a-z]"


def email_hash(email: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 email after trimming spaces; case is kept."""
    return F.sha2(trim_spaces(email), 256)


def first_name_token(name: Column | str) -> Column:
    """Trimmed lower-case name; if it holds a character outside a-z, the piece before the first one."""
    f = F.lower(trim_spaces(name))
    return F.when(~f.rlike(_NOT_LETTER), f).otherwise(F.get(F.split(f, _NOT_LETTER), 0))


def last_name_token(name: Column | str) -> Column:
    """Trimmed lower-case name; if it holds a character outside a-z, the second piece after
    splitting at every such character (empty pieces count), NULL if there is none."""
    n = F.lower(trim_spaces(name))
    return F.when(~n.rlike(_NOT_LETTER), n).otherwise(F.get(F.split(n, _NOT_LETTER), 1))


def street_key(street: Column | str) -> Column:
    """Trimmed lower-case street with every character outside a-z and 0-9 removed."""
    return F.regexp_replace(F.lower(trim_spaces(street)), "[^a-z0-9]", "")


def locality_key(text: Column | str) -> Column:
    """Trimmed lower-case city or state."""
    return F.lower(trim_spaces(text))


def zip_key(zip_code: Column | str) -> Column:
    """First 5 characters of the trimmed lower-case zip."""
    return F.substring(F.lower(trim_spaces(zip_code)), 1, 5)


def phone_digits(phone: Column | str) -> Column:
    """10 bare digits are kept; else the digits of the leftmost 3-3-4 group; else all digits."""
    p = col_of(phone)
    bare_ten = (F.length(p) == 10) & ~p.rlike("[^0-9]")
    group = F.regexp_substr(p, F.lit(PHONE_GROUP))
    return F.when(bare_ten, p).otherwise(
        F.coalesce(F.regexp_replace(group, "[^0-9]", ""), F.regexp_replace(p, "[^0-9]", ""))
    )


def long_form(consumers: DataFrame) -> DataFrame:
    """Four identifier rows per consumer record: email hash, lower-cased name and address JSON, raw phone.

    NULL values are kept, and repeated records give repeated rows.
    """
    wide = consumers.select(
        F.col("id").alias("omni_id"),
        email_hash("email").alias("email"),
        F.lower("name").alias("name"),
        F.lower("address").alias("address"),
        F.col("phone_number").alias("phone"),
    )
    return wide.unpivot("omni_id", list(ID_TYPES), "id_type", "id_value")


def _parsed(records: DataFrame, id_alias: str, name_text: Column, address_text: Column) -> DataFrame:
    # JSON is parsed once per column; the fields are read from the structs in a second projection.
    return records.select(
        F.col("id").alias(id_alias),
        F.col("email"),
        json_fields(name_text, NAME_JSON).alias("n"),
        json_fields(address_text, ADDRESS_JSON).alias("a"),
        F.col("phone_number"),
    )


def flatten(partners: DataFrame) -> DataFrame:
    """Partner records with the name and address JSON fields as text columns."""
    p = _parsed(partners, "account_id", F.col("name"), F.col("address"))
    return p.select(
        "account_id", "email",
        F.col("n.first_name").alias("first_name"), F.col("n.last_name").alias("last_name"),
        F.col("a.address1").alias("address1"), F.col("a.city").alias("city"),
        F.col("a.state").alias("state"), F.col("a.zip").alias("zip"),
        F.col("phone_number").alias("cell_phone"),
    )


def normalize_name(partners: DataFrame) -> DataFrame:
    """``partner_id``, ``first_name`` and ``last_name`` as name tokens."""
    p = _parsed(partners, "partner_id", F.col("name"), F.col("address"))
    return p.select(
        "partner_id",
        first_name_token("n.first_name").alias("first_name"),
        last_name_token("n.last_name").alias("last_name"),
    )


def normalize_address(records: DataFrame) -> DataFrame:
    """``partner_id`` and the normalised street, city, state and zip."""
    p = _parsed(records, "partner_id", F.col("name"), F.col("address"))
    return p.select(
        "partner_id",
        street_key("a.address1").alias("address1"),
        locality_key("a.city").alias("city"),
        locality_key("a.state").alias("state"),
        zip_key("a.zip").alias("zip"),
    )


def normalize_phone(partners: DataFrame) -> DataFrame:
    """``partner_id``, the raw ``phone`` and its digit form ``cell_phone``."""
    return partners.select(
        F.col("id").alias("partner_id"),
        F.col("phone_number").alias("phone"),
        phone_digits("phone_number").alias("cell_phone"),
    )


def standardize(records: DataFrame, id_alias: str = "partner_id") -> DataFrame:
    """Hashed email, name tokens, normalised address parts and digit-only phone."""
    p = _parsed(records, id_alias, F.col("name"), F.col("address"))
    return p.select(
        id_alias,
        email_hash("email").alias("email"),
        first_name_token("n.first_name").alias("first_name"),
        last_name_token("n.last_name").alias("last_name"),
        street_key("a.address1").alias("address1"),
        locality_key("a.city").alias("city"),
        locality_key("a.state").alias("state"),
        zip_key("a.zip").alias("zip"),
        phone_digits("phone_number").alias("cell_phone"),
    )


def consumer_keys(consumers: DataFrame) -> DataFrame:
    """Match keys of consumer records as they come (one-sided normalisation).

    Columns match ``standardize``: email is the hash of the trimmed email;
    names and address parts are the JSON fields of the lower-cased text,
    with only space characters removed from the street; phone is raw.
    """
    p = _parsed(consumers, "omni_id", F.lower("name"), F.lower("address"))
    return p.select(
        "omni_id",
        email_hash("email").alias("email"),
        F.col("n.first_name").alias("first_name"),
        F.col("n.last_name").alias("last_name"),
        F.regexp_replace("a.address1", " ", "").alias("address1"),
        F.col("a.city").alias("city"),
        F.col("a.state").alias("state"),
        F.col("a.zip").alias("zip"),
        F.col("phone_number").alias("cell_phone"),
    )
