"""Parsers for loosely typed feed fields. Malformed input returns null and never raises an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's casts, which also accept values such as "1d", "0x1p3", "NaN" and "2024-5".
_DECIMAL_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def to_number(text: Column) -> Column:
    """Parse a string as a finite double."""
    number = F.when(text.rlike(_DECIMAL_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(text.try_cast("double")) < float("inf"), number)


def parse_year(text: Column) -> Column:
    """Parse a string as an integer year. Non-integer values such as ``2024Q1`` return null."""
    return text.try_cast("int")


def to_day(text: Column) -> Column:
    """Parse a ``yyyy-mm-dd`` string as a valid calendar date."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_count(value: Column) -> Column:
    """Parse a count from a variant holding a number (truncated) or an integer string. Null or empty returns 0."""
    text = value.try_cast("string")
    # Casting to double could round a long fraction up to the next integer, so only do it for scientific notation.
    integer_part = F.regexp_extract(text, r"^(-?\d+)\.\d+$", 1).try_cast("bigint")
    truncated = F.when(
        text.contains("E"), text.try_cast("double").try_cast("bigint")
    ).otherwise(integer_part)
    count = F.coalesce(
        text.try_cast("bigint"),
        F.when(F.schema_of_variant(value) != "STRING", truncated),
    )
    return F.when(text.isNull() | (text == ""), 0).otherwise(count)
