"""Surrogate key and unique id generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null placeholder in surrogate keys. Keys already stored in SQL warehouses were generated with this exact string.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def generate_surrogate_key(*columns: str) -> Column:
    """Generate a deterministic, non-null surrogate key by hashing ``columns``."""
    return F.expr(generate_surrogate_key_sql(*columns))


def generate_surrogate_key_sql(*columns: str) -> str:
    """Return the SQL expression for :func:`generate_surrogate_key`."""
    key_parts = ", ".join(
        f"coalesce(string(`{column}`), '{NULL_KEY_PART}')" for column in columns
    )
    return f"md5(concat_ws('-', {key_parts}))"


def generate_unique_ids(max_id: Column) -> Column:
    """Generate unique ids above ``max_id`` (0 if null). They are monotonically increasing but not consecutive."""
    return F.zeroifnull(max_id) + 1 + F.monotonically_increasing_id()
