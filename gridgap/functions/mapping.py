"""Column lookups against small, hard-coded mappings."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_column_values(
    column: str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up the column's value in ``mapping``, returning ``default`` for null or unmapped values."""
    return F.coalesce(
        *(F.when(F.col(column) == key, value) for key, value in mapping.items()),
        F.lit(default)
    )
