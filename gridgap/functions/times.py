"""Date and timestamp expressions. All tables store timestamps without a time zone (``timestamp_ntz``)."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal, unaffected by the session or system time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the query start time in UTC, which is the same for all rows."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())


def in_years(column: str, years: Collection[int]) -> Column:
    """Check whether a date falls in ``years`` (1 to 9999), using date ranges to allow Parquet predicate pushdown."""
    starts = sorted(year for year in years if year - 1 not in years)
    ends = sorted(year for year in years if year + 1 not in years)
    ranges = (
        f"`{column}` BETWEEN DATE'{start:04}-01-01' AND DATE'{end:04}-12-31'"
        for start, end in zip(starts, ends)
    )
    return F.expr(" OR ".join(ranges) or "false")
