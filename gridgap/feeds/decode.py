"""Parse the three feeds' JSON responses into typed records.

Each body is parsed once and then cast to a declared schema. Only the fields that do not match the schema become
null, so one malformed value does not invalidate the rest of a response.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridgap.functions.parsing import parse_count, to_day, to_number, parse_year
from gridgap.sources.json_documents import with_json_document
from gridgap.sources.schemas import DISPLACED_GROUPS

# Sort keys that order decoded records from earliest to latest arrival.
ARRIVAL_ORDER = ("fetched_at", "payload_id", "record_index")

# Maps each measure column to the weather provider's field name.
WEATHER_FIELDS = {
    "solar_irradiance_wm2": "shortwave_radiation_sum",
    "max_temp_c": "temperature_2m_max",
    "precipitation_mm": "precipitation_sum",
    "wind_speed_ms": "wind_speed_10m_max",
}

# JSON keys that may hold the displacement provider's records, in order of precedence.
DISPLACEMENT_LIST_KEYS = ("items", "data", "results", "population")


class Feed(NamedTuple):
    """Parsing spec for a feed: the value at ``path`` is cast to the ``shape`` schema and passed to ``records``."""

    name: str
    labels: tuple[str, ...]
    path: str
    shape: str
    records: Callable[[Column], Column]
    is_flawed: Callable[[Column], Column]


def _parse_indicator_records(entries: Column) -> Column:
    def build_record(entry: Column, index: Column) -> Column:
        year = parse_year(entry["date"])
        value = to_number(entry["value"])
        return F.struct(
            index.alias("record_index"), year.alias("year"), value.alias("value")
        )

    return F.filter(
        F.transform(entries, build_record), lambda record: record["value"].isNotNull()
    )


def _parse_weather_records(daily: Column) -> Column:
    def build_record(day: Column, index: Column) -> Column:
        measures = (
            to_number(day[field]).alias(name) for name, field in WEATHER_FIELDS.items()
        )
        return F.struct(
            index.alias("record_index"), to_day(day["time"]).alias("date"), *measures
        )

    measure_arrays = (
        F.coalesce(daily[field], F.array()).alias(field)
        for field in WEATHER_FIELDS.values()
    )
    zipped = F.arrays_zip(daily["time"].alias("time"), *measure_arrays)
    return F.transform(F.slice(zipped, 1, F.array_size(daily["time"])), build_record)


def _parse_displacement_records(lists: Column) -> Column:
    def parse_entry(entry: Column) -> Column:
        counts = (parse_count(entry[group]).alias(group) for group in DISPLACED_GROUPS)
        return F.struct(parse_year(entry["year"]).alias("year"), *counts)

    def build_record(entry: Column, index: Column) -> Column:
        counts = {
            group: F.coalesce(entry[group], F.lit(0)) for group in DISPLACED_GROUPS
        }
        return F.struct(
            index.alias("record_index"),
            entry["year"].alias("year"),
            *(count.alias(group) for group, count in counts.items()),
            reduce(F.try_add, counts.values()).alias("total_displaced"),
            reduce(or_, (entry[group].isNull() for group in DISPLACED_GROUPS)).alias(
                "has_unreadable_count"
            ),
        )

    first_non_empty = F.coalesce(
        *(F.when(F.size(lists[key]) > 0, lists[key]) for key in DISPLACEMENT_LIST_KEYS)
    )
    return F.transform(F.transform(first_non_empty, parse_entry), build_record)


def _format_schema_fields(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name}: {data_type}" for name in names)


_YEARLY_COUNTS_SCHEMA = (
    f"array<struct<year: string, {_format_schema_fields(DISPLACED_GROUPS, 'variant')}>>"
)

INDICATOR = Feed(
    name="indicator",
    labels=("country_code", "country_name", "indicator_code", "indicator_name"),
    path="$[1]",
    shape="array<struct<date: string, value: string>>",
    records=_parse_indicator_records,
    is_flawed=lambda record: record["year"].isNull(),
)
WEATHER = Feed(
    name="weather",
    labels=("country_code", "country_name", "city"),
    path="$.daily",
    shape=f"struct<{_format_schema_fields(('time', *WEATHER_FIELDS.values()), 'array<string>')}>",
    records=_parse_weather_records,
    is_flawed=lambda record: record["date"].isNull(),
)
DISPLACEMENT = Feed(
    name="displacement",
    labels=("country_code", "country_name"),
    path="$",
    shape=f"struct<{_format_schema_fields(DISPLACEMENT_LIST_KEYS, _YEARLY_COUNTS_SCHEMA)}>",
    records=_parse_displacement_records,
    is_flawed=lambda record: (
        record["year"].isNull()
        | record["has_unreadable_count"]
        | record["total_displaced"].isNull()
    ),
)
FEEDS = (INDICATOR, WEATHER, DISPLACEMENT)


def is_successful_response() -> Column:
    """Return a predicate that is true when the HTTP status is non-null and below 400."""
    return F.col("status").isNotNull() & (F.col("status") < 400)


def with_parsed_body(payloads: DataFrame) -> DataFrame:
    """Add the parsed response body as ``document``, which is null for failed requests or invalid JSON."""
    return with_json_document(
        payloads, "document", F.when(is_successful_response(), F.col("body"))
    )


def parse_responses(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Parse one feed's payloads, replacing ``body`` with an ``is_valid`` flag and a ``records`` array."""
    documents = with_parsed_body(payloads.where(F.col("feed") == feed.name))
    content = documents.withColumn(
        "content", F.try_variant_get("document", feed.path, feed.shape)
    )
    parsed_cols = {
        "is_valid": F.col("document").isNotNull(),
        "records": feed.records(F.col("content")),
    }
    return content.withColumns(parsed_cols).drop("body", "document", "content")


def flatten(responses: DataFrame, feed: Feed) -> DataFrame:
    """Explode :func:`parse_responses` output into one row per record. Labels come from the request, never the body."""
    # With plain inline, Spark would infer an empty-array filter that re-parses each body several times.
    exploded = responses.select(
        "payload_id", *feed.labels, F.inline_outer("records"), "fetched_at"
    )
    records = exploded.where(F.col("record_index").isNotNull())
    key_cols = ["payload_id", "record_index"]
    return records.select(
        *key_cols, *(column for column in records.columns if column not in key_cols)
    )


def decode(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return all records in one feed's responses. Failed, malformed and empty responses produce no rows."""
    return flatten(parse_responses(payloads, feed), feed)
