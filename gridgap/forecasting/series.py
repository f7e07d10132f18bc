"""Per-country time series of the demand index, a proxy based on temperature and on solar and rainfall deficits."""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridgap.functions.numeric import clamp

# Forecast horizon, measured from the last date of each series.
HORIZON_DAYS = 730

# Index weights per degree of temperature, and per unit of irradiance or rainfall below its threshold.
POINTS_PER_DEGREE = 1.5
SUFFICIENT_SUN, POINTS_PER_MISSING_SUN = 100, 0.3
SUFFICIENT_RAIN_MM = 50
POINTS_PER_MISSING_MM = 0.2

# Approximate number of weather rows a task aggregates at a time, which bounds its memory usage.
_ROWS_PER_CHUNK = 500_000
_TOTALS_SCHEMA = (
    "country_code string, country_name string, first_day int, first_id bigint, "
    "skipped array<int>, rows array<int>, missing_temps array<int>, points array<double>, "
    "temp_sum double, temp_count bigint"
)


def demand_index(history_df: DataFrame) -> Column:
    """Compute the demand index of a daily weather row, imputing null temperatures with the mean of ``history_df``."""
    return (
        F.coalesce("max_temp_c", mean_temperature(history_df)) * POINTS_PER_DEGREE
        + _shortfall_points()
    )


def mean_temperature(climate_df: DataFrame) -> Column:
    """Return the mean ``max_temp_c`` as a scalar subquery, including rows with a null date."""
    return climate_df.agg(F.avg("max_temp_c")).scalar()


def aggregate_country_totals(
    climate_df: DataFrame, rows_per_part: int = _ROWS_PER_CHUNK
) -> DataFrame:
    """Pre-aggregate all weather inputs of a forecast in a single scan, producing one row per country and chunk.

    The arrays hold one element per day, aggregated over sites and duplicates. ``points`` is the demand index summed
    over that day's ``rows``, without the temperature term for the ``missing_temps`` rows that have a null temperature.
    Dates are encoded as the cumulative number of days ``skipped`` since ``first_day``, which rarely changes and so
    compresses well. The country name comes from its first row in the chunk, ordered by date and id.

    Arrays shuffle far less data than one row per day; :func:`merge_totals` combines them. Each chunk also emits one
    row with only the ``temp_sum`` and ``temp_count`` of all its rows, including those with a null date.
    """
    schema = to_arrow_schema(StructType.fromDDL(_TOTALS_SCHEMA))

    def aggregate_chunk(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
        temps = chunk["max_temp_c"]
        temp_totals = {
            "temp_sum": pc.sum(temps).as_py(),
            "temp_count": pc.count(temps).as_py(),
        }
        yield pa.RecordBatch.from_pylist([temp_totals], schema)
        if len(dated_readings := chunk.filter(chunk["day"].is_valid())):
            yield _aggregate_readings(dated_readings, schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += len(batch)
            if row_count >= rows_per_part:
                yield from aggregate_chunk(pa.Table.from_batches(buffer))
                buffer, row_count = [], 0
        if row_count:
            yield from aggregate_chunk(pa.Table.from_batches(buffer))

    readings_df = climate_df.select(
        "country_code",
        "country_name",
        F.unix_date("date").alias("day"),
        F.col("id").cast("bigint"),
        "max_temp_c",
        (F.zeroifnull("max_temp_c") * POINTS_PER_DEGREE + _shortfall_points()).alias(
            "points"
        ),
    )
    return readings_df.mapInArrow(aggregate_partition, _TOTALS_SCHEMA)


def mean_temperature_from_totals(totals_df: DataFrame) -> Column:
    """Compute :func:`mean_temperature` from the output of :func:`aggregate_country_totals`.

    The two columns are selected inside ``mapInArrow`` to prevent column pruning, which would stop Spark from reusing
    a shuffle of the totals and force a second scan of the weather data.
    """

    def select_temp_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (batch.select(["temp_sum", "temp_count"]) for batch in batches)

    temp_totals_df = totals_df.mapInArrow(
        select_temp_columns, "temp_sum double, temp_count bigint"
    )
    return temp_totals_df.agg(
        F.try_divide(F.sum("temp_sum"), F.sum("temp_count"))
    ).scalar()


def merge_totals(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.RecordBatch | None, np.ndarray, np.ndarray]:
    """Merge one country's partial aggregates from :func:`aggregate_country_totals`.

    Returns the earliest row, the sorted distinct days and the mean demand index per day. Missing temperatures are
    imputed from an extra ``usual_temp`` column. Only the daily sums and the earliest row are retained between batches.
    """
    earliest = []
    days = np.empty(0, np.int32)
    row_counts = np.empty(0)
    points = np.empty(0)
    for batch in filter(
        len, (totals.filter(totals["skipped"].is_valid()) for totals in batches)
    ):
        batch_totals = {
            name: batch[name].flatten().to_numpy()
            for name in ("rows", "missing_temps", "points")
        }
        imputed_points = (
            batch_totals["missing_temps"]
            * batch["usual_temp"][0].as_py()
            * POINTS_PER_DEGREE
        )
        days, day_indices = np.unique(
            np.append(days, _decode_days(batch)), return_inverse=True
        )
        row_counts = np.bincount(
            day_indices, np.append(row_counts, batch_totals["rows"])
        )
        points = np.bincount(
            day_indices, np.append(points, batch_totals["points"] + imputed_points)
        )
        candidates = pa.Table.from_batches([*earliest, batch])
        order = np.lexsort(
            [candidates[name].to_numpy() for name in ("first_id", "first_day")]
        )
        earliest = candidates.take(order[:1]).to_batches()
    return earliest[0] if earliest else None, days, points / row_counts


def build_demand_series(
    climate_df: DataFrame, history_df: DataFrame | None = None
) -> DataFrame:
    """Compute the mean ``demand_index`` per country and date. ``history_df`` defaults to ``climate_df``.

    Aggregating over sites and duplicates leaves at most one row per country and day, which keeps each series small
    enough for downstream steps to process in a single task.
    """
    demand = demand_index(climate_df if history_df is None else history_df)
    dated_df = climate_df.where(F.col("date").isNotNull())
    return dated_df.groupBy("country_code", "date").agg(
        F.avg(demand).alias("demand_index")
    )


def get_series_metadata(climate_df: DataFrame) -> DataFrame:
    """Return each country's ``last_date`` and earliest recorded name, so a rename does not split its series."""
    # Pack date and id into one numeric key; aggregating a struct would make Spark sort the whole table.
    min_sort_key = F.min(F.unix_date("date") * Decimal(2**64) + F.col("id")).alias(
        "earliest"
    )
    dated_df = climate_df.where(F.col("date").isNotNull())
    names_df = dated_df.groupBy("country_code", "country_name").agg(
        min_sort_key, F.max("date").alias("date")
    )
    return names_df.groupBy("country_code").agg(
        F.min_by("country_name", "earliest").alias("country_name"),
        F.max("date").alias("last_date"),
    )


def build_forecast_calendar(
    climate_df: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each country's observed demand series, extended by ``horizon_days`` dates after its last observation."""
    series_df = build_demand_series(climate_df).join(
        get_series_metadata(climate_df), "country_code", "left"
    )
    days_to_add = F.when(F.col("date") == F.col("last_date"), horizon_days).otherwise(0)
    is_historical = F.col("ahead") == 0
    return series_df.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), days_to_add))
    ).select(
        "country_code",
        "country_name",
        F.date_add("date", "ahead").alias("forecast_date"),
        is_historical.alias("is_historical"),
        F.when(is_historical, F.col("demand_index")).alias("observed_demand_index"),
    )


def _aggregate_readings(readings: pa.Table, schema: pa.Schema) -> pa.RecordBatch:
    country_indices = (
        readings["country_code"]
        .combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
    )
    days, ids, points = (readings[name].to_numpy() for name in ("day", "id", "points"))
    is_temp_null = readings["max_temp_c"].is_null().to_numpy()
    order = np.lexsort([ids, days, country_indices])
    is_country_start = np.diff(country_indices[order], prepend=-1) != 0
    date_starts = np.flatnonzero(
        is_country_start | (np.diff(days[order], prepend=0) != 0)
    )
    offsets = np.append(
        np.flatnonzero(is_country_start[date_starts]), len(date_starts)
    ).astype(np.int32)
    daily_arrays = (
        days[order[date_starts]]
        - _expand_day_ranges(days[order[is_country_start]], np.diff(offsets)),
        np.diff(date_starts, append=len(order)).astype(np.int32),
        np.add.reduceat(is_temp_null[order], date_starts, dtype=np.int32),
        np.add.reduceat(points[order], date_starts),
    )
    first_rows = readings.select(["country_code", "country_name", "day", "id"]).take(
        order[is_country_start]
    )
    columns = [column.combine_chunks() for column in first_rows.columns]
    columns += [pa.ListArray.from_arrays(offsets, values) for values in daily_arrays]
    columns += [
        pa.nulls(len(first_rows), schema.field(name).type)
        for name in ("temp_sum", "temp_count")
    ]
    return pa.record_batch(columns, schema=schema)


def _decode_days(totals: pa.RecordBatch) -> np.ndarray:
    skipped = totals["skipped"]
    consecutive_days = _expand_day_ranges(
        totals["first_day"].to_numpy(), skipped.value_lengths().to_numpy()
    )
    return consecutive_days + skipped.flatten().to_numpy()


def _expand_day_ranges(first_days: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each start day and length into a range of consecutive days, and concatenate the ranges."""
    offsets = np.cumsum(lengths) - lengths
    return (np.repeat(first_days - offsets, lengths) + np.arange(lengths.sum())).astype(
        np.int32
    )


def _shortfall_points() -> Column:
    solar_deficit = SUFFICIENT_SUN - clamp(
        F.col("solar_irradiance_wm2"), 0, SUFFICIENT_SUN
    )
    rainfall_deficit = SUFFICIENT_RAIN_MM - clamp(
        F.col("precipitation_mm"), 0, SUFFICIENT_RAIN_MM
    )
    return (
        solar_deficit * POINTS_PER_MISSING_SUN
        + rainfall_deficit * POINTS_PER_MISSING_MM
    )
