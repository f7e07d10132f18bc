"""Streaming jobs for feed responses, daily weather and indicators."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridgap.feeds.decode import (
    ARRIVAL_ORDER,
    WEATHER,
    decode,
    is_successful_response,
    with_parsed_body,
)
from gridgap.feeds.ingest import WEATHER_LOAD
from gridgap.operators.latest import last_per_key
from gridgap.operators.skew import ensure_min_parallelism
from gridgap.scoring import staging
from gridgap.scoring.scores import score_panel
from gridgap.scoring.targets import RANK_COLUMN, TIER_COLUMN, rank_targets
from gridgap.scratch import checkpoint, scratch_table
from gridgap.session import run_concurrently
from gridgap.sources.schemas import SITE_DAY_KEY
from gridgap.streaming.sinks import TableSink


def keep_daily_weather(payloads: DataFrame, sink: TableSink) -> StreamingQuery:
    """Upsert the most recently fetched weather record per site and day, regardless of arrival order.

    Records without a city or date go to ``<table>_quarantine``. Year partitions with no new data are never rewritten.
    """
    warehouse = sink.warehouse
    quarantine_table = f"{sink.table}_quarantine"
    has_valid_key = WEATHER_LOAD.has_whole_key()
    schema = decode(payloads, WEATHER).schema.toDDL()
    warehouse.create(sink.table, schema, partition_by="year(date)")
    warehouse.create(quarantine_table, schema)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        records = checkpoint(decode(ensure_min_parallelism(batch_df), WEATHER))
        latest_df = last_per_key(
            records.where(has_valid_key), SITE_DAY_KEY, ARRIVAL_ORDER
        )
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.upsert,
                sink.table,
                latest_df,
                SITE_DAY_KEY,
                newest_by=ARRIVAL_ORDER,
            ),
            partial(
                warehouse.upsert,
                quarantine_table,
                records.where(~has_valid_key),
                ["payload_id", "record_index"],
            ),
        )

    return sink.for_each_batch(
        payloads.where(F.col("feed") == WEATHER.name), write_batch
    )


def keep_monthly_climate(climate: DataFrame, sink: TableSink) -> StreamingQuery:
    """Maintain monthly climate aggregates. Late data updates its month no matter how late it arrives."""
    monthly_df = staging.monthly_climate(climate.where(F.col("date").isNotNull()))
    return sink.upsert(monthly_df, ["country_code", "country_name", "year", "month"])


def keep_feed_health(payloads: DataFrame, sink: TableSink) -> StreamingQuery:
    """Maintain attempt counts, failure counts by type and the failure rate per feed and hour."""
    hour = F.timestamp_add(
        "HOUR", F.hour("fetched_at"), F.to_date("fetched_at").cast("timestamp_ntz")
    )
    failure_conditions = {
        "no_answer": F.col("status").isNull(),
        "error_status": F.col("status").isNotNull() & ~is_successful_response(),
        "malformed": is_successful_response() & F.col("document").isNull(),
    }
    failure_counts = [
        F.count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    by_hour = with_parsed_body(payloads).groupBy("feed", hour.alias("hour_start"))
    hourly_df = by_hour.agg(F.count("*").alias("attempts"), *failure_counts)
    health_df = hourly_df.withColumn(
        "failure_rate", sum(map(F.col, failure_conditions)) / F.col("attempts")
    )
    return sink.upsert(health_df, ["feed", "hour_start"])


def keep_deployment_targets(
    indicators: DataFrame, climate: DataFrame, displacement: DataFrame, sink: TableSink
) -> StreamingQuery:
    """Publish a complete ranking after each micro-batch of indicators. Climate and displacement are static inputs.

    Only changed country-years are scored. A country's latest score replaces its existing target unless that
    target is from a later year. All countries are then re-ranked.
    """
    warehouse = sink.warehouse
    static_dfs = staging.annual_climate(
        staging.monthly_climate(climate)
    ), staging.yearly_displacement(displacement)
    static_tables = run_concurrently(
        warehouse.spark, *(partial(scratch_table, df) for df in static_dfs)
    )

    def score_indicators(yearly_df: DataFrame) -> DataFrame:
        return score_panel(staging.assemble_panel(yearly_df, *static_tables)).drop(
            "annual_avg_wind"
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        existing_df = (
            sink.read()
            .drop(RANK_COLUMN, TIER_COLUMN)
            .withColumn("is_fresh", F.lit(False))
        )
        candidates_df = existing_df.union(
            score_indicators(checkpoint(batch_df)).withColumn("is_fresh", F.lit(True))
        )
        latest_df = last_per_key(
            candidates_df, ["country_code"], ["year", "is_fresh"]
        ).drop("is_fresh")
        warehouse.replace(sink.table, rank_targets(latest_df))

    yearly_df = staging.yearly_indicators(indicators)
    warehouse.create(
        sink.table,
        f"{score_indicators(yearly_df).schema.toDDL()}, {RANK_COLUMN} int, {TIER_COLUMN} string",
    )
    return sink.for_each_batch(yearly_df, write_batch)
