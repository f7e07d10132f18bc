"""Queries that run a stream over all available files in a data directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from gridgap.feeds.decode import WEATHER
from gridgap.scoring.scores import COMPONENT_COLUMNS, SCORE_COLUMN
from gridgap.scoring.targets import RANK_COLUMN, TIER_COLUMN
from gridgap.sources.schemas import WEATHER_MEASURES
from gridgap.sources.warehouse import Warehouse
from gridgap.streaming.folder import start_stream
from gridgap.streaming.sinks import TableSink


def stream_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched weather record for each site and day."""
    weather_df = _run_stream_to_completion(spark, data_dir, "live_weather")
    return weather_df.select(
        *WEATHER.labels, "date", *WEATHER_MEASURES, "payload_id", "fetched_at"
    )


def stream_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of daily climate records by month."""
    return _run_stream_to_completion(spark, data_dir, "live_monthly_climate")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, timeouts, error statuses and malformed responses per feed and hour."""
    return _run_stream_to_completion(spark, data_dir, "live_feed_health")


def stream_deployment_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the country ranking from the indicator stream."""
    targets = _run_stream_to_completion(spark, data_dir, "live_targets")
    return targets.select(
        "country_code",
        "country_name",
        "year",
        *COMPONENT_COLUMNS,
        SCORE_COLUMN,
        RANK_COLUMN,
        TIER_COLUMN
    )


def stream_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order item and order streams and enrich the result with product details."""
    return _run_stream_to_completion(spark, data_dir, "live_order_items")


def stream_customer_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's lifetime orders and spend from the order stream."""
    return _run_stream_to_completion(spark, data_dir, "live_customers")


def stream_store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and tax per store and day from the order stream."""
    return _run_stream_to_completion(spark, data_dir, "live_store_revenue")


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    sink = TableSink(Warehouse.scratch(spark), name)
    start_stream(name, data_dir, sink).awaitTermination()
    return sink.read()
