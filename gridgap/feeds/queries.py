"""Feed datasets, each computed from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gridgap.climate.cleaning import find_coverage_gaps
from gridgap.feeds.decode import DISPLACEMENT, INDICATOR, WEATHER, decode
from gridgap.feeds.fetch import make_replay_sender, fetch_and_store_payloads
from gridgap.feeds.revisions import upsert_revisions
from gridgap.sources.schemas import LOAD_ORDER
from gridgap.sources.tables import attach_tables, read_payloads, read_table
from gridgap.sources.warehouse import Warehouse


def decode_indicator_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the indicator responses into one row per reported yearly value."""
    return decode(read_payloads(spark, data_dir), INDICATOR).drop("fetched_at")


def decode_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the weather responses into one row per reported day."""
    return decode(read_payloads(spark, data_dir), WEATHER).drop("fetched_at")


def decode_displacement_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the displacement responses into one row per reported year, with its four counts and their total."""
    return decode(read_payloads(spark, data_dir), DISPLACEMENT).drop("fetched_at")


def indicator_revisions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current indicator values after upserting the fetched revisions."""
    indicators_df = read_table(spark, data_dir, "raw_indicators")
    return upsert_revisions(
        read_payloads(spark, data_dir), indicators_df, Warehouse.scratch(spark)
    )
