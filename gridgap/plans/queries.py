"""End-to-end jobs that run on the raw tables in a data directory. Each returns one summary DataFrame."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap.feeds.fetch import make_replay_sender
from gridgap.operators.joins import lookup_join
from gridgap.plans.dashboard_refresh import (
    dashboard_overview,
    refresh_dashboard,
    publish_dashboard,
)
from gridgap.plans.feed_run import fetch_and_load
from gridgap.plans.retail_models import build_retail_models, run_retail
from gridgap.plans.weather_store import maintain, replay_loads, yearly_inventory
from gridgap.retail.quality import RETAIL_CHECKS
from gridgap.retail.staging import STAGING_VIEWS
from gridgap.session import run_concurrently
from gridgap.sources.tables import (
    ENERGY_TABLES,
    RETAIL_TABLES,
    EnergyTables,
    attach_tables,
    read_table,
)
from gridgap.sources.warehouse import Warehouse

# The load timestamp column of each source table.
LOAD_TIME_COLUMNS = {
    "raw_orders": "ordered_at",
    "raw_stores": "opened_at",
    **dict.fromkeys(ENERGY_TABLES, "ingested_at"),
}


def weather_store_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weather loads in ingestion order, compact small files, and return table statistics per year."""
    warehouse = Warehouse.scratch(spark)
    replay_loads(read_table(spark, data_dir, "raw_climate"), warehouse)
    maintain(warehouse, "raw_climate")
    return yearly_inventory(warehouse.read("raw_climate"))


def retail_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid retail rows, then build, validate and publish the models. Return each order with its customer."""
    models = run_retail(_create_warehouse(spark, data_dir, RETAIL_TABLES))
    metric_columns = (
        "order_total",
        "order_cost",
        "order_items_subtotal",
        "count_order_items",
        "customer_order_number",
    )
    orders = models["orders"].select(
        "order_id", "customer_id", "location_id", "order_date", *metric_columns
    )
    return lookup_join(
        orders,
        models["customers"].select("customer_id", "lifetime_spend", "customer_type"),
        ["customer_id"],
    )


def _create_warehouse(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    attach_tables(warehouse, data_dir, tables)
    return warehouse
