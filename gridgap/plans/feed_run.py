"""End-to-end feed ingestion, from sending requests to loading warehouse tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridgap.feeds.fetch import Sender, fetch_and_store_payloads
from gridgap.feeds.ingest import LOADS, Load, ingest
from gridgap.feeds.manifest import REQUEST_KEY, pending_requests
from gridgap.operators.latest import last_per_key
from gridgap.operators.skew import ensure_min_parallelism
from gridgap.session import run_concurrently
from gridgap.sources.warehouse import Warehouse

ROW_COUNT_COLUMNS = ("row_count", "quarantined_rows", "appended_rows", "skipped_rows")


def fetch_and_load(
    manifest: DataFrame, warehouse: Warehouse, sender: Sender
) -> DataFrame:
    """Send a manifest of unique requests, retry failures once, load the responses, and return a per-request report.

    The report has the number of ``attempts``, the last attempt's ``status`` and ``outcome``, and its row counts.
    Every attempt is persisted before loading starts. To run a single feed, filter the manifest.
    """
    first_attempts = fetch_and_store_payloads(manifest, warehouse, sender)
    retry_requests = pending_requests(
        manifest, ensure_min_parallelism(first_attempts)
    ).select(*manifest.columns)
    attempts = first_attempts.union(
        fetch_and_store_payloads(retry_requests, warehouse, sender, attempt=2)
    )
    reports = run_concurrently(
        warehouse.spark,
        *(partial(_load_responses, attempts, load, warehouse) for load in LOADS)
    )
    return reduce(DataFrame.union, reports)


def _load_responses(attempts: DataFrame, load: Load, warehouse: Warehouse) -> DataFrame:
    appended_df = ingest(attempts, load, warehouse)
    feed_attempts = attempts.where(F.col("feed") == load.feed.name).select(
        *REQUEST_KEY, "payload_id", "status"
    )
    latest_attempts = last_per_key(
        feed_attempts, REQUEST_KEY, ["payload_id"], attempts=F.count("*").cast("int")
    )
    outcomes = warehouse.read(load.audit_table).select(
        "payload_id", "outcome", "row_count"
    )
    quarantine_counts = (
        warehouse.read(load.quarantine_table)
        .groupBy("payload_id")
        .agg(F.count("*").alias("quarantined_rows"))
    )
    append_counts = appended_df.groupBy(*load.series).agg(
        F.count("*").alias("appended_rows")
    )
    joined_df = (
        latest_attempts.join(outcomes, "payload_id")
        .join(quarantine_counts, "payload_id", "left")
        .join(append_counts, [*load.series], "left")
    )
    skipped_count = (
        F.col("row_count") - F.col("quarantined_rows") - F.col("appended_rows")
    )
    report = joined_df.fillna(0, ["quarantined_rows", "appended_rows"]).withColumn(
        "skipped_rows", skipped_count
    )
    return report.select(
        *REQUEST_KEY, "attempts", "status", "outcome", *ROW_COUNT_COLUMNS
    )
