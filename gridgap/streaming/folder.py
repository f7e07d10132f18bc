"""Registry of streaming jobs and the raw tables they read from a data directory."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from gridgap.sources.tables import read_table, stream_table
from gridgap.streaming import energy, retail
from gridgap.streaming.sinks import TableSink


class Stream(NamedTuple):
    """A streaming job with its streaming (``arriving``) and static (``at_rest``) input tables."""

    keep: Callable[..., StreamingQuery]
    arriving: tuple[str, ...]
    at_rest: tuple[str, ...] = ()


STREAMS = {
    "live_weather": Stream(energy.keep_daily_weather, ("feed_payloads",)),
    "live_monthly_climate": Stream(energy.keep_monthly_climate, ("raw_climate",)),
    "live_feed_health": Stream(energy.keep_feed_health, ("feed_payloads",)),
    "live_targets": Stream(
        energy.keep_deployment_targets,
        ("raw_indicators",),
        ("raw_climate", "raw_displacement"),
    ),
    "live_order_items": Stream(
        retail.keep_order_items,
        ("raw_items", "raw_orders"),
        ("raw_products", "raw_supplies"),
    ),
    "live_customers": Stream(retail.keep_customer_lifetime, ("raw_orders",)),
    "live_store_revenue": Stream(
        retail.keep_store_daily_revenue, ("raw_orders",), ("raw_stores",)
    ),
}


def start_stream(
    name: str, data_dir: str, sink: TableSink, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the named stream, or resume it if ``sink`` has been written to before."""
    spark = sink.warehouse.spark
    stream = STREAMS[name]
    streaming_dfs = (
        stream_table(spark, data_dir, table, files_per_batch)
        for table in stream.arriving
    )
    static_dfs = (read_table(spark, data_dir, table) for table in stream.at_rest)
    return stream.keep(*streaming_dfs, *static_dfs, sink)
