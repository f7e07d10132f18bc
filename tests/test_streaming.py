"""Test that streaming results are independent of arrival order, micro-batch boundaries and crashes."""

import os
from pathlib import Path

import pytest
from gridgap.sources.warehouse import Warehouse
from gridgap.streaming.folder import STREAMS, start_stream
from gridgap.streaming.sinks import TableSink
from tests.support import to_sorted_rows, write_data_folder

DEFINITIONS = {
    "live_weather": "stream_weather_ingest",
    "live_monthly_climate": "stream_monthly_climate",
    "live_feed_health": "stream_feed_health",
    "live_targets": "deployment_targets",
    "live_order_items": "stream_order_items",
    "live_customers": "stream_customer_lifetime",
    "live_store_revenue": "stream_store_daily_revenue",
}


class CrashBeforeCommitSink(Warehouse):
    """Write a micro-batch to the stream's table, then fail before Spark commits it to the checkpoint."""

    def _commit(self, name, version, release=None):
        super()._commit(name, version, release)
        if name in STREAMS:
            raise RuntimeError("power cut")


def test_small_batch_reads_only_matching_order_partitions(warehouse, tmp_path):
    sink = TableSink(warehouse, "pairs")

    def ingest_batch(part_number, tables):
        start_stream(
            "live_order_items",
            write_data_folder(tmp_path / "data", tables, part_number),
            sink,
        ).awaitTermination()

    ingest_batch(0, {"raw_orders": [{"id": "old"}], "raw_items": [("i0", "lost", "A")]})
    # Corrupt the existing files so that any attempt to read them fails.
    existing_files = list(
        Path(warehouse.root.path).glob("pairs_*/data/*/part=*/*.parquet")
    )
    for file in existing_files:
        file.write_bytes(b"corrupted")
    ingest_batch(1, {"raw_orders": [{"id": "new"}], "raw_items": [("i1", "new", "A")]})
    assert len(existing_files) == 2 and to_sorted_rows(
        sink.read(), "order_item_id"
    ) == [("i1",)]


@pytest.mark.parametrize(
    "name, column", [("live_feed_health", "malformed"), ("live_weather", "payload_id")]
)
def test_feed_streams_accept_duplicate_json_keys_and_reject_injected_end_marker(
    warehouse, tmp_path, configure, name, column
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    # Both response bodies are synthetic.
    body = '{"unit": 1, "unit": 1, "daily": {"time": ["2026-05-01"]}}'
    bodies = enumerate([body, f'{body}, "end of document"] <html>'], 1)
    metadata = {"feed": "weather", "country_code": "A", "city": "a", "status": 200}
    payloads = [{**metadata, "payload_id": n, "body": text} for n, text in bodies]
    sink = TableSink(warehouse, name)
    start_stream(
        name, write_data_folder(tmp_path / "data", {"feed_payloads": payloads}), sink
    ).awaitTermination()
    assert to_sorted_rows(sink.read(), column) == [(1,)]
