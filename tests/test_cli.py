"""End-to-end tests for the CLI commands."""

from datetime import datetime

import pytest

from gridgap import cli
from gridgap.cli import main
from gridgap.retail.queries import staged_orders
from tests.support import assert_matches_definition


def test_query_forwards_supported_options_and_rejects_others(small_dir, monkeypatch):
    calls = []

    def fake_query(spark, data_dir, codes=None, as_of=None, cutoff=None):
        calls.append((codes, as_of, cutoff))
        return spark.range(0)

    monkeypatch.setattr(cli, "named_queries", lambda: {"probe": fake_query})
    assert (
        main(
            [
                "query",
                small_dir,
                "probe",
                "--codes",
                "A",
                "B",
                "--as-of=2025-02-03",
                "--cutoff=2025-04-05",
            ]
        )
        == 0
    )
    assert calls == [(["A", "B"], datetime(2025, 2, 3), datetime(2025, 4, 5))]
    with pytest.raises(SystemExit, match="no parameter names"):
        main(["query", small_dir, "probe", "--names=Aa"])


def test_stream_processes_available_data_and_exits(warehouse, small_dir):
    assert main(["stream", warehouse.root.path, small_dir, "live_feed_health"]) == 0
    assert_matches_definition(
        warehouse.read("live_feed_health"), "stream_feed_health", small_dir
    )


@pytest.mark.parametrize("kind", ["parquet", "csv", "json"])
def test_query_exports_dataset(spark, small_dir, tmp_path, kind):
    assert (
        main(
            [
                "query",
                small_dir,
                "staged_orders",
                "--output",
                str(tmp_path / "out"),
                "--format",
                kind,
            ]
        )
        == 0
    )
    exported_df = spark.read.load(
        str(tmp_path / "out"), kind, staged_orders(spark, small_dir).schema, header=True
    )
    assert_matches_definition(exported_df, "staged_orders", small_dir)


def test_missing_tables_are_reported_without_a_traceback(warehouse, tmp_path, caplog):
    assert main(["attach", warehouse.root.path, str(tmp_path / "mistyped")]) == 1
    assert main(["dashboard", warehouse.root.path]) == 1
    assert "no raw table" in caplog.text and "No energy run has passed" in caplog.text
