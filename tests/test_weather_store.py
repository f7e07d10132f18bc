"""Test that loading and compacting warehouse tables does not shuffle their rows."""

from datetime import date, datetime

from gridgap.plans.weather_store import maintain, replay_loads, yearly_inventory
from tests.support import assert_same_rows, create_df, to_sorted_rows, task_totals


def test_loads_and_maintenance_do_not_shuffle_or_sort_rows(spark, warehouse, tmp_path):
    dates = [date(2023, 5, 1), None, date(2024, 5, 1)]
    rows = [
        {"id": n, "date": dates[n % 3], "ingested_at": datetime(2025, 1 + n % 2, 1)}
        for n in range(3000)
    ]
    climate_df = create_df(spark, "raw_climate", rows)
    original_conf = spark.conf.getAll
    with task_totals(spark, tmp_path / "events") as metrics:
        replay_loads(climate_df, warehouse)
        assert maintain(warehouse, "raw_climate") == []
    assert metrics["shuffled_rows"] < 100 and metrics["working_memory"] == 0
    assert spark.conf.getAll == original_conf

    stored_df = warehouse.read("raw_climate")
    assert_same_rows(stored_df, climate_df)
    assert (
        to_sorted_rows(
            yearly_inventory(stored_df), "row_count", "load_count", "file_count"
        )
        == [(1000, 2, 1)] * 3
    )


def test_compacting_uneven_files_produces_target_file_count(spark, warehouse, tmp_path):
    warehouse.append("numbers", spark.range(0, 3700, numPartitions=1))
    warehouse.append("numbers", spark.range(3700, 4500, numPartitions=9))
    with task_totals(spark, tmp_path / "events") as metrics:
        warehouse.compact("numbers", rows_per_file=500)
    assert metrics["shuffled_rows"] < 100
    assert len(warehouse.read("numbers").inputFiles()) == 9
    assert_same_rows(warehouse.read("numbers"), spark.range(4500))
