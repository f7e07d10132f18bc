"""Tests for the shuffle and sort volume of jobs over a long weather history. All weather data is synthetic."""

from datetime import date, datetime, timedelta

import pytest

from gridgap.cli import named_queries
from tests.support import task_totals, write_data_folder

CODES, DAYS = ("AA", "BB", "CC"), 8000
WEATHER_ROWS = len(CODES) * DAYS
FORECAST_DAYS = DAYS + 730


@pytest.fixture(scope="module")
def history_dir(spark, tmp_path_factory):
    """Write a weather history in which every 100th day has a duplicate record with a different temperature."""
    countries = [
        {
            "country_code": code,
            "country_name": code,
            "ingested_at": datetime(2025, 1, 1),
        }
        for code in CODES
    ]
    climate_rows = [
        {
            **country,
            "city": "Port",
            "date": date(2000, 1, 1) + timedelta(n),
            "max_temp_c": 20 + n % 7,
        }
        for country in countries
        for n in range(DAYS)
    ]
    access_indicator = {
        "indicator_code": "EG.ELC.ACCS.ZS",
        "indicator_name": "Access",
        "year": 2020,
        "value": 50,
    }
    tables = {
        "raw_climate": climate_rows
        + [{**row, "max_temp_c": 30} for row in climate_rows[::100]],
        "raw_indicators": [country | access_indicator for country in countries],
    }
    tables_with_ids = {
        name: [{"id": n, **row} for n, row in enumerate(rows)]
        for name, rows in tables.items()
    }
    return write_data_folder(tmp_path_factory.mktemp("history"), tables_with_ids)


@pytest.fixture
def run(spark, history_dir, tmp_path, configure):
    """Provide a runner that returns a query's result and shuffled row count, with auto broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def run_query(name, **options):
        with task_totals(spark, tmp_path / "events") as totals:
            result_pdf = (
                named_queries()[name](spark, history_dir, **options)
                .toArrow()
                .to_pandas()
            )
        return result_pdf, totals["shuffled_rows"]

    return run_query


def test_deduplication_shuffles_only_duplicate_rows(run):
    deduped_pdf, shuffled_rows = run("climate_table_deduplication")
    assert len(deduped_pdf) == WEATHER_ROWS
    assert list(deduped_pdf[deduped_pdf.copies == 2].max_temp_c) == [30] * (
        WEATHER_ROWS // 100
    )
    assert shuffled_rows < WEATHER_ROWS / 10
