"""Tests for the dashboard's forecast views and labels."""

from datetime import date
from decimal import Decimal

import pytest

from gridgap.dashboard import datasets, queries
from gridgap.scoring.scores import SCORE_COLUMN
from gridgap.scoring.targets import RANK_COLUMN, TIER_COLUMN
from gridgap.sources.tables import read_table
from tests.support import create_df, to_sorted_rows


def test_interval_band_traces_upper_bound_then_lower_bound_in_reverse(spark):
    day1, day2 = date(2027, 1, 1), date(2027, 1, 2)
    schema = "country_code string, forecast_date date, lower_bound double, upper_bound double"
    band_df = datasets.build_interval_band(
        create_df(spark, schema, [("A", day2, 2, 8), ("A", day1, 1, 9)])
    )
    assert to_sorted_rows(band_df.drop("country_code")) == [
        (1, day1, "upper", 9),
        (2, day2, "upper", 8),
        (3, day2, "lower", 2),
        (4, day1, "lower", 1),
    ]


def test_climate_trend_returns_selected_metric(spark):
    climate_df = create_df(
        spark,
        "raw_climate",
        [{"country_name": "Aa", "date": date(2024, 2, 29), "max_temp_c": 30.0}],
    )
    assert to_sorted_rows(datasets.build_climate_trend(climate_df, "total_rain")) == [
        ("Aa", date(2024, 2, 1), 0)
    ]


def test_cards_format_zero_access_as_percentage_and_zero_displaced_as_na(spark):
    schema = (
        f"country_code string, country_name string, {RANK_COLUMN} int, {TIER_COLUMN} string, electricity_access_pct double, "
        f"{SCORE_COLUMN} decimal(18,2), total_displaced bigint"
    )
    rows = [
        ("A", "Aa", 1200, "LOW", 0.0, Decimal(7), 0),
        ("B", "{b}", 1, "HIGH", None, Decimal("54.5"), 2_450_019),
    ]
    assert to_sorted_rows(
        datasets.recommendation_cards(create_df(spark, schema, rows))
    ) == [
        ("A", "#1200 Aa — LOW", "0.0%", "7.00", "N/A"),
        ("B", "#1 {b} — HIGH", "N/A", "54.50", "2,450,019"),
    ]
