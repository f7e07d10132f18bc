"""Check physical plans for performance problems that would otherwise only show up at scale."""

import re

import pytest

from gridgap.cli import named_queries
from tests.support import get_executed_plan

QUERIES = named_queries()


@pytest.fixture
def plan_of(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_executed_plan(QUERIES[name](spark, small_dir))


def test_scoring_scans_each_table_once_with_pushdown_and_column_pruning(plan_of):
    plan = plan_of("resilience_scores")
    assert plan.count("FileScan") == 3
    assert "In(indicator_code" in plan
    assert not re.search("ReadSchema: .*(city|indicator_name|refugees)", plan)


@pytest.mark.parametrize("feed", ["indicator", "weather", "displacement"])
def test_decoding_parses_json_once_and_pushes_down_feed_filter(plan_of, feed):
    plan = plan_of(f"decode_{feed}_payloads")
    assert plan.count("parseJson") == 1
    assert f"EqualTo(feed,{feed})" in plan


@pytest.mark.parametrize("name", ["demand_forecast_backtest"])
def test_each_model_is_fitted_once(plan_of, name):
    assert plan_of(name).count("FlatMapGroupsInArrow") == 1


def test_best_solar_sites_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit .*Partial", plan_of("best_solar_sites"))
