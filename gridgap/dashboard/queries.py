"""Dashboard datasets, each computed from the raw tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridgap.dashboard import datasets
from gridgap.forecasting import queries as forecasting
from gridgap.forecasting.models import fit_models
from gridgap.forecasting.series import build_demand_series
from gridgap.scoring.queries import backfilled_targets, resilience_scores
from gridgap.scoring.targets import TARGETS_TABLE, deployment_targets
from gridgap.session import run_concurrently
from gridgap.sources.tables import read_table
from gridgap.sources.warehouse import Warehouse


def regional_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with total population, mean electricity access, total displaced and urgent country count."""
    scores = resilience_scores(spark, data_dir)
    return datasets.regional_kpis(deployment_targets(scores), scores)


def priority_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked targets with map coordinates and tier colours."""
    return datasets.build_map_points(
        _load_targets(spark, data_dir), read_table(spark, data_dir, "countries")
    )


def priority_ranking_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted priority ranking shown beside the map."""
    return datasets.build_ranking_list(_load_targets(spark, data_dir))


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four component scores of each target as labelled rows."""
    return datasets.score_breakdown(_load_targets(spark, data_dir))


def monthly_climate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly temperature, solar irradiance and rainfall by country name."""
    return datasets.build_climate_trend(read_table(spark, data_dir, "raw_climate"))


def recommendation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted title and key metrics of each country's recommendation card."""
    return datasets.recommendation_cards(backfilled_targets(spark, data_dir))


def top_target_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand forecasts for the three most urgent countries."""
    return datasets.top_target_forecasts(
        _load_targets(spark, data_dir), read_table(spark, data_dir, "raw_climate")
    )


def _load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return deployment_targets(resilience_scores(spark, data_dir))
