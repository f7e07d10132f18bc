"""Scoring datasets, each computed from the raw tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap.functions.times import timestamp_literal
from gridgap.scoring import analyses, scores, staging, targets
from gridgap.scoring.access_model import estimate_access
from gridgap.scratch import checkpoint
from gridgap.sources.tables import EnergyTables, read_table
from gridgap.sources.warehouse import Warehouse


def energy_access_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return electricity access, poverty, population and GDP as columns for each country and year."""
    return staging.energy_access(read_table(spark, data_dir, "raw_indicators"))


def monthly_climate_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return solar irradiance, temperature, precipitation and wind speed for each country and month."""
    return staging.monthly_climate(read_table(spark, data_dir, "raw_climate"))


def annual_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual climate aggregates used for scoring."""
    return staging.annual_climate(monthly_climate_risk(spark, data_dir))


def displacement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return displaced people as a percentage of the population."""
    displacement = read_table(spark, data_dir, "raw_displacement")
    return staging.displacement_rates(
        displacement, read_table(spark, data_dir, "raw_indicators")
    )


def country_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scoring inputs, with one row per country and year."""
    return staging.country_year_panel(EnergyTables.read(spark, data_dir))


def resilience_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four component scores and the priority score for each country and year."""
    return scores.resilience_scores(EnergyTables.read(spark, data_dir))


def deployment_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all countries with rank and tier, sorted from highest to lowest investment priority."""
    return targets.sort_by_priority(
        targets.deployment_targets(resilience_scores(spark, data_dir))
    )


def backfilled_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return targets with missing indicators imputed from the latest year with reported electricity access."""
    return targets.backfilled_targets(resilience_scores(spark, data_dir))


def targets_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Compare the point-in-time ranking at ``as_of`` with the current ranking."""
    return analyses.compare_ranking_as_of(EnergyTables.read(spark, data_dir), as_of)


def priority_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's rank and tier per year, with year-over-year changes."""
    return analyses.rank_history(resilience_scores(spark, data_dir))


def weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each country's rank to the component weights."""
    return analyses.weight_sensitivity(
        targets.deployment_targets(resilience_scores(spark, data_dir))
    )


def score_input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ranks depend on default values or on a partial year of climate data."""
    raw = EnergyTables.read(spark, data_dir)
    climate = checkpoint(staging.annual_climate(staging.monthly_climate(raw.climate)))
    panel = staging.assemble_panel(
        staging.yearly_indicators(raw.indicators),
        climate,
        staging.yearly_displacement(raw.displacement),
    )
    return analyses.input_coverage(scores.score_panel(panel), climate)


def unserved_population_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total population and the population without electricity for each priority tier."""
    return analyses.unserved_by_tier(backfilled_targets(spark, data_dir))


def access_estimation_model(
    spark: SparkSession, data_dir: str, train_before: int = 2022
) -> DataFrame:
    """Return reported electricity access and an estimate based on income, poverty, population and year."""
    return estimate_access(read_table(spark, data_dir, "raw_indicators"), train_before)
