"""Build and publish the dashboard datasets. All seven are always updated together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridgap.dashboard import datasets
from gridgap.forecasting.forecast import FORECAST_TABLE
from gridgap.functions.numeric import round_decimal
from gridgap.operators.joins import lookup_join
from gridgap.plans.energy_run import checked_tables
from gridgap.scoring.recommendations import RECOMMENDATIONS_TABLE
from gridgap.scoring.refresh import SCORES_TABLE
from gridgap.scoring.scores import SCORE_COLUMN, score_panel
from gridgap.scoring.staging import country_year_panel, monthly_climate
from gridgap.scoring.targets import (
    RANK_COLUMN,
    TARGETS_TABLE,
    backfill,
    sort_by_priority,
    deployment_targets,
)
from gridgap.scratch import checkpoint, scratch_table
from gridgap.sources.tables import EnergyTables
from gridgap.sources.warehouse import Warehouse

_RECOMMENDATION_COLUMNS = ("advice_codes", "recommendation")


def publish_dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rebuild the datasets from the last completed run, including recommendations, without rescoring or refitting."""
    tables = checked_tables(warehouse)
    targets = tables[TARGETS_TABLE]
    recommendations = tables[RECOMMENDATIONS_TABLE].withColumn(
        SCORE_COLUMN, round_decimal(F.col(SCORE_COLUMN), 2)
    )
    return _publish_datasets(
        warehouse,
        tables[SCORES_TABLE],
        targets,
        warehouse.read("countries"),
        forecasts=datasets.get_stored_top_forecasts(targets, tables[FORECAST_TABLE]),
        trend=datasets.build_climate_trend(tables["raw_climate"]),
        cards=datasets.recommendation_cards(recommendations, *_RECOMMENDATION_COLUMNS),
    )


def refresh_dashboard(
    raw: EnergyTables, countries: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Rebuild the datasets directly from the raw tables, without data quality checks.

    The scores, the trend and the mean temperature share one monthly weather rollup. Only the daily rows of the top
    targets are read a second time.
    """
    monthly_rollup = scratch_table(
        monthly_climate(raw.climate, *datasets.build_trend_aggregates())
    )
    scores = checkpoint(score_panel(country_year_panel(raw, monthly_rollup)))
    targets = checkpoint(deployment_targets(scores))
    mean_temp = monthly_rollup.agg(
        F.try_divide(F.sum("temp_sum"), F.sum("temp_count"))
    ).scalar()
    return _publish_datasets(
        warehouse,
        scores,
        targets,
        countries,
        forecasts=checkpoint(
            datasets.top_target_forecasts(targets, raw.climate, mean_temp=mean_temp)
        ),
        trend=datasets.build_trend_from_totals(monthly_rollup),
        cards=datasets.recommendation_cards(backfill(targets, scores)),
    )


def dashboard_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Summarize the datasets written by :func:`publish_dashboard` per country, ordered by rank."""
    points = tables["priority_map_points"].select(
        "country_code", "country_name", RANK_COLUMN, "iso3", "tier_color"
    )
    forecast_counts = (
        tables["top_target_forecasts"]
        .groupBy("country_code")
        .agg(F.count("*").alias("compared_rows"))
    )
    month_counts = (
        tables["monthly_climate_trend"]
        .groupBy("country_name")
        .agg(F.count("*").alias("trend_months"))
    )
    cards = points.join(tables["recommendation_cards"], "country_code")
    cards = cards.withColumn(
        "urgent_label", tables["regional_kpis"].select("urgent_label").scalar()
    )
    overview = lookup_join(
        lookup_join(cards, forecast_counts, ["country_code"]),
        month_counts,
        ["country_name"],
    )
    return sort_by_priority(overview.fillna(0, ["compared_rows", "trend_months"]))


def _publish_datasets(
    warehouse: Warehouse,
    scores: DataFrame,
    targets: DataFrame,
    countries: DataFrame,
    forecasts: DataFrame,
    trend: DataFrame,
    cards: DataFrame,
) -> dict[str, DataFrame]:
    return warehouse.publish(
        {
            "regional_kpis": datasets.regional_kpis(targets, scores),
            "priority_map_points": datasets.build_map_points(targets, countries),
            "score_breakdown": datasets.score_breakdown(targets),
            "top_target_forecasts": forecasts,
            "forecast_interval_band": datasets.build_interval_band(
                forecasts.where("segment = 'forecast'")
            ),
            "monthly_climate_trend": trend,
            "recommendation_cards": cards,
        }
    )
