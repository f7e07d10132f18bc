"""Datasets for KPIs, map points, score breakdowns, forecasts, climate trends and recommendation cards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridgap.forecasting.forecast import PREDICTION, demand_forecast
from gridgap.forecasting.series import mean_temperature
from gridgap.functions.mapping import map_column_values
from gridgap.functions.text import (
    fill_template,
    grouped,
    humanize,
    millions,
    or_not_available,
    percent,
)
from gridgap.operators.joins import prefilter_by_keys
from gridgap.scoring.scores import COMPONENT_COLUMNS, SCORE_COLUMN
from gridgap.scoring.targets import (
    RANK_COLUMN,
    TIER_COLUMN,
    URGENT_TIERS,
    sort_by_priority,
)

# Display colour for each tier.
TIER_COLORS = {
    "CRITICAL": "#d62728",
    "HIGH": "#ff7f0e",
    "MEDIUM": "#2ca02c",
    "LOW": "#1f77b4",
}
DEFAULT_TIER_COLOR = "#999"


def regional_kpis(targets: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row with target totals, mean electricity access over all scored years, and display labels."""
    totals = targets.agg(
        F.zeroifnull(F.sum("population")).alias("total_population"),
        scores.agg(F.avg("electricity_access_pct"))
        .scalar()
        .alias("avg_electricity_access"),
        F.zeroifnull(F.sum("total_displaced")).alias("total_displaced"),
        F.count_if(F.col(TIER_COLUMN).isin(*URGENT_TIERS)).alias("urgent_count"),
        F.count("*").alias("country_count"),
    )
    return totals.withColumns(
        {
            "population_label": millions(F.col("total_population"), 1),
            "access_label": or_not_available(percent(F.col("avg_electricity_access"))),
            "displaced_label": millions(F.col("total_displaced"), 2),
            "urgent_label": F.concat_ws(" / ", "urgent_count", "country_count"),
        }
    )


def build_map_points(targets: DataFrame, countries: DataFrame) -> DataFrame:
    """Return targets with ISO3 code, coordinates and colour. Those missing from ``countries`` get null coordinates."""
    locations = countries.select(
        F.col("code").alias("country_code"), "iso3", "lat", "lon"
    )
    return targets.join(locations, "country_code", "left").select(
        "country_code",
        "country_name",
        "iso3",
        "lat",
        "lon",
        "electricity_access_pct",
        SCORE_COLUMN,
        RANK_COLUMN,
        TIER_COLUMN,
        _tier_color(),
    )


def build_ranking_list(targets: DataFrame) -> DataFrame:
    """Build the ranking beside the map, most urgent first. Unlike the cards, electricity access is not backfilled."""
    entries = targets.select(
        "country_code",
        "country_name",
        RANK_COLUMN,
        TIER_COLUMN,
        _tier_color(),
        *_format_metric_labels(),
    )
    return sort_by_priority(entries)


def score_breakdown(targets: DataFrame) -> DataFrame:
    """Unpivot the unweighted component scores into one labelled row per target and component."""
    unpivoted = targets.unpivot(
        ["country_code", "country_name"], list(COMPONENT_COLUMNS), "component", "score"
    )
    return unpivoted.withColumn("component", humanize(F.col("component")))


def build_climate_trend(climate: DataFrame, *metrics: str) -> DataFrame:
    """Compute unrounded monthly ``metrics`` (default: all three) by country name. Missing rainfall defaults to 0."""
    by_month = climate.groupBy(
        "country_name", F.year("date").alias("year"), F.month("date").alias("month")
    )
    return build_trend_from_totals(by_month.agg(*build_trend_aggregates()), *metrics)


def build_trend_aggregates() -> list[Column]:
    """Return the sum and count expressions over daily weather that :func:`build_trend_from_totals` requires."""
    measures = {
        "temp": "max_temp_c",
        "solar": "solar_irradiance_wm2",
        "rain": "precipitation_mm",
    }
    sums = [F.sum(column).alias(f"{name}_sum") for name, column in measures.items()]
    return [
        *sums,
        *(F.count(measures[name]).alias(f"{name}_count") for name in ("temp", "solar")),
    ]


def build_trend_from_totals(totals: DataFrame, *metrics: str) -> DataFrame:
    """Roll up :func:`build_trend_aggregates` totals into the output of :func:`build_climate_trend`.

    ``totals`` must be grouped by ``country_name``, ``year`` and ``month``, or at a finer grain.
    """
    agg_exprs = {
        "avg_temp": F.try_divide(F.sum("temp_sum"), F.sum("temp_count")),
        "avg_solar": F.try_divide(F.sum("solar_sum"), F.sum("solar_count")),
        "total_rain": F.zeroifnull(F.sum("rain_sum")),
    }
    by_month = totals.where(F.col("year").isNotNull()).groupBy(
        "country_name", "year", "month"
    )
    trend = by_month.agg(
        *(agg_exprs[name].alias(name) for name in metrics or agg_exprs)
    )
    return trend.withColumn("month", F.make_date("year", "month", F.lit(1))).drop(
        "year"
    )


def recommendation_cards(backfilled_targets: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the formatted title and key metrics of each country's recommendation card, plus any ``extra_cols``."""
    title = fill_template(
        "#{rank} {name} — {tier}",
        rank=F.col(RANK_COLUMN),
        name=F.col("country_name"),
        tier=F.col(TIER_COLUMN),
    )
    return backfilled_targets.select(
        "country_code",
        title.alias("title"),
        *_format_metric_labels(),
        or_not_available(grouped(F.nullifzero("total_displaced"))).alias(
            "displaced_label"
        ),
        *extra_cols,
    )


def top_target_forecasts(
    targets: DataFrame,
    climate: DataFrame,
    top_n: int = 3,
    mean_temp: Column | None = None,
) -> DataFrame:
    """Return fitted history and forecasts for the ``top_n`` most urgent countries, fitting only their models.

    Pass ``mean_temp``, the mean temperature over all of ``climate``, to avoid an extra scan.
    """
    ranks = _get_top_ranks(targets, top_n)
    selected = climate.where(F.col("country_code").isin(*ranks))
    return _build_forecast_comparison(
        demand_forecast(
            selected, mean_temperature(climate) if mean_temp is None else mean_temp
        ),
        ranks,
    )


def get_stored_top_forecasts(
    targets: DataFrame, forecast: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the same dataset as :func:`top_target_forecasts` from a stored forecast."""
    ranks = _get_top_ranks(targets, top_n)
    return _build_forecast_comparison(
        forecast.where(F.col("country_code").isin(*ranks)), ranks
    )


def filter_forecasts_by_target(
    targets: DataFrame,
    forecast: DataFrame,
    names: Sequence[str],
    tiers: Sequence[str] = (),
) -> DataFrame:
    """Return stored forecasts for targets that exactly match ``names`` or share a name with any target in ``tiers``.

    Rows include a series label and are sorted by rank, country code and date.
    """
    matched_names = targets.where(
        F.col("country_name").isin(*names) | F.col(TIER_COLUMN).isin(*tiers)
    ).select("country_name")
    selected = targets.join(matched_names.distinct(), "country_name", "left_semi")
    selected = selected.select(
        "country_code", F.col("country_name").alias("chosen_name"), RANK_COLUMN
    )
    joined = prefilter_by_keys(forecast, selected.select("country_code")).join(
        selected, "country_code"
    )
    label = F.concat(
        "country_name",
        F.when(F.col("is_historical"), " (historical)").otherwise(" (forecast)"),
    )
    result = joined.select(
        "country_code",
        "chosen_name",
        RANK_COLUMN,
        "forecast_date",
        label.alias("series_label"),
        *PREDICTION,
    )
    return result.orderBy(RANK_COLUMN, "country_code", "forecast_date")


def filter_forecasts_by_country(
    forecast: DataFrame, *country_codes: str | None
) -> DataFrame:
    """Return stored forecasts for the given countries (default: all), sorted by country code and date."""
    codes = [code for code in country_codes if code]
    selected = forecast.where(F.col("country_code").isin(codes)) if codes else forecast
    return selected.orderBy("country_code", "forecast_date")


def build_interval_band(future_forecast: DataFrame) -> DataFrame:
    """Build each country's prediction interval polygon: upper bounds in date order, then lower bounds in reverse."""
    date_window = Window.partitionBy("country_code").orderBy("forecast_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = future_forecast.withColumns(
        {
            "step": F.row_number().over(date_window),
            "steps": F.count("*").over(full_window),
        }
    )
    stack_expr = "stack(2, step, 'upper', upper_bound, int(2 * steps + 1 - step), 'lower', lower_bound)"
    vertices = numbered.selectExpr("*", f"{stack_expr} AS (seq, side, band_value)")
    return vertices.select("country_code", "seq", "forecast_date", "side", "band_value")


def _get_top_ranks(targets: DataFrame, top_n: int) -> dict[str, int]:
    return dict(
        sort_by_priority(targets).select("country_code", RANK_COLUMN).take(top_n)
    )


def _build_forecast_comparison(forecast: DataFrame, ranks: dict[str, int]) -> DataFrame:
    return forecast.select(
        "country_code",
        "country_name",
        map_column_values("country_code", ranks).cast("int").alias(RANK_COLUMN),
        "forecast_date",
        F.when(F.col("is_historical"), "historical")
        .otherwise("forecast")
        .alias("segment"),
        *PREDICTION,
    )


def _tier_color() -> Column:
    return map_column_values(TIER_COLUMN, TIER_COLORS, DEFAULT_TIER_COLOR).alias(
        "tier_color"
    )


def _format_metric_labels() -> list[Column]:
    access_label = or_not_available(percent(F.col("electricity_access_pct")))
    return [
        access_label.alias("access_label"),
        F.col(SCORE_COLUMN).cast("string").alias("score_label"),
    ]
