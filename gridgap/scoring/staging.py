"""Staging transformations that aggregate the raw energy tables to country-year grain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridgap.functions.numeric import exact_mean, exact_sum, percent_of, round_decimal
from gridgap.operators.joins import lookup_join
from gridgap.sources.schemas import (
    COUNTRY_YEAR_KEY,
    DISPLACED_GROUPS,
    INDICATOR_CODES,
    LOAD_ORDER,
)
from gridgap.sources.tables import EnergyTables


def energy_access(indicators: DataFrame) -> DataFrame:
    """Pivot indicators to columns by country code, name and year, taking the maximum of any duplicates."""
    return (
        _filter_scoring_indicators(indicators)
        .groupBy("country_code", "country_name", "year")
        .agg(*_max_indicator_aggregates())
    )


def yearly_indicators(indicators: DataFrame) -> DataFrame:
    """Pivot like :func:`energy_access`, but keep one row per year for a renamed country, using its latest name."""
    latest_name = F.max_by("country_name", F.struct(*LOAD_ORDER)).alias("country_name")
    pivoted = (
        _filter_scoring_indicators(indicators)
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(latest_name, *_max_indicator_aggregates())
    )
    return pivoted.select("country_code", "country_name", "year", *INDICATOR_CODES)


def monthly_climate(climate: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate climate metrics and any ``extra_aggs`` by country and month, without deduplicating rows."""
    month_columns = [F.year("date").alias("year"), F.month("date").alias("month")]
    return climate.groupBy("country_code", "country_name", *month_columns).agg(
        exact_mean("solar_irradiance_wm2", 2).alias("avg_solar_irradiance"),
        exact_mean("max_temp_c", 2).alias("avg_max_temp_c"),
        round_decimal(exact_sum("precipitation_mm"), 2).alias("total_precipitation_mm"),
        exact_mean("wind_speed_ms", 2).alias("avg_wind_speed_ms"),
        F.count("*").alias("days_recorded"),
        *extra_aggs,
    )


def annual_climate(monthly: DataFrame) -> DataFrame:
    """Roll up :func:`monthly_climate` by year. Months are weighted equally and partial years are not extrapolated."""
    valid_months = monthly.where(F.col("year").isNotNull())
    return valid_months.groupBy(*COUNTRY_YEAR_KEY).agg(
        F.avg("avg_solar_irradiance").alias("annual_avg_solar"),
        F.avg("avg_max_temp_c").alias("annual_avg_temp"),
        round_decimal(F.sum("total_precipitation_mm"), 2).alias("annual_precipitation"),
        F.avg("avg_wind_speed_ms").alias("annual_avg_wind"),
        F.expr("bit_count(bit_or(shiftleft(1, month)))").alias("months_recorded"),
    )


def displacement_rates(displacement: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return every displacement row with its total as a percentage of that year's population."""
    population_rows = indicators.where(
        F.col("indicator_code") == INDICATOR_CODES["population"]
    )
    population = population_rows.groupBy(*COUNTRY_YEAR_KEY).agg(
        F.max("value").alias("population")
    )
    return lookup_join(displacement, population, COUNTRY_YEAR_KEY).select(
        "country_code",
        "country_name",
        "year",
        *DISPLACED_GROUPS,
        "total_displaced",
        _displacement_rate(),
    )


def yearly_displacement(displacement: DataFrame) -> DataFrame:
    """Return the maximum reported displacement total for each country and year."""
    return displacement.groupBy(*COUNTRY_YEAR_KEY).agg(
        F.max("total_displaced").alias("total_displaced")
    )


def assemble_panel(
    indicators: DataFrame, climate: DataFrame, displacement: DataFrame
) -> DataFrame:
    """Left join climate and displacement onto indicators. Each input must be unique by country and year."""
    join_keys = list(COUNTRY_YEAR_KEY)
    joined = indicators.join(climate, join_keys, "left").join(
        displacement, join_keys, "left"
    )
    return joined.select(
        *indicators.columns,
        "annual_avg_solar",
        "annual_avg_temp",
        "annual_precipitation",
        "annual_avg_wind",
        "total_displaced",
        _displacement_rate(),
    )


def country_year_panel(
    raw: EnergyTables, monthly: DataFrame | None = None
) -> DataFrame:
    """Build all scoring inputs per country and year, scanning each raw table once.

    Pass a materialized :func:`monthly_climate` result as ``monthly`` to skip scanning the daily climate data.
    """
    climate = annual_climate(
        monthly_climate(raw.climate) if monthly is None else monthly
    )
    return assemble_panel(
        yearly_indicators(raw.indicators),
        climate,
        yearly_displacement(raw.displacement),
    )


def _filter_scoring_indicators(indicators: DataFrame) -> DataFrame:
    return indicators.where(F.col("indicator_code").isin(*INDICATOR_CODES.values()))


def _max_indicator_aggregates() -> list[Column]:
    indicator = F.col("indicator_code")
    value = F.col("value")
    return [
        F.max(F.when(indicator == code, value)).alias(name)
        for name, code in INDICATOR_CODES.items()
    ]


def _displacement_rate() -> Column:
    return percent_of(F.col("total_displaced"), F.col("population")).alias(
        "displacement_rate_pct"
    )
