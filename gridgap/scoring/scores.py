"""The priority score: a weighted combination of four components from 0 to 100. Higher is more urgent.

All arithmetic is decimal, so a score never depends on how the data is partitioned.
"""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridgap.functions.numeric import to_exact_decimal, clamp, round_decimal
from gridgap.scoring.staging import country_year_panel
from gridgap.sources.tables import EnergyTables

SCORE_COLUMN = "resilience_priority_score"
COMPONENT_COLUMNS = (
    "energy_vulnerability_score",
    "climate_stress_score",
    "displacement_pressure_score",
    "solar_opportunity_score",
)


class Weights(NamedTuple):
    """Component weights, given as constants or as columns for per-row weights."""

    energy: Decimal | Column = Decimal("0.4")
    climate: Decimal | Column = Decimal("0.3")
    displacement: Decimal | Column = Decimal("0.2")
    solar: Decimal | Column = Decimal("0.1")


class Scales(NamedTuple):
    """Baselines and scaling factors that convert input measurements to score points."""

    comfortable_temp_c: int | Decimal = 20
    assumed_temp_c: int | Decimal = 25
    points_per_degree: int | Decimal = 3
    sufficient_rain_mm: int | Decimal = 500
    missing_rain_mm_per_point: int | Decimal = 10
    points_per_percent_displaced: int | Decimal = 10
    irradiance_per_point: int | Decimal = 3


DEFAULT_WEIGHTS = Weights()
DEFAULT_SCALES = Scales()


def energy_vulnerability(access_pct: Column) -> Column:
    """Return the percentage of people without electricity. Null access is treated as 0%, the worst case."""
    return round_decimal(100 - to_exact_decimal(F.zeroifnull(access_pct)), 2)


def climate_stress(
    temp_c: Column, rain_mm: Column, scales: Scales = DEFAULT_SCALES
) -> Column:
    """Score annual excess heat and rainfall deficit against their baselines. Null rainfall adds no points."""
    excess_heat = (
        F.coalesce(temp_c, F.lit(scales.assumed_temp_c)) - scales.comfortable_temp_c
    )
    rain_deficit = F.greatest(F.lit(scales.sufficient_rain_mm) - rain_mm, F.lit(0))
    points = (
        excess_heat * scales.points_per_degree
        + rain_deficit / scales.missing_rain_mm_per_point
    )
    return round_decimal(clamp(points, 0, 100), 2)


def displacement_pressure(rate_pct: Column, scales: Scales = DEFAULT_SCALES) -> Column:
    """Score the displacement rate. By default, the score reaches its cap at 10% of the population."""
    return round_decimal(
        F.least(
            F.zeroifnull(rate_pct) * scales.points_per_percent_displaced, F.lit(100)
        ),
        2,
    )


def solar_opportunity(irradiance: Column, scales: Scales = DEFAULT_SCALES) -> Column:
    """Score mean solar irradiance. By default, the score reaches its cap at 300 W/m^2."""
    return round_decimal(
        F.least(F.zeroifnull(irradiance) / scales.irradiance_per_point, F.lit(100)), 2
    )


def priority_score(weights: Weights = DEFAULT_WEIGHTS) -> Column:
    """Return the weighted sum of the four rounded components. Solar is inverted, so low irradiance raises priority."""
    energy, climate, displacement, solar = map(F.col, COMPONENT_COLUMNS)
    partial_score = (
        energy * weights.energy
        + climate * weights.climate
        + displacement * weights.displacement
    )
    return round_decimal(partial_score + (100 - solar) * weights.solar, 2)


def score_panel(
    panel: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    scales: Scales = DEFAULT_SCALES,
) -> DataFrame:
    """Add the four component scores and the priority score, all non-null, to a country-year panel."""
    components = (
        energy_vulnerability(F.col("electricity_access_pct")),
        climate_stress(F.col("annual_avg_temp"), F.col("annual_precipitation"), scales),
        displacement_pressure(F.col("displacement_rate_pct"), scales),
        solar_opportunity(F.col("annual_avg_solar"), scales),
    )
    return panel.withColumns(dict(zip(COMPONENT_COLUMNS, components))).withColumn(
        SCORE_COLUMN, priority_score(weights)
    )


def resilience_scores(
    raw: EnergyTables,
    weights: Weights = DEFAULT_WEIGHTS,
    scales: Scales = DEFAULT_SCALES,
) -> DataFrame:
    """Score every country-year in the raw tables."""
    return score_panel(country_year_panel(raw), weights, scales)
