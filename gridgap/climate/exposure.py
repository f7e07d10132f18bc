"""Exposure metrics not captured by annual means: heat spells, dry spells and quantiles of daily values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridgap.climate.cleaning import deduplicate_daily_records
from gridgap.operators.presence import longest_run
from gridgap.sources.schemas import LOAD_ORDER, SITE_KEY, SITE_DAY_KEY, WEATHER_MEASURES

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def compute_heat_and_dry_spells(
    climate: DataFrame, hot_above_c: float = 30, dry_below_mm: float = 1
) -> DataFrame:
    """Compute hot and dry day counts and longest spells per site and year. A missing day or null ends a spell."""
    flags = {
        "hot": F.col("max_temp_c") > hot_above_c,
        "dry": F.col("precipitation_mm") < dry_below_mm,
    }
    daily = deduplicate_daily_records(
        climate.withColumns(flags).select(*SITE_DAY_KEY, *LOAD_ORDER, *flags)
    )
    day_numbers = daily.withColumns(
        {flag: F.when(F.col(flag), F.dayofyear("date")) for flag in flags}
    )
    return day_numbers.groupBy(*SITE_KEY, F.year("date").alias("year")).agg(
        F.count("*").cast("int").alias("days_observed"),
        *(F.count(flag).cast("int").alias(f"{flag}_days") for flag in flags),
        *(
            longest_run(F.col(flag), limit=366).alias(f"longest_{flag}_spell")
            for flag in flags
        ),
    )


def compute_approx_quantiles(
    climate: DataFrame, relative_error: float = 0.002
) -> DataFrame:
    """Estimate p10, p50 and p90 of each daily measure per country in a single scan using mergeable sketches."""
    probabilities = list(QUANTILES.values())
    accuracy = round(1 / relative_error)
    agg_exprs = (
        F.struct(
            F.count(name).alias("n"),
            F.percentile_approx(name, probabilities, accuracy).alias("at"),
        ).alias(name)
        for name in WEATHER_MEASURES
    )
    wide = climate.groupBy("country_code").agg(*agg_exprs)
    unpivoted = wide.unpivot(
        "country_code", list(WEATHER_MEASURES), "measure", "summary"
    ).where("summary.n > 0")
    quantile_cols = (
        F.col("summary.at")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return unpivoted.select(
        "country_code",
        "measure",
        F.col("summary.n").alias("value_count"),
        *quantile_cols,
    )
