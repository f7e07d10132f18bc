"""Deduplication, gap detection and anomaly detection for the daily weather table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridgap.operators.joins import lookup_join, prefilter_by_keys
from gridgap.operators.latest import last_per_key
from gridgap.operators.presence import gaps, split_off_repeats
from gridgap.scratch import checkpoint
from gridgap.sources.schemas import LOAD_ORDER, SITE_KEY, SITE_DAY_KEY
from gridgap.sources.warehouse import Warehouse

# Conversion factor from megajoules per day to mean power in watts.
WATTS_PER_DAILY_MEGAJOULE = 1e6 / 86_400
# Upper bound on daily solar radiation anywhere on Earth, in MJ/m².
MAX_DAILY_MEGAJOULES = 50


def deduplicate_daily_records(climate: DataFrame) -> DataFrame:
    """Return the entire latest row per site and date, with the original row count in ``copies``.

    Only potential duplicates are sorted and shuffled to find the latest row.
    """
    unique_rows, candidates = split_off_repeats(
        climate.where(F.col("date").isNotNull()), SITE_KEY, F.unix_date("date")
    )
    latest_rows = last_per_key(
        candidates, SITE_DAY_KEY, LOAD_ORDER, copies=F.count("*")
    )
    return latest_rows.unionByName(
        unique_rows.withColumn("copies", F.lit(1).cast("bigint"))
    )


def write_cleaned_tables(climate: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write deduplicated records to ``climate_days`` and rows with a null date to ``climate_undated``."""
    tables = {
        "climate_days": deduplicate_daily_records(climate),
        "climate_undated": climate.where(F.col("date").isNull()),
    }
    return warehouse.publish(tables)["climate_days"]


def find_coverage_gaps(climate: DataFrame) -> DataFrame:
    """Return the missing date ranges between each site's first and last date."""
    return gaps(climate, SITE_KEY, F.unix_date("date")).select(
        *SITE_KEY,
        F.date_from_unix_date("first").alias("gap_start"),
        F.date_from_unix_date("last").alias("gap_end"),
        (F.col("last") - F.col("first") + 1).alias("missing_days"),
    )


def detect_temperature_anomalies(
    climate: DataFrame, z_limit: float = 4.0, min_samples: int = 30
) -> DataFrame:
    """Return temperatures more than ``z_limit`` standard deviations from the site's mean for that calendar month."""

    def z_score(column: str) -> Column:
        return F.try_divide(F.col(column) - F.col("usual_temp_c"), "spread")

    readings = climate.select("id", *SITE_DAY_KEY, "max_temp_c").dropna(
        subset=["date", "max_temp_c"]
    )
    with_month = readings.withColumn("month", F.month("date"))
    group_keys = [*SITE_KEY, "month"]
    monthly_stats = with_month.groupBy(*group_keys).agg(
        F.count("*").alias("peers"),
        F.avg("max_temp_c").alias("usual_temp_c"),
        F.stddev_samp("max_temp_c").alias("spread"),
        F.min("max_temp_c").alias("coldest"),
        F.max("max_temp_c").alias("hottest"),
    )
    # A group can only contain anomalies if its min or max is one, so filtering first keeps the lookup table small.
    has_anomaly = (F.col("peers") >= min_samples) & (
        (z_score("hottest") > z_limit) | (z_score("coldest") < -z_limit)
    )
    flagged = checkpoint(monthly_stats.where(has_anomaly))
    joined = lookup_join(
        prefilter_by_keys(with_month, flagged.select(*group_keys)),
        flagged,
        group_keys,
        "inner",
    )
    scored = joined.select(
        *readings.columns, "usual_temp_c", z_score("max_temp_c").alias("z_score")
    )
    return scored.where(F.abs("z_score") > z_limit)


def detect_solar_unit_mismatches(
    climate: DataFrame, min_fraction: float = 0.9
) -> DataFrame:
    """Return sites whose solar readings look like daily MJ/m² rather than mean W/m², with the converted mean.

    The provider reports daily sums, which are stored unconverted. Interpreted as watts, they are less than a tenth
    of the true value, which inflates the country's urgency and suppresses its solar power recommendation.
    A site is flagged if at least ``min_fraction`` of its ``readings``, however few, are low enough to be daily sums.
    """
    solar = F.col("solar_irradiance_wm2")
    site_stats = climate.groupBy(*SITE_KEY).agg(
        F.count(solar).alias("readings"),
        F.avg((solar <= MAX_DAILY_MEGAJOULES).cast("int")).alias("low_share"),
        F.max(solar).alias("max_solar"),
        F.avg(solar).alias("mean_solar"),
    )
    flagged = site_stats.where(F.col("low_share") >= min_fraction)
    return flagged.withColumn(
        "converted_mean_solar", F.col("mean_solar") * WATTS_PER_DAILY_MEGAJOULE
    )
