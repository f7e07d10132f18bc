"""Weather and site datasets, each computed from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from gridgap.climate import cleaning, exposure, sites
from gridgap.scoring.queries import resilience_scores
from gridgap.scoring.targets import deployment_targets
from gridgap.sources.tables import read_table
from gridgap.sources.warehouse import Warehouse


def climate_table_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the weather table by site and date, write it and read it back."""
    return cleaning.write_cleaned_tables(
        _read_climate(spark, data_dir), Warehouse.scratch(spark)
    )


def climate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from each site's history."""
    return cleaning.find_coverage_gaps(_read_climate(spark, data_dir))


def climate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperatures that are outliers for their site and calendar month."""
    return cleaning.detect_temperature_anomalies(_read_climate(spark, data_dir))


def solar_unit_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites whose solar irradiance appears to use the wrong unit, which distorts their country's score."""
    return cleaning.detect_solar_unit_mismatches(_read_climate(spark, data_dir))


def heat_and_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hot and dry day counts and longest spells per site and year."""
    return exposure.compute_heat_and_dry_spells(_read_climate(spark, data_dir))


def climate_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p10, p50 and p90 of daily weather measures per country, for system sizing."""
    return exposure.compute_approx_quantiles(_read_climate(spark, data_dir))


def best_solar_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sites by mean solar irradiance in each critical or high-priority country."""
    targets = deployment_targets(resilience_scores(spark, data_dir))
    return sites.best_solar_sites(_read_climate(spark, data_dir), targets)


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into six climate zones, so sites in a zone can share a system design."""
    return sites.cluster_climate_zones(_read_climate(spark, data_dir))


def nearby_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites connected by hops of at most 10 km, so one programme could serve each group."""
    return sites.group_nearby_sites(read_table(spark, data_dir, "weather_sites"))


def _read_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_climate")
