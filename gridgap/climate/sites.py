"""Microgrid site selection and clustering of sites that can share a design or a programme."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridgap.climate.cleaning import deduplicate_daily_records
from gridgap.functions.numeric import exact_mean
from gridgap.operators.joins import lookup_join, prefilter_by_keys
from gridgap.operators.proximity import assign_proximity_groups
from gridgap.scoring.targets import TIER_COLUMN, URGENT_TIERS
from gridgap.scratch import checkpoint
from gridgap.session import run_concurrently
from gridgap.sources.schemas import LOAD_ORDER, SITE_KEY, SITE_DAY_KEY, WEATHER_MEASURES

_PROFILE_FEATURES = dict(
    zip(("mean_solar", "mean_temp", "mean_rain", "mean_wind"), WEATHER_MEASURES)
)


def best_solar_sites(
    climate: DataFrame, targets: DataFrame, top_n: int = 3, min_days: int = 365
) -> DataFrame:
    """Return the ``top_n`` sites by mean irradiance per urgent country, requiring ``min_days`` days of readings."""
    solar_col = "solar_irradiance_wm2"
    urgent = checkpoint(
        targets.where(F.col(TIER_COLUMN).isin(*URGENT_TIERS)).select(
            "country_code", TIER_COLUMN
        )
    )
    daily = deduplicate_daily_records(
        prefilter_by_keys(
            climate.select(*SITE_DAY_KEY, *LOAD_ORDER, solar_col),
            urgent.select("country_code"),
        )
    )
    site_stats = daily.groupBy(*SITE_KEY).agg(
        exact_mean(solar_col, 2).alias("mean_solar"),
        F.count(solar_col).alias("day_count"),
    )
    # Filtering on row_number lets each task shuffle only its local top N sites per country.
    site_rank = F.row_number().over(
        Window.partitionBy("country_code").orderBy(F.desc("mean_solar"), "city")
    )
    ranked = site_stats.where(F.col("day_count") >= min_days).withColumn(
        "site_rank", site_rank
    )
    top_sites = ranked.where(F.col("site_rank") <= top_n).join(urgent, "country_code")
    return top_sites.select(
        "country_code", TIER_COLUMN, "site_rank", "city", "mean_solar", "day_count"
    )


def cluster_climate_zones(
    climate: DataFrame, num_zones: int = 6, restarts: int = 4
) -> DataFrame:
    """Cluster sites by their standardised mean irradiance, temperature, precipitation and wind speed.

    K-means can converge to a poor local optimum, so it runs ``restarts`` times and the lowest-cost model is used.
    """
    means = climate.groupBy(*SITE_KEY).agg(
        *(F.avg(measure).alias(name) for name, measure in _PROFILE_FEATURES.items())
    )
    profiles = checkpoint(means.dropna(subset=list(_PROFILE_FEATURES)))
    num_zones = profiles.select(*_PROFILE_FEATURES).distinct().limit(num_zones).count()
    if num_zones < 2:
        return profiles.withColumn("zone", F.lit(0))
    features = profiles.withColumn(
        "features", array_to_vector(F.array(*_standardise_features(profiles)))
    )
    kmeans = partial(
        KMeans, k=num_zones, maxIter=200, tol=1e-3, solver="row", predictionCol="zone"
    )
    models = run_concurrently(
        climate.sparkSession,
        *(partial(kmeans(seed=seed).fit, features) for seed in range(restarts))
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )


def group_nearby_sites(sites: DataFrame, max_hop_km: float = 10.0) -> DataFrame:
    """Group sites linked by hops of up to ``max_hop_km``, adding each group's first member, size and country count."""
    locations = sites.withColumnRenamed("code", "country_code").select(
        *SITE_KEY, "lat", "lon"
    )
    members = checkpoint(
        assign_proximity_groups(locations, max_hop_km).select(*SITE_KEY, "group")
    )
    by_country = members.groupBy("group", "country_code").agg(
        F.min("city").alias("city"), F.count("*").alias("n")
    )
    groups = by_country.groupBy("group").agg(
        F.min("country_code").alias("group_code"),
        F.min_by("city", "country_code").alias("group_city"),
        F.sum("n").alias("group_size"),
        F.count("*").alias("country_count"),
    )
    return lookup_join(members, groups, ["group"]).drop("group")


def _standardise_features(profiles: DataFrame) -> list[Column]:
    """Return a z-score column per feature, or 0 for features that vary only by rounding error."""
    stats = profiles.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in _PROFILE_FEATURES)
    ).first()
    return [
        (F.col(name) - mean) / stddev if stddev > abs(mean) * 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in zip(_PROFILE_FEATURES, stats)
    ]
