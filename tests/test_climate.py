"""Tests for weather analyses that have no exact SQL equivalent."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridgap.climate import queries
from gridgap.climate.exposure import (
    QUANTILES,
    compute_heat_and_dry_spells,
    compute_approx_quantiles,
)
from gridgap.climate.sites import cluster_climate_zones, group_nearby_sites
from gridgap.sources.schemas import WEATHER_MEASURES
from tests.support import assert_same_rows, create_df, to_sorted_rows, run_sql


def test_spell_ends_at_date_gap_null_or_year_boundary(spark):
    temperatures = {0: 31, 1: 31, 2: 31, 3: 31, 4: 31, 6: 31, 7: None, 8: 31, 9: 30}
    rows = [
        {
            "id": n,
            "date": date(2024, 12, 30) + timedelta(n),
            "max_temp_c": temp,
            "ingested_at": datetime(2025, 2, 1),
        }
        for n, temp in temperatures.items()
    ]
    spells_df = compute_heat_and_dry_spells(create_df(spark, "raw_climate", rows)).drop(
        "country_code", "city"
    )
    assert to_sorted_rows(spells_df) == [(2024, 2, 2, 0, 2, 0), (2025, 7, 5, 0, 3, 0)]


def test_approx_quantiles_stay_accurate_when_merging_many_sketches(spark):
    permuted_id = (F.col("id") * 7919 % 200_000).cast("double")
    columns = {
        "country_code": F.lit("AA"),
        **dict.fromkeys(WEATHER_MEASURES, permuted_id),
    }
    climate_df = spark.range(200_000, numPartitions=300).withColumns(columns)
    for estimates in to_sorted_rows(compute_approx_quantiles(climate_df), *QUANTILES):
        assert estimates == pytest.approx((20_000, 100_000, 180_000), abs=2_000)


def test_zone_inertia_is_close_to_best_local_kmeans_run(spark, sample_dir):
    zones_df = queries.climate_zones(spark, sample_dir)
    means = ", ".join(f"avg({measure})" for measure in WEATHER_MEASURES)
    profiles_sql = f"FROM (SELECT country_code, city, {means} FROM raw_climate GROUP BY ALL) WHERE COLUMNS(*) IS NOT NULL"
    assert_same_rows(zones_df.drop("zone"), run_sql(profiles_sql, sample_dir))

    zones_pdf = zones_df.toPandas()
    points, zones = zones_pdf.filter(like="mean_").to_numpy(), zones_pdf.zone.to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def centroid_sq_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
        sq_distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(15):
            sq_distances = centroid_sq_distances(sq_distances.argmin(axis=1))
        return sq_distances.min(axis=1).sum()

    assert set(zones) == set(range(6))
    assert (centroid_sq_distances(zones).argmin(axis=1) == zones).mean() >= 0.99
    assert centroid_sq_distances(zones)[
        np.arange(len(zones)), zones
    ].sum() <= 1.25 * min(map(kmeans_inertia, range(200)))


@pytest.mark.parametrize(
    "temperatures, zone_count", [([20], 1), ([20, 20, 20], 1), ([20, 20, 35], 2)]
)
def test_zone_count_is_capped_by_distinct_profiles(spark, temperatures, zone_count):
    defaults = dict.fromkeys(WEATHER_MEASURES, 0.1)
    rows = [
        {**defaults, "city": str(n), "max_temp_c": temp}
        for n, temp in enumerate([*temperatures, None])
    ]
    zones = to_sorted_rows(
        cluster_climate_zones(create_df(spark, "raw_climate", rows)), "zone"
    )
    assert (len(zones), len(set(zones))) == (len(temperatures), zone_count)


def test_site_groups_cross_borders_and_the_date_line(spark):
    sites = [
        ("B", "a", 179.9),
        ("A", "z", 179.98),
        ("A", "Z", -179.94),
        ("A", "twin", -179.94),
        ("A", "far", -179.8),
    ]
    sites_df = create_df(
        spark,
        "weather_sites",
        [(code, "Name", city, 0.0, lon) for code, city, lon in sites],
    )
    assert to_sorted_rows(group_nearby_sites(sites_df)) == [
        ("A", "Z", "A", "Z", 4, 2),
        ("A", "far", "A", "far", 1, 1),
        ("A", "twin", "A", "Z", 4, 2),
        ("A", "z", "A", "Z", 4, 2),
        ("B", "a", "A", "Z", 4, 2),
    ]
