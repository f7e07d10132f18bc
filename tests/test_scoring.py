"""Test scores, tiers, ranks and recommendations at boundary values."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from gridgap.scoring import queries, staging
from gridgap.scoring.scores import (
    COMPONENT_COLUMNS,
    SCORE_COLUMN,
    Scales,
    Weights,
    resilience_scores,
    score_panel,
)
from gridgap.scoring.targets import (
    RANK_COLUMN,
    TIER_COLUMN,
    backfilled_targets,
    deployment_targets,
)
from tests.support import create_df, to_sorted_rows

PANEL_SCHEMA = (
    "country_code string, year int, electricity_access_pct double, annual_avg_temp decimal(22,6), "
    "annual_precipitation decimal(18,2), displacement_rate_pct decimal(18,4), annual_avg_solar decimal(22,6), "
    "poverty_rate double, population double, gdp_per_capita double"
)

# Inputs: access, temperature, precipitation, displacement rate, irradiance. Expected: four components, score, rank, tier.
CASES = {
    "displacement cap": (
        (20, 35, 100, Decimal("12.5"), 24),
        (80, 85, 100, 8, Decimal("86.7"), 1, "CRITICAL"),
    ),
    "exactly 70": ((0, 20, 500, 10, 0), (100, 0, 100, 0, 70, 2, "CRITICAL")),
    "all missing": ((None,) * 5, (100, 15, 0, 0, Decimal("54.5"), 3, "HIGH")),
    "exactly 50": ((0, 20, 500, 0, 0), (100, 0, 0, 0, 50, 4, "HIGH")),
    "climate cap, tied": ((75, 60, 0, 0, 0), (25, 100, 0, 0, 50, 4, "HIGH")),
    "exactly 30": ((50, 20, 500, 0, 0), (50, 0, 0, 0, 30, 6, "MEDIUM")),
    "just under 30": (
        (50.03, 20, 500, 0, 0),
        (Decimal("49.97"), 0, 0, 0, Decimal("29.99"), 7, "LOW"),
    ),
    "climate floor, solar cap": ((100, 10, 900, 0, 330), (0, 0, 0, 100, 0, 8, "LOW")),
}


@pytest.fixture(scope="module")
def panel(spark):
    return create_df(
        spark,
        PANEL_SCHEMA,
        [
            (name, 2024, *inputs, None, None, None)
            for name, (inputs, _) in CASES.items()
        ],
    )


def test_scores_ranks_and_tiers_at_boundary_values(panel):
    targets = to_sorted_rows(
        deployment_targets(score_panel(panel)),
        "country_code",
        *COMPONENT_COLUMNS,
        SCORE_COLUMN,
        RANK_COLUMN,
        TIER_COLUMN
    )
    assert targets == sorted((name, *expected) for name, (_, expected) in CASES.items())


def test_weights_and_tier_thresholds_are_configurable(panel):
    access_only_weights = Weights(*map(Decimal, (1, 0, 0, 0)))
    targets_df = deployment_targets(
        score_panel(panel, access_only_weights), floors={"SOME": 1, "DARK": 100}
    )
    assert to_sorted_rows(targets_df, SCORE_COLUMN) == to_sorted_rows(
        targets_df, "energy_vulnerability_score"
    )
    assert to_sorted_rows(targets_df.groupBy(TIER_COLUMN).count()) == [
        ("DARK", 3),
        ("LOW", 1),
        ("SOME", 4),
    ]


def test_scales_are_configurable(spark):
    megajoules_df = create_df(
        spark, PANEL_SCHEMA, [{"annual_avg_solar": Decimal("12.96")}]
    )
    scored_df = score_panel(
        megajoules_df,
        scales=Scales(irradiance_per_point=Decimal("0.2592"), assumed_temp_c=30),
    )
    assert to_sorted_rows(
        scored_df, "solar_opportunity_score", "climate_stress_score"
    ) == [(50, 30)]


def test_higher_electricity_access_never_increases_score(spark):
    panel_df = create_df(
        spark,
        PANEL_SCHEMA,
        [{"electricity_access_pct": step / 7} for step in range(720)],
    )
    scores = [
        score
        for _, score in sorted(
            to_sorted_rows(
                score_panel(panel_df), "electricity_access_pct", SCORE_COLUMN
            )
        )
    ]
    assert scores == sorted(scores, reverse=True)


def test_annual_climate_weights_months_equally(spark):
    daily_temps = [
        (date(2024, 1, 1), 10.0),
        (date(2024, 1, 2), 20.0),
        (date(2024, 2, 1), 30.0),
        (None, 99.0),
    ]
    climate_df = create_df(
        spark,
        "raw_climate",
        [{"date": day, "max_temp_c": temp} for day, temp in daily_temps],
    )
    annual_df = staging.annual_climate(staging.monthly_climate(climate_df))
    assert to_sorted_rows(
        annual_df, "annual_avg_temp", "annual_precipitation", "months_recorded"
    ) == [(22.5, None, 2)]


def test_backfill_uses_single_donor_year_and_preserves_score(spark):
    rows = [
        ("AA", 2021, 40, 35),
        ("AA", 2022, 45, None),
        ("AA", 2023, None, None),
        ("BB", 2023, None, 0),
    ]
    columns = ("country_code", "year", "electricity_access_pct", "poverty_rate")
    targets_df = backfilled_targets(
        score_panel(
            create_df(spark, PANEL_SCHEMA, [dict(zip(columns, row)) for row in rows])
        )
    )
    assert to_sorted_rows(
        targets_df, *columns, "energy_vulnerability_score", "donor_year"
    ) == [
        ("AA", 2023, 45, None, 100, 2022),
        ("BB", 2023, None, 0, 100, None),
    ]


def test_targets_are_sorted_by_rank(spark, sample_dir):
    ranks = [
        row[RANK_COLUMN]
        for row in queries.deployment_targets(spark, sample_dir).collect()
    ]
    assert ranks == sorted(ranks)


def test_access_model_outperforms_mean_baseline_on_holdout_years(spark, sample_dir):
    predictions_pdf = queries.access_estimation_model(spark, sample_dir).toPandas()
    assert predictions_pdf.estimated_access_pct.between(0, 100).all()
    holdout_pdf = predictions_pdf[~predictions_pdf.is_training].dropna(
        subset="electricity_access_pct"
    )
    model_error = np.linalg.norm(
        holdout_pdf.electricity_access_pct - holdout_pdf.estimated_access_pct
    )
    training_mean = predictions_pdf.electricity_access_pct[
        predictions_pdf.is_training
    ].mean()
    assert model_error <= 0.6 * np.linalg.norm(
        holdout_pdf.electricity_access_pct - training_mean
    )
