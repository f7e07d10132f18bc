"""Tests for the demand models, using synthetic series with known ground truth and reference solvers."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from gridgap.forecasting import queries
from gridgap.forecasting.curve import evaluate, fit_bending_trend
from gridgap.forecasting.evaluation import compute_accuracy, backtest
from gridgap.forecasting.series import (
    demand_index,
    build_demand_series,
    build_forecast_calendar,
)
from gridgap.sources.tables import read_table
from tests.support import create_df, to_sorted_rows

KEY = ["country_code", "forecast_date"]
DAYS = np.arange(19_000, 20_200)
NOISE = np.random.default_rng(5).normal(0, 1, len(DAYS))


def true_curve(days):
    return (
        60 + 0.01 * np.maximum(days - 19_500, 0) + 6 * np.sin(2 * np.pi * days / 365.25)
    )


def fourier_terms(days):
    return [
        trig_fn(2 * np.pi * k * days / 365.25)
        for trig_fn in (np.sin, np.cos)
        for k in range(1, 11)
    ]


def to_epoch_days(dates):
    return np.array(dates, dtype="datetime64[D]").astype(int)


def weather(spark, *rows):
    columns = (
        "country_code",
        "date",
        "max_temp_c",
        "solar_irradiance_wm2",
        "precipitation_mm",
    )
    return create_df(
        spark,
        "raw_climate",
        [{"id": n, **dict(zip(columns, row))} for n, row in enumerate(rows)],
    )


def test_missing_temperature_is_imputed_with_global_mean(spark):
    df = weather(
        spark,
        ("A", None, 30, 20, 10),
        ("A", None, None, None, None),
        ("B", None, 20, 150, 80),
    )
    assert to_sorted_rows(df.select("id", demand_index(df).alias("index"))) == [
        (0, 77),
        (1, 77.5),
        (2, 30),
    ]


def test_forecast_calendar_preserves_gaps_and_extends_from_last_date(spark):
    df = weather(spark, *(("A", date(2024, 1, day), 20) for day in (1, 2, 5, 5)))
    calendar = to_sorted_rows(
        build_forecast_calendar(df, horizon_days=2), "forecast_date", "is_historical"
    )
    assert calendar == [(date(2024, 1, day), day <= 5) for day in (1, 2, 5, 6, 7)]


@pytest.mark.parametrize(
    "values",
    [
        true_curve(DAYS) + NOISE,
        true_curve(DAYS),
        NOISE,
        50.0 + 9 * (DAYS > 19_700),
        0.0 * DAYS,
        0.0 * DAYS - 7,
    ]
    + [(true_curve(DAYS) + NOISE)[:count] for count in (60, 365, 729)],
    ids=[
        "noisy",
        "noiseless",
        "only noise",
        "step",
        "zero",
        "constant",
        "60 dates",
        "365 dates",
        "729 dates",
    ],
)
def test_fit_objective_is_no_worse_than_iteratively_reweighted_ridge(values):
    days, count = DAYS[: len(values)], len(values)
    model = fit_bending_trend(days, values)
    target = values / (np.abs(values).max() or 1)
    time = np.linspace(0, 1, count)
    knots = time[[round(j * (4 * count // 5 - 1) / 25) for j in range(1, 26)]]
    design = np.column_stack(
        [
            np.ones(count),
            time,
            np.maximum(time[:, None] - knots, 0),
            *fourier_terms(days),
        ]
    )

    def objective(weights, sigma):
        nll = count * np.log(sigma) + np.sum((target - design @ weights) ** 2) / (
            2 * sigma**2
        )
        linear, slope_changes, seasonal = np.split(weights, [2, 27])
        return (
            nll
            + 2 * sigma**2
            + np.abs(slope_changes).sum() / 0.05
            + linear @ linear / 50
            + seasonal @ seasonal / 200
        )

    fitted_weights = np.r_[
        model["intercept"], model["slope"], model["slope_changes"], model["seasonal"]
    ]
    assert objective(fitted_weights, model["sigma"]) == pytest.approx(
        model["objective"], abs=1e-6
    )

    gram, weights, sigma = design.T @ design, np.ones(47), 1e-6
    for _ in range(500):
        penalties = np.r_[
            [1 / 25] * 2, 20 / np.maximum(np.abs(weights[2:27]), 1e-14), [1 / 100] * 20
        ]
        weights = np.linalg.solve(
            gram + sigma**2 * np.diag(penalties), design.T @ target
        )
        sigma = max(np.sqrt(np.mean((target - design @ weights) ** 2)), 1e-6)
    assert model["objective"] <= objective(weights, sigma) + 1e-3


def test_fit_recovers_known_changepoint_seasonality_and_noise():
    model = fit_bending_trend(DAYS, true_curve(DAYS) + NOISE)
    future_days = DAYS[-1] + np.arange(731)
    forecast, std = evaluate(model, future_days)
    assert np.abs(forecast - true_curve(future_days)).mean() < 0.5
    assert np.count_nonzero(model["slope_changes"]) <= 8
    assert std[0] == pytest.approx(1, abs=0.06)
    assert (np.diff(std) > 0).all()


def test_forecast_std_matches_simulated_future_changepoints():
    model = fit_bending_trend(DAYS, true_curve(DAYS) + NOISE)
    rng = np.random.default_rng(6)
    horizon = 730 / (DAYS[-1] - DAYS[0])
    scale = np.abs(model["slope_changes"]).mean()
    drifts = [
        rng.laplace(0, scale, n) @ rng.uniform(0, horizon, n)
        for n in rng.poisson(25 * horizon, 20_000)
    ]
    simulated_std = np.hypot(np.std(drifts), model["sigma"]) * model["y_scale"]
    assert evaluate(model, DAYS[-1:] + 730)[1][0] == pytest.approx(
        simulated_std, rel=0.03
    )


def test_forecast_is_stable_when_one_observation_is_added():
    future_days = DAYS[729] + np.arange(1, 731)
    models = (
        fit_bending_trend(DAYS[:count], (true_curve(DAYS) + NOISE)[:count])
        for count in (729, 730)
    )
    forecast_before, forecast_after = (
        evaluate(model, future_days)[0] for model in models
    )
    assert np.abs(forecast_before - forecast_after).max() < 0.3


@pytest.mark.parametrize("count", [2, 5, 13, 30])
def test_short_series_forecast_is_numerically_stable(count):
    values = (true_curve(DAYS) + NOISE)[:count]
    future = DAYS[count] + np.arange(730)
    base, perturbed = (
        evaluate(fit_bending_trend(DAYS[:count], values + e * NOISE[:count]), future)
        for e in (0, 1e-14)
    )
    assert np.abs(np.subtract(base, perturbed)).max() < 1e-4


def test_backtest_outperforms_constant_baseline_with_expected_interval_coverage(
    spark, sample_dir
):
    backtest_df = queries.demand_forecast_backtest(spark, sample_dir)
    backtest_pdf = backtest_df.toArrow().to_pandas()
    abs_errors = (
        backtest_pdf[["predicted_demand_index", "baseline"]]
        .sub(backtest_pdf.actual, axis=0)
        .abs()
    )
    mae = abs_errors.groupby(backtest_pdf.country_code).mean()
    ratios = mae.predicted_demand_index / mae.baseline
    assert ratios.median() <= 0.8
    assert (
        0.85
        <= backtest_pdf.actual.between(
            backtest_pdf.lower_bound, backtest_pdf.upper_bound
        ).mean()
        <= 0.99
    )
    assert dict(
        to_sorted_rows(compute_accuracy(backtest_df), "country_code", "error_ratio")
    ) == pytest.approx(ratios.to_dict())


def test_holdout_values_do_not_leak_into_training(spark):
    def make_series(code, length, holdout_shift):
        values = (true_curve(DAYS) + NOISE)[:length] + holdout_shift * (
            np.arange(length) >= length - 365
        )
        return [
            (code, date(2022, 1, 1) + timedelta(n), value)
            for n, value in enumerate(values)
        ]

    rows = (
        make_series("calm", 1095, 0)
        + make_series("jumps", 1095, 500)
        + make_series("a day short", 1094, 0)
    )
    backtest_df = backtest(
        create_df(spark, "country_code string, date date, demand_index double", rows)
    )
    assert to_sorted_rows(backtest_df.groupBy("country_code").count()) == [
        ("calm", 365),
        ("jumps", 365),
    ]
    assert backtest_df.drop("country_code", "actual").distinct().count() == 365
    assert backtest_df.first().baseline == pytest.approx(
        (true_curve(DAYS) + NOISE)[:730].mean()
    )
