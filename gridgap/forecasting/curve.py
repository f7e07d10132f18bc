"""NumPy routines to fit and evaluate a model of one daily time series. Spark calls them once per country.

The model is the piecewise-linear trend with Fourier seasonality of Taylor and Letham, "Forecasting at
Scale", The American Statistician 72(1), 2018, fitted by maximum a posteriori (MAP) estimation.
"""

from collections.abc import Mapping
from typing import Any

import numpy as np

DAYS_PER_YEAR = 365.25
FOURIER_ORDER = 10
N_CHANGEPOINTS = 25

# Separating trend from seasonality requires at least two yearly cycles.
MIN_RELIABLE_DATE_COUNT = 730

# Prior scales, assuming max-abs scaled values and time normalised to [0, 1].
CHANGEPOINT_PRIOR = 0.05
TREND_PRIOR = 5.0
SEASONALITY_PRIOR = 10.0
NOISE_PRIOR = 0.5
MIN_SIGMA = 1e-6

_MAX_ITERATIONS = 500


def fit_seasonal_line(days: np.ndarray, values: np.ndarray) -> dict[str, Any]:
    """Fit a linear trend plus yearly Fourier terms by least squares. ``days`` are days since 1970-01-01."""
    design = np.column_stack(
        [
            np.ones(len(days)),
            (days - days.mean()) / DAYS_PER_YEAR,
            _build_fourier_features(days),
        ]
    )
    weights = np.linalg.lstsq(design, values, rcond=None)[0]
    amplitudes = np.hypot(weights[2 : 2 + FOURIER_ORDER], weights[2 + FOURIER_ORDER :])
    return {
        "date_count": len(days),
        "slope_per_year": weights[1],
        "yearly_amplitude": amplitudes[0],
        "half_yearly_amplitude": amplitudes[1],
        "rmse": np.sqrt(np.mean((values - design @ weights) ** 2)),
    }


def fit_bending_trend(
    days: np.ndarray, values: np.ndarray, bend_prior: float = CHANGEPOINT_PRIOR
) -> dict[str, Any]:
    """Fit a piecewise-linear trend, seasonality and noise level. ``days`` must be distinct and ascending.

    Uses alternating minimisation: with sigma fixed, the weights solve a small lasso problem, and with the weights
    fixed, sigma has a closed form. Neither step increases the objective, and iteration stops when sigma converges.
    The priors do not depend on series length. A series with a single date gets a constant fit.
    """
    n_obs = len(days)
    y_scale = np.abs(values).max() or 1.0
    span_days = max(days[-1] - days[0], 1)
    time = (days - days[0]) / span_days
    target = values / y_scale
    changepoints = _select_changepoints(time)
    base_features = np.column_stack(
        [np.ones(n_obs), time, _build_fourier_features(days) * (n_obs > 1)]
    )
    hinge_features = np.maximum(time[:, None] - changepoints, 0)
    priors = np.array([TREND_PRIOR] * 2 + [SEASONALITY_PRIOR] * 2 * FOURIER_ORDER)

    # Use SVD: with under a year of data, the Fourier terms are too collinear for the normal equations.
    u, singular_values, vt = np.linalg.svd(base_features * priors, full_matrices=False)
    augmented = np.column_stack([hinge_features, target])
    projected = u.T @ augmented
    residuals = augmented - u @ projected
    residual_gram = residuals.T @ residuals
    deltas = np.zeros(N_CHANGEPOINTS)
    sigma = max(target.std(), MIN_SIGMA)
    for _ in range(_MAX_ITERATIONS):
        # Eliminate the base feature weights, leaving a lasso problem in the slope changes (deltas) only.
        damping = 1 / (singular_values**2 + sigma**2)
        reduced_gram = residual_gram + (projected.T * damping * sigma**2) @ projected
        deltas = _solve_lasso(
            reduced_gram[:-1, :-1], reduced_gram[:-1, -1], sigma**2 / bend_prior, deltas
        )
        weights = priors * (
            vt.T
            @ (
                singular_values
                * damping
                * (projected[:, -1] - projected[:, :-1] @ deltas)
            )
        )
        squared_error = np.sum(
            (target - base_features @ weights - hinge_features @ deltas) ** 2
        )
        variance = (
            2
            * squared_error
            / (n_obs + np.sqrt(n_obs**2 + 4 * squared_error / NOISE_PRIOR**2))
        )
        prev_sigma = sigma
        sigma = max(np.sqrt(variance), MIN_SIGMA)
        if abs(sigma - prev_sigma) <= 1e-7 * sigma:
            break

    neg_log_likelihood = n_obs * np.log(sigma) + squared_error / (2 * sigma**2)
    penalty = (
        (sigma / NOISE_PRIOR) ** 2 / 2
        + np.abs(deltas).sum() / bend_prior
        + np.sum((weights / priors) ** 2) / 2
    )
    return {
        "date_count": n_obs,
        "y_scale": y_scale,
        "intercept": weights[0],
        "slope": weights[1],
        "slope_changes": deltas,
        "seasonal": weights[2:],
        "sigma": sigma,
        "objective": neg_log_likelihood + penalty,
        "changepoints": changepoints,
        "mean_value": values.mean(),
        "first_day": days[0],
        "last_day": days[-1],
        "observed_days": days,
    }


def evaluate(
    model: Mapping[str, Any], days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predictions and standard deviations of a :func:`fit_bending_trend` model for ``days``.

    The uncertainty includes observation noise and, for future dates, new changepoints of the fitted rate and magnitude.
    Changepoints at rate r with Laplace slope changes of scale b add a variance of 2 * r * b^2 * h^3 / 3 at horizon h.
    """
    time = (days - model["first_day"]) / max(model["last_day"] - model["first_day"], 1)
    deltas = model["slope_changes"]
    hinge_term = (
        np.maximum(time[:, None] - model["changepoints"][deltas != 0], 0)
        @ deltas[deltas != 0]
    )
    y_hat = (
        model["intercept"]
        + model["slope"] * time
        + hinge_term
        + _build_fourier_features(days) @ model["seasonal"]
    )
    trend_variance = (
        2
        * N_CHANGEPOINTS
        * np.abs(deltas).mean() ** 2
        * np.maximum(time - 1, 0) ** 3
        / 3
    )
    return (
        y_hat * model["y_scale"],
        np.sqrt(model["sigma"] ** 2 + trend_variance) * model["y_scale"],
    )


def _build_fourier_features(days: np.ndarray) -> np.ndarray:
    """Build the Fourier features for yearly seasonality: sine columns first, then cosine columns."""
    powers = np.vander(
        np.exp(2j * np.pi / DAYS_PER_YEAR * days), FOURIER_ORDER + 1, increasing=True
    )[:, 1:]
    return np.hstack([powers.imag, powers.real])


def _select_changepoints(time: np.ndarray) -> np.ndarray:
    """Place changepoints at evenly spaced observations in the first 80% of the series.

    In a very short series some would fall on the first day, where they are collinear with the base slope. These are
    moved to the last day, where they do not affect the fit.
    """
    indices = np.rint(
        np.arange(1, N_CHANGEPOINTS + 1) * (len(time) * 4 // 5 - 1) / N_CHANGEPOINTS
    ).astype(int)
    return time[np.where(indices > 0, indices, -1)]


def _solve_lasso(
    gram: np.ndarray, moment: np.ndarray, penalty: float, warm_start: np.ndarray
) -> np.ndarray:
    """Minimise ``x @ gram @ x / 2 - moment @ x + penalty * sum(abs(x))`` using an active-set method."""
    gram = gram + np.eye(len(warm_start)) * 1e-11
    solution = warm_start.copy()
    signs = np.sign(warm_start)
    for _ in range(_MAX_ITERATIONS):
        active = np.flatnonzero(signs)
        candidate = np.zeros_like(solution)
        candidate[active] = np.linalg.solve(
            gram[np.ix_(active, active)], (moment - penalty * signs)[active]
        )
        sign_flips = np.flatnonzero(candidate * signs < 0)
        if sign_flips.size:
            # Step only to the first zero crossing, and remove that weight from the active set.
            step_sizes = solution[sign_flips] / (solution - candidate)[sign_flips]
            solution += step_sizes.min() * (candidate - solution)
            solution[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0
            continue
        solution = candidate
        neg_gradient = np.where(signs == 0, moment - gram @ solution, 0)
        entering_index = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering_index]) <= penalty * (1 + 1e-9):
            break
        signs[entering_index] = np.sign(neg_gradient[entering_index])
    return solution
