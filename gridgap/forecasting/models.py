"""Per-country demand models, from a linear trend to a piecewise-linear trend with yearly seasonality."""

from collections.abc import Callable
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridgap.forecasting.curve import (
    CHANGEPOINT_PRIOR,
    MIN_RELIABLE_DATE_COUNT,
    DAYS_PER_YEAR,
    fit_bending_trend,
    fit_seasonal_line,
)

MODEL_PARAMETERS_SCHEMA = (
    "date_count int, y_scale double, intercept double, slope double, slope_changes array<double>, "
    "seasonal array<double>, sigma double, objective double"
)
# Training series metadata stored with each model. Days are counted from 1970-01-01.
_MODEL_HISTORY_SCHEMA = "changepoints array<double>, mean_value double, first_day int, last_day int, observed_days array<int>"


def fit_linear_trends(series_df: DataFrame) -> DataFrame:
    """Fit a least-squares line per country using only aggregates. ``intercept`` is its value at ``first_date``."""
    years = F.unix_date("date") / DAYS_PER_YEAR
    demand = F.col("demand_index")
    date_count = F.count("*")
    slope = F.when(date_count > 1, F.regr_slope(demand, years)).otherwise(0.0)
    # For a perfect fit, floating-point error can make this difference slightly negative.
    squared_error = F.abs(F.regr_syy(demand, years) - slope * F.regr_sxy(demand, years))
    return series_df.groupBy("country_code").agg(
        date_count.cast("int").alias("date_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        slope.alias("slope_per_year"),
        (F.avg(demand) - slope * (F.avg(years) - F.min(years))).alias("intercept"),
        F.when(date_count > 2, F.sqrt(squared_error / date_count))
        .otherwise(0.0)
        .alias("rmse"),
    )


def fit_seasonal_trends(series_df: DataFrame) -> DataFrame:
    """Return the slope, seasonal amplitudes and RMSE of each series long enough to separate trend from seasonality."""
    model_ddl = "date_count int, slope_per_year double, yearly_amplitude double, half_yearly_amplitude double"
    models_df = _fit_per_country(
        series_df, fit_seasonal_line, f"{model_ddl}, rmse double"
    )
    return models_df.where(F.col("date_count") >= MIN_RELIABLE_DATE_COUNT)


def fit_models(
    series_df: DataFrame, bend_prior: float = CHANGEPOINT_PRIOR
) -> DataFrame:
    """Fit a forecasting model to each series, regardless of length, and return one self-contained row per model.

    ``bend_prior`` is the changepoint prior scale. Larger values make the trend more flexible.
    """
    fit_fn = partial(fit_bending_trend, bend_prior=bend_prior)
    return _fit_per_country(
        series_df, fit_fn, f"{MODEL_PARAMETERS_SCHEMA}, {_MODEL_HISTORY_SCHEMA}"
    )


def _fit_per_country(
    series_df: DataFrame,
    fit_fn: Callable[[np.ndarray, np.ndarray], dict[str, Any]],
    model_ddl: str,
) -> DataFrame:
    """Apply ``fit_fn`` to each country's series, which must have at most one row per calendar day."""
    schema = StructType.fromDDL(f"country_code string, {model_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def fit_country(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        days = group["day"].to_numpy()
        values = group["demand_index"].to_numpy()
        order = np.argsort(days)
        model = {"country_code": key[0].as_py(), **fit_fn(days[order], values[order])}
        return pa.Table.from_pylist([model], arrow_schema)

    observations_df = series_df.select(
        "country_code", F.unix_date("date").alias("day"), "demand_index"
    ).dropna()
    return observations_df.groupBy("country_code").applyInArrow(fit_country, schema)
