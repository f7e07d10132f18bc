"""Demand datasets, each computed from the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridgap.feeds.decode import WEATHER, decode
from gridgap.forecasting import series
from gridgap.forecasting.curve import MIN_RELIABLE_DATE_COUNT
from gridgap.forecasting.evaluation import (
    compute_accuracy,
    backtest,
    detect_drift,
    assess_reliability,
)
from gridgap.forecasting.models import (
    MODEL_PARAMETERS_SCHEMA,
    fit_linear_trends,
    fit_models,
    fit_seasonal_trends,
)
from gridgap.sources.tables import read_payloads, read_table
from gridgap.sources.warehouse import Warehouse


def daily_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand index for every daily weather row."""
    climate_df = _climate(spark, data_dir)
    return climate_df.select(
        "id",
        "country_code",
        "city",
        "date",
        series.demand_index(climate_df).alias("demand_index"),
    )


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's observed demand series, extended with the dates of the two-year forecast horizon."""
    return series.build_forecast_calendar(_climate(spark, data_dir))


def demand_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear demand trend for each country."""
    return fit_linear_trends(series.build_demand_series(_climate(spark, data_dir)))


def demand_seasonal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each country's long-term demand trend, adjusted for yearly seasonality."""
    return fit_seasonal_trends(series.build_demand_series(_climate(spark, data_dir)))


def demand_changepoint_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every country's forecasting model and return the parameters of those with at least two years of data."""
    models_df = fit_models(series.build_demand_series(_climate(spark, data_dir)))
    stored_df = Warehouse.scratch(spark).replace("demand_models", models_df)
    reliable_df = stored_df.where(stored_df.date_count >= MIN_RELIABLE_DATE_COUNT)
    return reliable_df.select(
        "country_code", *StructType.fromDDL(MODEL_PARAMETERS_SCHEMA).names
    )


def demand_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted demand for each country's last year, which is held out from training."""
    return backtest(series.build_demand_series(_climate(spark, data_dir)))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's accuracy on the holdout year, to identify forecasts reliable enough for planning."""
    return compute_accuracy(demand_forecast_backtest(spark, data_dir))


def _climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_climate")
