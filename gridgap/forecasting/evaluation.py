"""Out-of-sample forecast evaluation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridgap.forecasting.curve import MIN_RELIABLE_DATE_COUNT
from gridgap.forecasting.forecast import PREDICTION, compare
from gridgap.forecasting.models import fit_models
from gridgap.forecasting.series import HORIZON_DAYS
from gridgap.scratch import checkpoint


def backtest(series_df: DataFrame, holdout_days: int = 365) -> DataFrame:
    """Predict each country's last ``holdout_days`` from its earlier dates, with the training mean as a baseline.

    Countries with less than two years of training data are excluded.
    """
    last_date = F.max("date").over(Window.partitionBy("country_code"))
    split_df = checkpoint(
        series_df.withColumn(
            "is_training", F.col("date") <= F.date_sub(last_date, holdout_days)
        )
    )
    models_df = fit_models(split_df.where("is_training")).where(
        F.col("date_count") >= MIN_RELIABLE_DATE_COUNT
    )
    return compare(models_df, split_df.where("NOT is_training")).select(
        "country_code",
        "forecast_date",
        "actual",
        F.col("mean_value").alias("baseline"),
        *PREDICTION,
    )


def compute_accuracy(backtest_df: DataFrame) -> DataFrame:
    """Compute per-country accuracy metrics from :func:`backtest`. An ``error_ratio`` below 1 beats the baseline."""
    actual = F.col("actual")
    error = F.col("predicted_demand_index") - actual
    return backtest_df.groupBy("country_code").agg(
        F.count("*").alias("tested_days"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.try_divide(
            F.avg(F.abs(error)), F.avg(F.abs(F.col("baseline") - actual))
        ).alias("error_ratio"),
        F.avg(_is_within_bounds().cast("int")).alias("share_within_bounds"),
    )


def detect_drift(
    models_df: DataFrame, new_series_df: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Check new observations within each model's forecast horizon against its prediction interval.

    A country whose ``outside_share`` is well above 0.05 needs its model refitted.
    """
    scored_df = compare(models_df, new_series_df).where(
        (F.col("day") - F.col("last_day")).between(1, horizon_days)
    )
    is_outside = ~_is_within_bounds()
    outside_share = F.avg(is_outside.cast("int")).over(
        Window.partitionBy("country_code")
    )
    return scored_df.select(
        "country_code",
        "forecast_date",
        "actual",
        *PREDICTION,
        is_outside.alias("is_outside"),
        outside_share.alias("outside_share"),
    )


def assess_reliability(forecast_df: DataFrame) -> DataFrame:
    """Compute per-country reliability metrics for a forecast that includes ``observed_demand_index``.

    Reports the extent of the history, the range and interval width of the future predictions, and their ``overshoot``
    beyond the observed range. These metrics expose short series, which extrapolate poorly.
    """
    is_historical = F.col("is_historical")
    date = F.col("forecast_date")
    observed = F.col("observed_demand_index")
    predicted = F.when(~is_historical, F.col("predicted_demand_index"))
    interval_width = F.when(~is_historical, F.col("upper_bound") - F.col("lower_bound"))
    overshoot = F.greatest(
        F.lit(0.0),
        F.max(predicted) - F.max(observed),
        F.min(observed) - F.min(predicted),
    )
    return forecast_df.groupBy("country_code").agg(
        F.count_if(is_historical).cast("int").alias("date_count"),
        F.min(date).alias("first_date"),
        F.max(F.when(is_historical, date)).alias("last_date"),
        F.min(observed).alias("observed_min"),
        F.max(observed).alias("observed_max"),
        F.min(predicted).alias("forecast_min"),
        F.max(predicted).alias("forecast_max"),
        F.avg(interval_width).alias("mean_band_width"),
        F.max_by(interval_width, date).alias("last_band_width"),
        overshoot.alias("overshoot"),
    )


def _is_within_bounds() -> Column:
    return F.col("actual").between(F.col("lower_bound"), F.col("upper_bound"))
