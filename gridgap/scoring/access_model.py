"""Regression model that estimates electricity access from the other indicators, for years with no reported value."""

from math import log

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridgap.functions.numeric import clamp
from gridgap.scoring.staging import yearly_indicators
from gridgap.scratch import checkpoint
from gridgap.sources.schemas import COUNTRY_YEAR_KEY

ACCESS_COLUMN = "electricity_access_pct"

# Access plateaus as wealth rises, so the fit is piecewise linear with knots at these incomes and poverty rates.
_INCOME_KNOTS = (500, 1000, 2000, 4000, 8000)
_POVERTY_KNOTS = (10, 25, 50)
_RIDGE_PENALTY = 0.1


def estimate_access(indicators: DataFrame, train_before: int) -> DataFrame:
    """Estimate access for every country-year with one ridge regression trained on years before ``train_before``.

    The remaining years are held out, so they can be used to measure out-of-sample error.
    If the training set is empty, the estimate defaults to 50%, the midpoint of the range.
    """
    is_training = F.col(ACCESS_COLUMN).isNotNull() & (F.col("year") < train_before)
    panel = checkpoint(yearly_indicators(indicators).drop("country_name")).withColumn(
        "is_training", is_training
    )
    features = _build_features()
    training = panel.where("is_training").withColumns(features)
    min_access, max_access = training.agg(
        F.min(ACCESS_COLUMN), F.max(ACCESS_COLUMN)
    ).first()
    if min_access == max_access:
        estimate = F.lit(50.0 if min_access is None else min_access)
    else:
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(training)
        model = LinearRegression(
            labelCol=ACCESS_COLUMN, solver="normal", regParam=_RIDGE_PENALTY
        ).fit(vectors)
        terms = (
            feature * float(weight)
            for feature, weight in zip(features.values(), model.coefficients)
        )
        estimate = sum(terms, F.lit(model.intercept))
    estimate = clamp(estimate, 0.0, 100.0).alias("estimated_access_pct")
    return panel.select(*COUNTRY_YEAR_KEY, ACCESS_COLUMN, "is_training", estimate)


def _build_features() -> dict[str, Column]:
    """Build non-null features. Interaction terms give income or poverty extra weight when the other is missing."""
    log_income = F.log("gdp_per_capita")
    poverty = F.col("poverty_rate")
    log_population = F.log("population")
    features = {
        "years_since_2020": F.col("year") - 2020.0,
        "income": log_income,
        "poverty": poverty,
        "size": log_population,
        "income_unknown": log_income.isNull(),
        "poverty_unknown": poverty.isNull(),
        "size_unknown": log_population.isNull(),
        "both_unknown": log_income.isNull() & poverty.isNull(),
        "income_alone": F.when(poverty.isNull(), log_income - log(_INCOME_KNOTS[1])),
        "poverty_alone": F.when(log_income.isNull(), poverty),
        **{
            f"income_over_{knot}": F.greatest(log_income - log(knot), F.lit(0))
            for knot in _INCOME_KNOTS
        },
        **{
            f"poverty_over_{knot}": F.greatest(poverty - knot, F.lit(0))
            for knot in _POVERTY_KNOTS
        },
    }
    return {
        name: F.zeroifnull(feature.cast("double")) for name, feature in features.items()
    }
