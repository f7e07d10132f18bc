"""Deployment targets: each country's latest scored year, with a priority rank and tier."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridgap.operators.latest import last_per_key
from gridgap.operators.ranking import rank_descending
from gridgap.scoring.scores import SCORE_COLUMN
from gridgap.scratch import checkpoint
from gridgap.sources.schemas import INDICATOR_CODES

TARGETS_TABLE = "deployment_targets"
RANK_COLUMN = "deployment_priority_rank"
TIER_COLUMN = "priority_tier"

# Minimum score for each tier. Scores below every threshold fall into the lowest tier.
TIER_THRESHOLDS = {"CRITICAL": 70, "HIGH": 50, "MEDIUM": 30}
LOWEST_TIER = "LOW"
TIERS = (*TIER_THRESHOLDS, LOWEST_TIER)
URGENT_TIERS = ("CRITICAL", "HIGH")


def tier(score: Column, floors: Mapping[str, float] = TIER_THRESHOLDS) -> Column:
    """Return the highest tier whose threshold the score meets."""
    tier_cases = (
        F.when(score >= floors[name], name)
        for name in sorted(floors, key=floors.get, reverse=True)
    )
    return F.coalesce(*tier_cases, F.lit(LOWEST_TIER))


def rank_targets(
    latest_scores: DataFrame, floors: Mapping[str, float] = TIER_THRESHOLDS
) -> DataFrame:
    """Add rank and tier columns. The input must have one row per country."""
    ranked = rank_descending(
        checkpoint(latest_scores.drop("annual_avg_wind")), SCORE_COLUMN, RANK_COLUMN
    )
    return ranked.withColumn(TIER_COLUMN, tier(F.col(SCORE_COLUMN), floors))


def deployment_targets(
    scores: DataFrame, floors: Mapping[str, float] = TIER_THRESHOLDS
) -> DataFrame:
    """Rank countries by their latest year's score, even if inputs are missing for that year."""
    return rank_targets(last_per_key(scores, ["country_code"], ["year"]), floors)


def backfilled_targets(
    scores: DataFrame, floors: Mapping[str, float] = TIER_THRESHOLDS
) -> DataFrame:
    """Return targets with missing indicators imputed from ``donor_year``, the latest year with reported access.

    All four indicators are imputed from the same year for consistency. Scores and ranks are not recomputed,
    so a row with imputed access can still have a vulnerability score of 100.
    """
    return _fill_from_donor(
        rank_targets(
            last_per_key(
                scores, ["country_code"], ["year"], donor=_latest_donor_indicators()
            ),
            floors,
        )
    )


def backfill(targets: DataFrame, scores: DataFrame) -> DataFrame:
    """Impute missing indicators as in :func:`backfilled_targets`, for targets that are already ranked."""
    return _fill_from_donor(
        targets.join(
            scores.groupBy("country_code").agg(
                _latest_donor_indicators().alias("donor")
            ),
            "country_code",
        )
    )


def sort_by_priority(targets: DataFrame) -> DataFrame:
    """Sort targets with the most urgent first, breaking ties by country code."""
    return targets.orderBy(RANK_COLUMN, "country_code")


def _latest_donor_indicators() -> Column:
    year_with_access = F.when(
        F.col("electricity_access_pct").isNotNull(), F.col("year")
    )
    return F.max_by(F.struct("year", *INDICATOR_CODES), year_with_access)


def _fill_from_donor(targets: DataFrame) -> DataFrame:
    imputed_columns = {
        name: F.coalesce(name, f"donor.{name}") for name in INDICATOR_CODES
    }
    return targets.withColumns(
        {**imputed_columns, "donor_year": F.col("donor.year")}
    ).drop("donor")
