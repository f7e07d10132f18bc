"""Analyses of the priority ranking, including its history, weight sensitivity and input coverage."""

from datetime import datetime
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridgap.functions.numeric import round_decimal
from gridgap.functions.times import timestamp_literal
from gridgap.operators.ranking import rank_descending
from gridgap.operators.skew import ensure_min_parallelism
from gridgap.scoring.scores import (
    COMPONENT_COLUMNS,
    SCORE_COLUMN,
    Weights,
    energy_vulnerability,
    priority_score,
    resilience_scores,
)
from gridgap.scoring.targets import (
    RANK_COLUMN,
    TIER_COLUMN,
    TIER_THRESHOLDS,
    URGENT_TIERS,
    backfilled_targets,
    deployment_targets,
    tier,
)
from gridgap.scratch import checkpoint
from gridgap.session import run_concurrently
from gridgap.sources.schemas import COUNTRY_YEAR_KEY
from gridgap.sources.tables import EnergyTables


def rank_history(scores: DataFrame) -> DataFrame:
    """Return each country's rank and tier per year, with the previous calendar year's values if present."""
    ranked = rank_descending(
        checkpoint(scores.select(*COUNTRY_YEAR_KEY, SCORE_COLUMN)),
        SCORE_COLUMN,
        "year_rank",
        ["year"],
    )
    window = Window.partitionBy("country_code").orderBy("year")

    def lag_one_year(column: str) -> Column:
        return F.when(
            F.lag("year").over(window) + 1 == F.col("year"), F.lag(column).over(window)
        )

    return ranked.withColumn(TIER_COLUMN, tier(F.col(SCORE_COLUMN))).withColumns(
        {
            "previous_rank": lag_one_year("year_rank"),
            "previous_tier": lag_one_year(TIER_COLUMN),
            "score_change": round_decimal(
                F.col(SCORE_COLUMN) - lag_one_year(SCORE_COLUMN), 2
            ),
        }
    )


def compare_ranking_as_of(raw: EnergyTables, as_of: datetime) -> DataFrame:
    """Compare the current ranking with one built from rows ingested before ``as_of``, to audit a past decision."""
    raw_as_of = raw.where(F.col("ingested_at") < timestamp_literal(as_of))
    historical, current = run_concurrently(
        raw.indicators.sparkSession,
        lambda: _build_ranking_snapshot(raw_as_of, "then"),
        lambda: _build_ranking_snapshot(raw, "now"),
    )
    rank_change = (F.col("rank_then") - F.col("rank_now")).alias("places_gained")
    return historical.join(current, "country_code", "right").select("*", rank_change)


def weight_sensitivity(targets: DataFrame) -> DataFrame:
    """Return each country's score and rank range over all 84 combinations of positive weights in steps of 0.1."""
    weight_grid = [
        list(tenths)
        for tenths in product(range(1, 10), repeat=len(COMPONENT_COLUMNS))
        if sum(tenths) == 10
    ]
    weightings = F.from_json(F.lit(str(weight_grid)), "array<array<decimal(1,0)>>")
    weights = Weights(
        *(
            F.col("tenths")[index] * Decimal("0.1")
            for index in range(len(COMPONENT_COLUMNS))
        )
    )
    # Spark sizes partitions from the input and does not account for each row exploding into 84.
    repartitioned = ensure_min_parallelism(
        checkpoint(targets.select("country_code", RANK_COLUMN, *COMPONENT_COLUMNS))
    )
    rescored = repartitioned.select(
        "*", F.posexplode(weightings).alias("weighting", "tenths")
    ).select(
        "country_code", RANK_COLUMN, "weighting", priority_score(weights).alias("score")
    )
    urgent_threshold = min(TIER_THRESHOLDS[name] for name in URGENT_TIERS)
    ranked = rank_descending(rescored, "score", "rank", ["weighting"])
    return ranked.groupBy("country_code", RANK_COLUMN).agg(
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.count_if(F.col("score") >= urgent_threshold)
        .cast("int")
        .alias("urgent_weightings"),
    )


def input_coverage(scores: DataFrame, annual_climate: DataFrame) -> DataFrame:
    """Report each target's defaulted inputs, and its score and rank using its last known electricity access."""
    missing_conditions = {
        "access": ~F.col("donor_year").eqNullSafe(F.col("year")),
        "temperature": F.col("annual_avg_temp").isNull(),
        "rain": F.col("annual_precipitation").isNull(),
        "displacement": F.col("displacement_rate_pct").isNull(),
        "solar": F.col("annual_avg_solar").isNull(),
    }
    rescored = (
        backfilled_targets(scores)
        .withColumn(
            "energy_vulnerability_score",
            energy_vulnerability(F.col("electricity_access_pct")),
        )
        .withColumn("backfilled_score", priority_score())
    )
    month_counts = annual_climate.select(*COUNTRY_YEAR_KEY, "months_recorded")
    ranked = rank_descending(rescored, "backfilled_score", "backfilled_rank")
    return ranked.join(month_counts, list(COUNTRY_YEAR_KEY), "left").select(
        *COUNTRY_YEAR_KEY,
        RANK_COLUMN,
        F.concat_ws(
            ",",
            *(
                F.when(is_missing, name)
                for name, is_missing in missing_conditions.items()
            ),
        ).alias("defaulted_inputs"),
        F.zeroifnull("months_recorded").alias("months_recorded"),
        "backfilled_score",
        "backfilled_rank",
    )


def unserved_by_tier(targets: DataFrame) -> DataFrame:
    """Aggregate total, unserved and displaced population by tier, with each tier's share of all unserved people."""
    without_access = F.col("population") * (100 - F.col("electricity_access_pct")) / 100
    tier_totals = targets.groupBy(TIER_COLUMN).agg(
        F.count("*").alias("country_count"),
        F.zeroifnull(F.sum("population")).alias("population"),
        F.zeroifnull(F.sum(without_access)).alias("people_without_access"),
        F.zeroifnull(F.sum("total_displaced")).alias("total_displaced"),
        F.count_if(without_access.isNull()).alias("unknown_count"),
    )
    total_unserved = F.sum("people_without_access").over(Window.partitionBy())
    return tier_totals.withColumn(
        "share_of_unserved", F.try_divide("people_without_access", total_unserved)
    )


def _build_ranking_snapshot(raw: EnergyTables, suffix: str) -> DataFrame:
    targets = deployment_targets(
        resilience_scores(raw).select(*COUNTRY_YEAR_KEY, SCORE_COLUMN)
    )
    aliases = {
        "year": "year",
        SCORE_COLUMN: "score",
        RANK_COLUMN: "rank",
        TIER_COLUMN: "tier",
    }
    return targets.withColumnsRenamed(
        {name: f"{alias}_{suffix}" for name, alias in aliases.items()}
    )
