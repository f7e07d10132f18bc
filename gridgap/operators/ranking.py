"""Ranking and row numbering that avoid putting a whole table or hot key in one window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridgap.operators.joins import lookup_join
from gridgap.operators.skew import (
    HOT_KEY_ROWS,
    hot_key_condition,
    get_shuffle_partitions,
)
from gridgap.scratch import scratch_table


def rank_descending(
    df: DataFrame, score_col: str, output_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add the rank as ``output_col``: 1 plus the number of rows with a higher ``score_col``, so ties share a rank.

    The window runs only over the row counts per score, which suits rounded scores: 0 to 100 with two
    decimals gives at most 10,001 counts, regardless of input size. ``df`` is scanned twice.
    """
    score_counts = df.groupBy(*partition_by, score_col).agg(F.count("*").alias("_ties"))
    running_count = F.sum("_ties").over(
        Window.partitionBy(*partition_by).orderBy(F.desc(score_col))
    )
    ranks = score_counts.select(
        *partition_by,
        score_col,
        (running_count - F.col("_ties") + 1).cast("int").alias(output_col)
    )
    return lookup_join(df, ranks, [*partition_by, score_col])


def add_row_number(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    output_col: str,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each ``key`` (including null), sorted by ``order_by``."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    is_hot = hot_key_condition(df, key, hot_rows)
    if is_hot is None:
        return df.withColumn(output_col, row_number)
    non_hot_df = df.where(~is_hot).withColumn(output_col, row_number)
    return non_hot_df.unionByName(
        _add_row_number_by_range(df.where(is_hot), key, order_by, output_col)
    )


def _add_row_number_by_range(
    df: DataFrame, key: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Range-partition the rows, number them per partition, and offset by the key's row count in earlier partitions."""
    # The extra sort column lets a partition boundary fall between exact duplicates.
    partitioned_df = df.withColumn(
        "_copy", F.monotonically_increasing_id()
    ).repartitionByRange(
        get_shuffle_partitions(df), F.col(key), *order_by, F.col("_copy")
    )
    # Range boundaries are sampled and could change on recomputation, so materialize the partition ids.
    materialized_df = scratch_table(
        partitioned_df.select(*df.columns, F.spark_partition_id().alias("_slice"))
    )
    partition_counts = materialized_df.groupBy(key, "_slice").agg(
        F.count("*").alias("_rows")
    )
    row_offset = F.sum("_rows").over(Window.partitionBy(key).orderBy("_slice")) - F.col(
        "_rows"
    )
    join_key = F.struct(key, "_slice").alias("_part")
    local_row_number = (
        F.row_number()
        .over(Window.partitionBy(key, "_slice").orderBy(*order_by))
        .alias(output_col)
    )
    # Safe to broadcast: each boundary adds at most one offset, so there are fewer than hot keys plus partitions.
    offsets = F.broadcast(
        partition_counts.select(join_key, row_offset.alias("_before"))
    )
    numbered_df = materialized_df.select("*", join_key, local_row_number).join(
        offsets, "_part"
    )
    return numbered_df.select(
        *df.columns,
        (F.col("_before") + F.col(output_col)).cast("int").alias(output_col)
    )
