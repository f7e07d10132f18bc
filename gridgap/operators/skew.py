"""Helpers for detecting data skew and balancing work across partitions."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One task sorts or joins this many rows in a few seconds.
HOT_KEY_ROWS = 500_000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the table.
_MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 200


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, before AQE coalesces small partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Return a shuffle partition count that scales with ``df``, so each partition holds at most about one input split."""
    return max(get_shuffle_partitions(df), df.rdd.getNumPartitions())


def hot_key_condition(
    df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
) -> Column | None:
    """Return a predicate matching ``key`` values with roughly ``hot_rows`` rows or more, or None if there are none.

    Null counts as a value. Row counts are estimated from a sample of the key column, so use the predicate only
    to choose how rows are partitioned. Query results must never depend on it.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_rows)
    key_counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(F.count("*").alias("_rows"))
    )
    hot_key_counts = key_counts.where(F.col("_rows") >= hot_rows * fraction).orderBy(
        F.desc("_rows")
    )
    hot_keys = [row[key] for row in hot_key_counts.take(_MAX_HOT_KEYS)]
    if not hot_keys:
        return None
    in_hot_keys = F.col(key).isin([value for value in hot_keys if value is not None])
    return F.when(F.col(key).isNull(), None in hot_keys).otherwise(in_hot_keys)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than the cluster has cores. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Remove exact duplicate rows from a streaming DataFrame.

    Streaming ``dropDuplicates`` shuffles every row, which would send all duplicates of a row to one task. To limit
    that skew, each task first deduplicates its own Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
