"""Skew-tolerant equi-joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridgap.operators.skew import (
    HOT_KEY_ROWS,
    hot_key_condition,
    get_shuffle_partitions,
)

MAX_BROADCAST_KEYS = 1_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which must be unique on the join keys.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle.
    A table just aggregated by the join key does not, so a plain join would process the hot key in a single task.
    Adding a hash of the key to the join condition forces Spark to shuffle both sides for the join itself.
    """
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if any(df_types[key] != lookup_types[key] for key in keys):
        raise TypeError(
            f"The key ({', '.join(keys)}) must have the same types on both sides"
        )
    key_hash = F.xxhash64(*keys).alias("_digest")
    joined_df = df.select("*", key_hash).join(
        lookup_df.select("*", key_hash), ["_digest", *keys], how
    )
    return joined_df.select(
        *df.columns, *(column for column in lookup_df.columns if column not in keys)
    )


def salted_left_join(
    left: DataFrame, right: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Left join on a key that may be duplicated and skewed on either side.

    AQE can split only the left side of a left join, so hot keys on the right side are salted across
    tasks, and the matching left rows are replicated for every salt value.
    """
    right = right.where(F.col(key).isNotNull())
    is_hot = hot_key_condition(right, key, hot_rows)
    if is_hot is None:
        return left.join(right, key, "left")
    n_salts = get_shuffle_partitions(left)
    salt = F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(n_salts))
    salted_right = right.withColumns(
        {"_salt": F.when(is_hot, salt).otherwise(0), "_matched": F.lit(True)}
    )
    replicated_left = left.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))),
    )
    joined_df = replicated_left.join(salted_right, [key, "_salt"], "left")
    return joined_df.where(~is_hot | F.col("_matched")).drop("_salt", "_matched")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` with a semi join, if ``keys_df`` is small enough to broadcast.

    Otherwise return ``df`` unchanged, because shuffling a large table just to filter it costs more than it saves.
    Callers must therefore filter by ``keys_df`` again after aggregating.
    """
    return (
        df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
        if keys_df.count() <= max_keys
        else df
    )
