"""Deduplication and upserts that keep one complete row per key.

These use aggregates rather than window functions: partial aggregation runs before the shuffle, so a key with
billions of duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by``. ``extra_aggs`` adds aggregates over all of the key's rows."""
    return _select_row_per_key(F.max, df, keys, order_by, extra_aggs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. ``extra_aggs`` adds aggregates over all of the key's rows."""
    return _select_row_per_key(F.min, df, keys, order_by, extra_aggs)


def upsert_changes(
    base_df: DataFrame,
    changes: Sequence[DataFrame],
    keys: Sequence[str],
    newest_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert successive batches of ``changes`` into ``base_df``. Keys, including null, must be unique in each input.

    The row with the greatest ``newest_by`` values is kept, with ties going to the latest batch. ``base_df`` is
    not shuffled as long as the changes are small enough to broadcast.
    """
    if not changes:
        return base_df
    key = F.struct(*keys).alias("_key")
    keyed_base, *keyed_changes = (
        df.select("*", key, F.lit(i).alias("_turn"))
        for i, df in enumerate([base_df, *changes])
    )
    all_changes = reduce(DataFrame.union, keyed_changes)
    candidates = (
        all_changes.unionByName(keyed_base.join(all_changes, "_key", "left_semi"))
        if newest_by
        else all_changes
    )
    latest_df = last_per_key(candidates, ["_key"], [*newest_by, "_turn"])
    return latest_df.unionByName(
        keyed_base.join(all_changes, "_key", "left_anti")
    ).select(*base_df.columns)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    other_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    selected_row = agg_func(F.struct(*order_by, *other_columns)).alias("_winner")
    grouped_df = df.groupBy(*keys).agg(
        selected_row, *(expr.alias(name) for name, expr in extra_aggs.items())
    )
    return grouped_df.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns),
        *extra_aggs,
    )
