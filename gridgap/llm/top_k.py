"""Exact top-k search by inner product.

Queries and data are hash-partitioned into blocks of bounded size. For each pair of blocks (a tile), a task builds a
cover tree over each block and runs a dual-tree search. Each tile emits at most ``k`` rows per query, and Spark merges
these partial results.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridgap.llm.cover_tree import NO_SCORE, DualTreeSearch
from gridgap.operators.skew import get_shuffle_partitions

BLOCK_ROWS = 4096

# The inner product of two vectors fits in a bigint if both squared norms are below this.
_MAX_SQUARED_NORM = 9e18
_TILE_KEYS = ("query_block", "data_block")


def exact_top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``k`` highest-scoring data rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Each component x is quantized to ``floor(scale * x)``, so scores
    are exact and independent of summation order. Ties go to the smaller id, and data rows with the query's own id
    are excluded. If there are fewer than ``k`` candidates, all are returned.

    A row is skipped if its id or vector is null, a component is null or not finite, or its squared norm would
    overflow a bigint. Vectors with fewer dimensions are zero-padded. Duplicate data rows are separate candidates.
    Queries are deduplicated, and different query vectors with the same id are ranked separately.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df = _to_fixed_point(queries, scale).distinct()
    capped_count = F.least(F.count("*"), F.lit(k)).alias("copies")
    candidate_df = (
        _to_fixed_point(data, scale).groupBy("vec_id", "vector").agg(capped_count)
    )
    block_counts = {
        name: max(ceil(df.count() / block_rows), 1)
        for name, df in zip(_TILE_KEYS, (queries, data))
    }

    def search_tile(query_rows: pa.Table, data_rows: pa.Table) -> pa.Table:
        output_cols = ["query_id", "query_hash", "vec_id", "score"]
        if not len(query_rows) or not len(data_rows):
            return pa.table({name: pa.array([], pa.int64()) for name in output_cols})
        data_rows = data_rows.take(
            np.repeat(np.arange(len(data_rows)), data_rows["copies"])
        ).sort_by("vec_id")
        query_ids = query_rows["vec_id"].to_numpy()
        data_ids = data_rows["vec_id"].to_numpy()
        n_dims = max(
            pc.max(pc.list_value_length(rows["vector"])).as_py()
            for rows in (query_rows, data_rows)
        )
        top_k = DualTreeSearch(
            _to_matrix(query_rows, n_dims),
            query_ids,
            _to_matrix(data_rows, n_dims),
            data_ids,
            k,
        )
        match_indices = np.nonzero(top_k.scores != NO_SCORE)
        matched_queries = query_rows.take(match_indices[0])
        return pa.table(
            [
                matched_queries["vec_id"],
                matched_queries["hash"],
                data_ids[top_k.rows[match_indices]],
                top_k.scores[match_indices],
            ],
            output_cols,
        )

    tiles = (
        _assign_and_replicate_blocks(query_df, block_counts, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .cogroup(
            _assign_and_replicate_blocks(
                candidate_df, block_counts, *_TILE_KEYS[::-1]
            ).groupBy(*_TILE_KEYS)
        )
    )
    partial_df = tiles.applyInArrow(
        search_tile, "query_id bigint, query_hash bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    )
    return partial_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _to_fixed_point(df: DataFrame, scale: int) -> DataFrame:
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    # The sum is null, infinite or NaN if any component is, and Spark sorts NaN above all numbers.
    is_valid = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, value: acc + value * value)
        < _MAX_SQUARED_NORM
    )
    vector = F.transform(scaled, lambda value: F.floor(value)).alias("vector")
    return df.where(is_valid & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint"), vector
    )


def _assign_and_replicate_blocks(
    df: DataFrame, block_counts: dict[str, int], block_col: str, other_block_col: str
) -> DataFrame:
    """Assign each row a ``block_col`` by hash, and replicate it for every value of ``other_block_col``."""
    hashed_df = df.withColumn("hash", F.xxhash64("vec_id", "vector"))
    assigned_df = hashed_df.withColumn(
        block_col, F.pmod("hash", F.lit(block_counts[block_col]))
    )
    replicated_df = assigned_df.withColumn(
        other_block_col,
        F.explode(
            F.sequence(
                F.lit(0).cast("bigint"), F.lit(block_counts[other_block_col] - 1)
            )
        ),
    )
    # Tiles are compute-heavy for their size, so adaptive query execution must not coalesce these partitions.
    return replicated_df.repartition(get_shuffle_partitions(df), *_TILE_KEYS)


def _to_matrix(table: pa.Table, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(table), n_dims), np.int64)
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix
