"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020: each node is merged
into the lowest-hash node it is known to reach. The graph shrinks by a constant fraction per iteration, so
even a long chain converges in a logarithmic number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridgap.operators.joins import lookup_join
from gridgap.scratch import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given an edge list with ``left`` and ``right`` id columns.

    A component is labelled with one of its node ids, so an isolated node can use its own id as its label.
    """
    leader_mappings = []
    remaining_edges = edges
    while not leader_mappings or not remaining_edges.isEmpty():
        leaders = scratch_table(
            _choose_leaders(remaining_edges, seed=len(leader_mappings))
        )
        leader_mappings.append(leaders)
        contracted_edges = _remap_column(
            _remap_column(remaining_edges, "left", leaders), "right", leaders
        )
        remaining_edges = scratch_table(
            contracted_edges.where(F.col("left") != F.col("right")).distinct()
        )
    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        components = _remap_column(leaders, "component", components)
    return components


def find_min_reachable_nodes(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node of an in-memory graph with zero-based node ids."""
    leaders = np.arange(n_nodes)
    while (leaders[left] != leaders[right]).any():
        lower, higher = np.sort([leaders[left], leaders[right]], axis=0)
        np.minimum.at(leaders, higher, lower)
        leaders = leaders[leaders]
    return leaders


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hash_columns = {
        f"{side}_hash": F.xxhash64(side, F.lit(seed)) for side in ("left", "right")
    }
    id_type = dict(edges.dtypes)["left"]
    candidates = (
        edges.sortWithinPartitions("left")
        .withColumns(hash_columns)
        .mapInPandas(
            _propose_leaders, f"node {id_type}, leader {id_type}, leader_hash bigint"
        )
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", "leader_hash").alias("component")
    )


def _propose_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node in a batch of edges to the lowest-hash node reachable within that batch."""
    for edges in batches:
        endpoints = pd.concat([edges["left"], edges["right"]])
        hashes = pd.Series(
            np.concatenate([edges["left_hash"], edges["right_hash"]]), endpoints
        )
        nodes = hashes[~hashes.index.duplicated()].sort_values()
        leaders = find_min_reachable_nodes(
            len(nodes), *nodes.index.get_indexer(endpoints).reshape(2, -1)
        )
        yield pd.DataFrame(
            {
                "node": nodes.index,
                "leader": nodes.index[leaders],
                "leader_hash": nodes.values[leaders],
            }
        )


def _remap_column(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, mapping_df.toDF(column, "_name"), [column])
    return joined_df.withColumn(column, F.coalesce("_name", column)).drop("_name")
