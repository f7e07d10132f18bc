"""Test the generic operators against naive reference implementations that do not scale."""

from collections import defaultdict
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from gridgap.operators.components import connected_components
from gridgap.operators.joins import lookup_join, prefilter_by_keys, salted_left_join
from gridgap.operators.latest import first_per_key, last_per_key
from gridgap.operators.proximity import EARTH_RADIUS_KM, assign_proximity_groups
from gridgap.operators.ranking import add_row_number, rank_descending
from gridgap.operators.skew import hot_key_condition
from tests.support import assert_same_rows, get_executed_plan, create_df, to_sorted_rows


@pytest.fixture(scope="module")
def crowded(spark):
    """Skewed DataFrame: a third of the rows share a hot key, and another third are duplicates with a null key."""
    rng = Random(1)
    rows = [("hot", rng.choice([None, *range(50)])) for _ in range(300)] + [
        (None, 5)
    ] * 300
    rows += [(f"k{rng.randrange(100)}", rng.randrange(50)) for _ in range(300)]
    rng.shuffle(rows)
    return create_df(spark, "key string, value int", rows)


def components_from_labels(labels) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def components_by_merging(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_first_and_last_per_key_preserve_entire_row(spark):
    df = create_df(
        spark,
        "at int, key string, value int",
        [(1, "a", 10), (2, "a", None), (1, None, 30)],
    )
    assert to_sorted_rows(last_per_key(df, ["key"], ["at"], n=F.count("*"))) == [
        (1, None, 30, 1),
        (2, "a", None, 2),
    ]
    assert to_sorted_rows(first_per_key(df, ["key"], ["at"])) == [
        (1, "a", 10),
        (1, None, 30),
    ]


def test_hot_key_condition_matches_only_skewed_keys(crowded):
    hot_df = crowded.where(hot_key_condition(crowded, "key", 100))
    assert set(to_sorted_rows(hot_df, "key")) == {("hot",), (None,)}
    assert hot_key_condition(crowded, "key") is None


@pytest.mark.parametrize("within", [(), ("key",)])
def test_rank_descending_matches_window_rank(crowded, within):
    df = crowded.dropna()
    expected_df = df.withColumn(
        "place", F.rank().over(Window.partitionBy(*within).orderBy(F.desc("value")))
    )
    assert_same_rows(rank_descending(df, "value", "place", within), expected_df)


@pytest.mark.parametrize("hot_rows", [1, 100, 10**6])
def test_add_row_number_matches_window_row_number(crowded, hot_rows):
    order_by = [F.asc_nulls_last("value")]
    expected_df = crowded.withColumn(
        "number", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_rows(
        add_row_number(crowded, "key", order_by, "number", hot_rows), expected_df
    )


def test_add_row_number_distributes_hot_key_across_partitions(crowded, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    numbered_df = add_row_number(
        crowded, "key", [F.col("value")], "number", hot_rows=100
    )
    partition_ids = [
        row.task
        for row in numbered_df.withColumn("task", F.spark_partition_id()).collect()
    ]
    assert np.bincount(partition_ids).max() < 150


@pytest.mark.parametrize("hot_rows", [1, 100, 10**6])
def test_salted_left_join_matches_regular_left_join(spark, crowded, hot_rows):
    left_df = create_df(
        spark,
        "key string, tag int",
        [("hot", 1), ("hot", 1), (None, 2), ("k3", 3), ("absent", 4)],
    )
    assert_same_rows(
        salted_left_join(left_df, crowded, "key", hot_rows),
        left_df.join(crowded, "key", "left"),
    )


def test_lookup_join_enables_aqe_skew_handling_unlike_regular_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(30_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 10 = 0, id, 1)")
    )
    counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(
        skewed_df.join(counts_df, "key", "left")
    )
    assert "skew=true" in get_executed_plan(lookup_join(skewed_df, counts_df, ["key"]))


def test_prefilter_is_skipped_when_keys_exceed_broadcast_limit(spark, crowded):
    keys_df = create_df(spark, "key string", [("hot",), ("absent",)])
    assert prefilter_by_keys(crowded, keys_df).count() == 300
    assert prefilter_by_keys(crowded, keys_df, max_keys=1) is crowded


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            create_df(spark, "key int"), create_df(spark, "key bigint"), ["key"]
        )


def test_connected_components_handles_long_chain_star_and_cycles(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    chain = Random(3).sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (2000, 2000),
        (7, 8),
        (8, 7),
    ]
    components_df = connected_components(
        create_df(spark, "left bigint, right bigint", edges)
    )
    assert components_from_labels(
        to_sorted_rows(components_df)
    ) == components_by_merging({node for edge in edges for node in edge}, edges)


@pytest.mark.parametrize("step_km", [10.0, 2.5])
def test_proximity_groups_match_brute_force_clustering(spark, step_km):
    rng = np.random.default_rng(4)
    step_deg = np.degrees(step_km / EARTH_RADIUS_KM)
    points = np.vstack(
        [
            rng.uniform([-0.8, 179.2], [0.8, 180.8], (350, 2)),
            rng.uniform([89.6, -180], [90, 180], (80, 2)),
            rng.normal([45, 10], 0.005, (300, 2)),
            rng.normal([45 + step_deg + 0.03, 10], 0.005, (300, 2)),
            [(-30, 20)] * 50,
            [(10 + step * step_deg, 50) for step in (0, 0.999999, 2)],
        ]
    )
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    lat, lon = np.radians(points.T)
    lon_term = (
        np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    distances = (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.sqrt(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term))
    )
    expected = components_by_merging(
        range(len(points)), np.argwhere(distances <= step_km).tolist()
    )

    points_df = create_df(
        spark,
        "id int, lat double, lon double",
        [(n, *point) for n, point in enumerate(points)],
    )
    assert (
        components_from_labels(
            to_sorted_rows(assign_proximity_groups(points_df, step_km), "id", "group")
        )
        == expected
    )
