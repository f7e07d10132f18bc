"""Tests for shard assignment and for the balance and stability of the lookup table."""

from collections import Counter

import pytest

from gridgap.llm import queries
from gridgap.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_rows, sort_null_safe
from tests.support import get_executed_plan, to_sorted_rows


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    table = build_lookup_table(range(10), 1009)
    assert set(Counter(table).values()) == {100, 101}
    assert build_lookup_table([*range(9, -1, -1), 3], 1009) == table


def test_removing_a_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(range(50))
    after = build_lookup_table([shard for shard in range(50) if shard != 7])
    assert sum(old != new for old, new in zip(before, after) if old != 7) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, size", [([], 7), (range(8), 7), ([0], 1000), ([0], 1), ([0], 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_size_or_empty_shard_list(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_edge_case_rows_are_written_to_their_assigned_shard(spark, tmp_path):
    sharded_df = write_shards(
        documents(spark, EDGE_CASE_ROWS), str(tmp_path / "shards"), [2, 5, 9], size=101
    )
    assert sort_null_safe(
        to_sorted_rows(sharded_df, "doc_id", "text")
    ) == sort_null_safe(EDGE_CASE_ROWS)
    assignments = set(to_sorted_rows(sharded_df, "doc_id", "slot", "shard"))
    table = build_lookup_table([2, 5, 9], 101)
    assert len(assignments) == len({doc_id for doc_id, _ in EDGE_CASE_ROWS})
    assert all(table[slot] == shard for _, slot, shard in assignments)
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        f"shard={shard}" for *_, shard in assignments
    }


def test_shard_assignment_is_balanced_and_avoids_shuffle(spark):
    sharded_df = assign_shards(spark.range(20_000), range(8), key="id")
    assert all(
        2300 < row_count < 2700
        for _, row_count in to_sorted_rows(sharded_df.groupBy("shard").count())
    )
    plan = get_executed_plan(sharded_df)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_write_shards_handles_empty_input(spark, tmp_path):
    assert (
        write_shards(
            documents(spark, []), str(tmp_path / "shards"), range(3), size=7
        ).collect()
        == []
    )


def test_each_document_is_written_exactly_once(spark, small_dir):
    sharded_df = queries.sharded_documents(spark, small_dir)
    assert to_sorted_rows(sharded_df, "doc_id", "text") == sorted(
        read_rows(small_dir, "documents", "doc_id", "text")
    )
