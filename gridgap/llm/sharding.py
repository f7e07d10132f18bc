"""Balanced, stable sharding using Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev: a fast and reliable software network load balancer", NSDI 2016.
Slot counts differ by at most one between shards, and adding or removing a shard reassigns few other slots.
"""

from collections.abc import Sequence
from hashlib import blake2b
from itertools import cycle, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridgap.llm.corpus import quote_column_names

TABLE_SIZE = 65_537
# Capped because the table is broadcast. This allows 10,000 shards with 100 slots each.
MAX_TABLE_SIZE = 1_000_003


def build_lookup_table(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard assigned to each of ``size`` slots. The result is independent of the order of ``shards``.

    Each shard probes the slots with its own offset and step, which covers every slot because the size is prime.
    In round-robin order, each shard claims the next free slot in its probe sequence.
    """
    shards = sorted(set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % divisor == 0 for divisor in range(2, isqrt(size) + 1)
    ):
        raise ValueError(
            f"The table size must be a prime up to {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(shards) <= size:
        raise ValueError(
            f"A table of {size} slots takes 1 to {size} shards, not {len(shards)}"
        )
    next_slot = {shard: _hash(shard, b"offset") % size for shard in shards}
    step = {shard: _hash(shard, b"step") % (size - 1) + 1 for shard in shards}
    shard_by_slot: dict[int, int] = {}
    for shard in islice(cycle(shards), size):
        while next_slot[shard] in shard_by_slot:
            next_slot[shard] = (next_slot[shard] + step[shard]) % size
        shard_by_slot[next_slot[shard]] = shard
    return [shard_by_slot[slot] for slot in range(size)]


def assign_shards(
    docs: DataFrame, shards: Sequence[int], key: str = "doc_id", size: int = TABLE_SIZE
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns, without a shuffle.

    The slot depends only on ``key`` cast to a string, so rows with equal keys share a shard, as do all null keys.
    """
    table = pa.table({"slot": range(size), "shard": build_lookup_table(shards, size)})
    lookup_df = docs.sparkSession.createDataFrame(table, "slot int, shard int")
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size)).cast("int")
    other_cols = quote_column_names(docs.drop("slot", "shard").columns)
    return (
        docs.select(*other_cols, slot.alias("slot"))
        .join(F.broadcast(lookup_df), "slot")
        .select(*other_cols, "slot", "shard")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: Sequence[int],
    key: str = "doc_id",
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to the new directory ``path``, and return the stored rows.

    Adaptive query execution splits a large shard across tasks and files, even if the skew comes from a single key.
    """
    sharded_df = assign_shards(docs, shards, key, size)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _hash(shard: int, personalization: bytes) -> int:
    return int.from_bytes(
        blake2b(str(shard).encode(), digest_size=8, person=personalization).digest(),
        "little",
    )
