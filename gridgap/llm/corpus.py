"""Shared corpus utilities: applying Arrow kernels to text columns, and joining a corpus to id lookup tables."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridgap.operators.joins import MAX_BROADCAST_KEYS
from gridgap.scratch import scratch_table

# Kernels need tens of bytes of working memory per byte of text.
SLICE_BYTES = 2 << 20

Kernel = Callable[[pa.Array], Sequence[pa.Array]]


def quote_column_names(names: Iterable[str]) -> list[str]:
    """Quote column names so that ``select`` treats any dots or backticks in them literally."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def map_texts(
    docs: DataFrame,
    kernel: Kernel,
    kernel_schema: str,
    keep_cols: Sequence[str] = ("doc_id",),
    column: str = "text",
) -> DataFrame:
    """Apply ``kernel`` to ``column`` and return ``keep_cols`` followed by the columns declared in ``kernel_schema``.

    The kernel receives whole values in batches of a few megabytes, with nulls replaced by empty values. A kernel
    output column replaces a passthrough column of the same name.
    """
    kernel_fields = StructType.fromDDL(kernel_schema)
    passthrough_cols = [
        name for name in keep_cols if name.lower() not in kernel_fields.names
    ]
    source = docs.select(quote_column_names(dict.fromkeys([*passthrough_cols, column])))
    schema = StructType(
        [*source.schema.fields[: len(passthrough_cols)], *kernel_fields]
    )

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in iter_text_slices(batches, column):
            yield pa.record_batch(
                [*batch.columns[: len(passthrough_cols)], *kernel(values)],
                names=schema.names,
            )

    return source.mapInArrow(apply_kernel, schema)


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield batch slices with about ``SLICE_BYTES`` of data in ``column``, without splitting any value.

    Each slice is paired with its ``column`` array, with nulls replaced by empty values.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.unique(
            (np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True
        )[1].tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:stop], batch[column][start:stop].fill_null("")
    # Python workers are reused, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def materialize_for_join(
    df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Materialize a DataFrame of a few numeric columns, with a broadcast hint if it has at most ``max_rows`` rows.

    Broadcasting avoids shuffling the corpus in a join. Above the threshold, Spark shuffles both sides.
    """
    materialized = scratch_table(df)
    return (
        F.broadcast(materialized) if materialized.count() <= max_rows else materialized
    )


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``ids``, preserving column order."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(
        quote_column_names(docs.columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so that reading it needs no Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
