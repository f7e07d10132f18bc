"""Store a corpus as a single stream of token ids, in blocks compressed by byte plane or bit plane.

A plane holds the same byte, or the same bit, of every id in a block. High planes are nearly constant and low ones
nearly random, so they compress better separately than interleaved. A token directory contains:

* ``chunks/``: one row per block, with its compressed planes and the documents that overlap it. Each task writes
  one *part* of the stream, in which all blocks but the last are full. Parquet is only the container.
* ``index/``: the chunk index, which records each block's stream offset, document id range and size.
* ``format.json``: the layout and each part's start offset. It is written last and marks the directory as complete.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridgap.llm.corpus import iter_text_slices
from gridgap.llm.token_ids import ID_TYPE, Encoder, pack_ids
from gridgap.sources.files import Location

BLOCK_IDS = 1 << 17

_CHUNK_SCHEMA = (
    "part int, offset bigint, n_ids int, plane_bytes array<int>, planes array<binary>, "
    "documents array<struct<doc_id: bigint, offset: bigint, n_tokens: bigint>>"
)
_FRAGMENT_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, position bigint, ids binary"
)


def compress_block(ids: bytes, planes: str) -> list[bytes]:
    """Transpose packed ids into 4 ``"byte"`` or 32 ``"bit"`` planes, least significant first, and compress each."""
    plane_matrix = np.frombuffer(ids, np.uint8).reshape(-1, ID_TYPE.itemsize).T
    if planes == "bit":
        plane_matrix = np.packbits(
            np.unpackbits(plane_matrix, axis=0, bitorder="little"), axis=1
        )
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    return [compressor.compress(plane.tobytes()) for plane in plane_matrix]


def decompress_block(frames: list[bytes], n_ids: int, planes: str) -> bytes:
    """Decompress a block into packed ids. A corrupt plane fails checksum verification."""
    plane_matrix = np.stack(
        [np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames]
    )
    if planes == "bit":
        plane_matrix = np.packbits(
            np.unpackbits(plane_matrix, axis=1, count=n_ids), axis=0, bitorder="little"
        )
    return np.column_stack(list(plane_matrix)).tobytes()


def write_token_files(
    docs: DataFrame,
    path: str,
    encode: Encoder,
    eos_id: int,
    block_ids: int = BLOCK_IDS,
    planes: str = "byte",
) -> None:
    """Tokenize each text, append ``eos_id``, and write by ascending ``doc_id`` to the new directory ``path``.

    A null or empty text is stored as just ``eos_id``. Null document ids sort first. Rows with duplicate ids are all
    stored, ordered by text hash. A long document can span any number of blocks.
    """
    if planes not in ("bit", "byte") or block_ids < 1:
        raise ValueError(
            "Planes are 'bit' or 'byte', and a block holds at least one id"
        )
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            (doc_id, ids + pack_ids([eos_id]))
            for batch, texts in iter_text_slices(batches)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(texts).to_pylist()
            )
        )
        for block_index, (block, doc_entries) in enumerate(
            _split_into_blocks(documents, block_ids)
        ):
            frames = compress_block(block, planes)
            metadata = {
                "offset": block_index * block_ids,
                "n_ids": len(block) // ID_TYPE.itemsize,
                "documents": doc_entries,
            }
            yield pa.RecordBatch.from_pylist(
                [{**metadata, "planes": frames, "plane_bytes": [*map(len, frames)]}],
                schema,
            )

    # The row id lets range partitioning split exact duplicates across partitions.
    keyed_df = docs.select(
        "doc_id",
        "text",
        F.xxhash64("text").alias("tie"),
        F.monotonically_increasing_id().alias("row"),
    )
    sorted_df = keyed_df.repartitionByRange(
        "doc_id", "tie", "row"
    ).sortWithinPartitions("doc_id", "tie")
    chunks_df = sorted_df.mapInArrow(to_chunks, _CHUNK_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    options = {
        "compression": "none",
        "parquet.enable.dictionary": "false",
        "parquet.block.size": 32 << 20,
    }
    chunks_df.write.options(**options).parquet(f"{path}/chunks")
    part_starts = _write_index(docs.sparkSession, path)
    layout = {
        "planes": planes,
        "block_ids": block_ids,
        "end_id": eos_id,
        "part_starts": part_starts,
    }
    (Location(docs.sparkSession, path) / "format.json").create_json(layout)


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each block's ``part``, ``offset`` in it, stream ``start``, ``n_ids``, document id range and plane sizes."""
    return spark.read.parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the stream, ``n_tokens`` and packed ``ids``, including the EOS id.

    ``doc_ids`` restricts the result to an inclusive id range, using the index to prune blocks before decompression.
    Only documents that span a block boundary are shuffled.
    """
    layout = (Location(spark, path) / "format.json").read_json()
    chunks_df = spark.read.schema(_CHUNK_SCHEMA).parquet(f"{path}/chunks")
    if doc_ids:
        chunks_df = chunks_df.where(
            _build_block_range_filter(read_chunk_index(spark, path), *doc_ids)
        )
    concatenated_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY position)")
    reassembled_df = (
        _extract_fragments(chunks_df, layout, whole=False)
        .groupBy("doc_id", "start", "n_tokens")
        .agg(concatenated_ids.alias("ids"))
    )
    documents_df = (
        _extract_fragments(chunks_df, layout, whole=True)
        .drop("position")
        .unionByName(reassembled_df)
    )
    return (
        documents_df.where(F.col("doc_id").between(*doc_ids))
        if doc_ids
        else documents_df
    )


def _split_into_blocks(
    documents: Iterable[tuple[int, bytes]], block_ids: int
) -> Iterator[tuple[bytes, list[dict]]]:
    """Yield the blocks of one part, each with metadata for the documents that overlap it."""
    capacity = block_ids * ID_TYPE.itemsize
    block, doc_entries, offset = bytearray(), [], 0
    for doc_id, ids in documents:
        doc_entry = {
            "doc_id": doc_id,
            "offset": offset,
            "n_tokens": len(ids) // ID_TYPE.itemsize,
        }
        offset += doc_entry["n_tokens"]
        remaining = memoryview(ids)
        while remaining:
            free_bytes = capacity - len(block)
            block += remaining[:free_bytes]
            remaining = remaining[free_bytes:]
            doc_entries.append(doc_entry)
            if len(block) == capacity:
                yield bytes(block), doc_entries
                block, doc_entries = bytearray(), []
    if block:
        yield bytes(block), doc_entries


def _write_index(spark: SparkSession, path: str) -> list[int]:
    """Index the stored chunks without reading their planes, and return each part's start offset in the stream."""
    chunks_df = spark.read.schema(_CHUNK_SCHEMA).parquet(f"{path}/chunks")
    # There is only one part per shuffle partition, so the sizes are safe to collect and broadcast.
    part_sizes = dict(chunks_df.groupBy("part").sum("n_ids").collect())
    part_starts = [
        0,
        *accumulate(
            part_sizes.get(part, 0) for part in range(max(part_sizes, default=0))
        ),
    ]
    parts_df = spark.createDataFrame(
        pa.table({"part": range(len(part_starts)), "part_start": part_starts})
    )
    index_df = chunks_df.join(F.broadcast(parts_df), "part").select(
        "part",
        "offset",
        (F.col("part_start") + F.col("offset")).alias("start"),
        "n_ids",
        F.array_min("documents.doc_id").alias("first_doc_id"),
        F.array_max("documents.doc_id").alias("last_doc_id"),
        "plane_bytes",
    )
    index_df.write.parquet(f"{path}/index")
    return part_starts


def _build_block_range_filter(
    index_df: DataFrame, first_id: int, last_id: int
) -> Column:
    block_key = F.struct("part", "offset")
    overlapping_df = index_df.where(
        (F.col("last_doc_id") >= first_id) & (F.col("first_doc_id") <= last_id)
    )
    first, last = overlapping_df.agg(F.min(block_key), F.max(block_key)).first()
    if first is None:
        return F.lit(False)
    part, offset = F.col("part"), F.col("offset")
    out_of_range = (part == first.part) & (offset < first.offset) | (
        part == last.part
    ) & (offset > last.offset)
    return part.between(first.part, last.part) & ~out_of_range


def _extract_fragments(chunks_df: DataFrame, layout: dict, whole: bool) -> DataFrame:
    """Extract single-block documents if ``whole`` is true, otherwise the fragments of multi-block documents."""
    schema = to_arrow_schema(StructType.fromDDL(_FRAGMENT_SCHEMA))

    def iter_fragments(chunk: dict) -> Iterator[dict]:
        block = decompress_block(chunk["planes"], chunk["n_ids"], layout["planes"])
        for document in chunk["documents"]:
            relative_offset = document["offset"] - chunk["offset"]
            ids = block[
                max(relative_offset, 0)
                * ID_TYPE.itemsize : (relative_offset + document["n_tokens"])
                * ID_TYPE.itemsize
            ]
            if (len(ids) == document["n_tokens"] * ID_TYPE.itemsize) == whole:
                start = layout["part_starts"][chunk["part"]] + document["offset"]
                yield {
                    **document,
                    "start": start,
                    "position": max(-relative_offset, 0),
                    "ids": ids,
                }

    def unpack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield pa.RecordBatch.from_pylist(
                    list(iter_fragments(batch.slice(row_index, 1).to_pylist()[0])),
                    schema,
                )

    return chunks_df.mapInArrow(unpack_chunks, _FRAGMENT_SCHEMA)
