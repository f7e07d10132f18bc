"""Sample labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridgap.llm.corpus import iter_text_slices
from gridgap.llm.words import build_shingle_sets
from gridgap.scratch import scratch_table


@dataclass(frozen=True)
class SampleLimits:
    """Maximum documents and bytes of text collected for training. Each class gets half of each limit."""

    documents: int = 6000
    text_bytes: int = 12 << 20


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collect full texts and their 0/1 labels, sampled in hash order so the result is independent of partitioning.

    Skips null labels, null ids, texts without words and texts that exceed the remaining byte budget. Conflicting
    labels are resolved by majority vote, with ties going to 1. Exact duplicates and most near-duplicates count once.
    """
    votes_df = (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("vote"))
    )
    texts_df = docs.select(
        "doc_id",
        "text",
        F.xxhash64("text").alias("draw"),
        F.octet_length("text").alias("size"),
    )
    labelled_df = (
        texts_df.drop("text")
        .join(votes_df, "doc_id")
        .groupBy("draw", "size")
        .agg(F.avg("vote").alias("vote"))
    )
    candidates_df = scratch_table(
        labelled_df.select(
            "draw", "size", (F.col("vote") >= 0.5).cast("int").alias("label")
        )
    )

    label_by_hash = {}
    for label in (0, 1):
        remaining_bytes = limits.text_bytes // 2
        class_df = candidates_df.where((F.col("label") == label) & (F.col("size") > 0))
        for text_hash, size, _ in class_df.orderBy("draw").take(limits.documents // 2):
            if size <= remaining_bytes:
                label_by_hash[text_hash], remaining_bytes = (
                    label,
                    remaining_bytes - size,
                )
    sampled_hashes_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(list(label_by_hash), pa.int64())})
    )
    sample = (
        texts_df.join(F.broadcast(sampled_hashes_df), "draw")
        .select("draw", "text")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    targets = np.array(
        [label_by_hash[text_hash] for text_hash in sample["draw"].to_pylist()], np.int64
    )
    return _deduplicate_sample(sample["text"].combine_chunks(), targets)


def _deduplicate_sample(
    texts: pa.Array, targets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Keep one text per label and minimum shingle hash, to avoid overfitting to heavily duplicated texts."""
    slices = iter_text_slices(iter([pa.record_batch({"text": texts})]))
    shingle_sets = (
        shingles
        for _, text_batch in slices
        for shingles in build_shingle_sets(text_batch, width=5)
    )
    index_by_key = {
        (shingles[0], targets[index]): index
        for index, shingles in enumerate(shingle_sets)
        if len(shingles)
    }
    indices = np.fromiter(index_by_key.values(), np.int64)
    return texts.take(indices), targets[indices]
