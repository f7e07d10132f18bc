"""Exact Jaccard similarity self-join on word shingles, and near-duplicate grouping built on it.

1. Documents with identical shingle sets form an equivalence class, and only its representative is processed further.
2. Representatives that share a PartEnum signature form a candidate *bucket*. Each first prunes as many of its most
   frequent signatures as it safely can, so that boilerplate alone rarely produces a candidate.
3. Each bucket is split into blocks of bounded size. A task compares the sets in a *tile* (one or two blocks) exactly.

Text is split into words on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size is a single
shingle. Null texts, texts with no words and rows with a null id never match. Rows that share an id are treated as one
document, which can match on any of its texts. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gridgap.llm.corpus import (
    materialize_for_join,
    map_texts,
    iter_text_slices,
    exclude_doc_ids,
)
from gridgap.llm.partenum import PartEnum
from gridgap.llm.words import mix64, build_shingle_sets
from gridgap.operators.components import connected_components, find_min_reachable_nodes
from gridgap.operators.joins import lookup_join
from gridgap.scratch import scratch_table

_SIGNATURES_PER_PARTITION = 1_500_000
_MIN_SIGNATURE_PARTITIONS = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    A block holds about ``block_sets`` sets or ``block_shingles`` shingles. These limits bound memory usage and do not
    affect the results.
    """

    words: int = 5
    percent: int = 80
    block_sets: int = 256
    block_shingles: int = 500_000


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives (``left`` < ``right``), and each row's equivalence class.

    The second DataFrame has ``doc_id``, ``n_shingles`` and ``representative``, the minimum id with the same set.
    """
    classes = _build_equivalence_classes(docs, config)
    members, shingle_sets = _generate_candidates(docs, classes, config)
    tiles = _build_all_pairs_tiles(
        members.withColumns({"node": F.col("doc_id"), "settled": F.lit(False)})
    )
    return _find_edges(tiles, shingle_sets, config, spanning=False).distinct(), classes


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    The search skips edges between documents already known to be connected, so the cost of a large cluster of
    near-duplicates is linear in its size. Only candidates not yet connected to it are compared with all its members.
    """
    classes = _build_equivalence_classes(docs, config)
    members, shingle_sets = _generate_candidates(docs, classes, config)
    duplicate_edges = classes.where(F.col("doc_id") != F.col("representative")).select(
        "representative", "doc_id"
    )
    intra_block_edges = _find_edges(
        _build_intra_block_tiles(members), shingle_sets, config, spanning=True
    )
    components = _find_min_component_ids(intra_block_edges.union(duplicate_edges))

    multi_block_members = members.where(F.col("blocks") > 1)
    if not multi_block_members.isEmpty():
        labeled = _remap_column(
            multi_block_members.withColumn("node", F.col("doc_id")), "node", components
        )
        merged = _find_min_component_ids(
            _find_edges(
                _build_all_pairs_tiles(_mark_largest_component(labeled)),
                shingle_sets,
                config,
                spanning=True,
            )
        )
        mappings = [components, merged]
    else:
        mappings = [components]
    groups = classes.select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    for mapping in mappings:
        groups = _remap_column(groups, "component_id", mapping)
    return groups


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the minimum-id document of each group, with one row per distinct text. Rows with a null id are all kept."""
    return _keep_representatives(
        docs, find_near_duplicate_groups(docs, config), "component_id"
    )


def _build_equivalence_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        shingle_sets = build_shingle_sets(texts, config.words)
        digests = [
            xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        return [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(digests, pa.binary()),
        ]

    fingerprints = scratch_table(
        map_texts(
            _select_texts(docs),
            compute_fingerprints,
            "n_shingles bigint, digest binary",
        )
    )
    min_ids = (
        fingerprints.dropna().groupBy("digest").agg(F.min("doc_id").alias("first"))
    )
    representative = F.when(F.col("first") < F.col("doc_id"), F.col("first")).otherwise(
        F.col("doc_id")
    )
    classes = lookup_join(fingerprints, min_ids, ["digest"])
    return scratch_table(
        classes.select("doc_id", "n_shingles", representative.alias("representative"))
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), "text")


def _keep_representatives(
    docs: DataFrame, groups: DataFrame, representative_col: str
) -> DataFrame:
    """Keep documents whose id equals ``representative_col``. Only repeated ids are shuffled for deduplication."""
    is_representative = F.bool_or(F.col("doc_id") == F.col(representative_col)).alias(
        "leads"
    )
    id_stats = (
        groups.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(is_representative, F.count("*").alias("rows"))
    )
    duplicate_ids = materialize_for_join(
        id_stats.where(~F.col("leads") | (F.col("rows") > 1))
    )
    unique_docs = exclude_doc_ids(docs, duplicate_ids)
    repeated_ids = duplicate_ids.where("leads")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _generate_candidates(
    docs: DataFrame, classes: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all bucket members, each with the fraction of a block it occupies (``share``), and their shingle sets."""
    texts = _keep_representatives(
        _select_texts(docs).where(F.col("doc_id").isNotNull()),
        classes,
        "representative",
    )
    n_shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    shared_signatures = _find_shared_signatures(
        texts,
        config,
        heaps=max(n_shingles // _SIGNATURES_PER_PARTITION, _MIN_SIGNATURE_PARTITIONS),
    )
    buckets = materialize_for_join(_assign_buckets(shared_signatures))

    def encode_shingle_sets(batch_texts: pa.Array) -> list[pa.Array]:
        batch_sets = build_shingle_sets(batch_texts, config.words)
        sizes = np.array([len(shingles) for shingles in batch_sets])
        block_fractions = np.clip(
            sizes / config.block_shingles, 1 / config.block_sets, 1
        )
        return [
            pa.array(block_fractions),
            pa.array([shingles.tobytes() for shingles in batch_sets], pa.binary()),
        ]

    shingle_sets = map_texts(
        texts.join(buckets, "doc_id", "left_semi"),
        encode_shingle_sets,
        "share double, shingles binary",
    )
    shingle_sets = scratch_table(shingle_sets.where(F.length("shingles") > 0))
    members = shingle_sets.select("doc_id", "share").join(buckets, "doc_id")
    bucket_sizes = members.groupBy("bucket").agg(
        F.ceil(F.sum("share")).alias("blocks"), F.count("*").alias("size")
    )
    return (
        scratch_table(
            lookup_join(
                members,
                bucket_sizes.where(F.col("size") > 1).drop("size"),
                ["bucket"],
                "inner",
            )
        ),
        shingle_sets,
    )


def _find_shared_signatures(
    texts: DataFrame, config: SimilarityConfig, heaps: int
) -> DataFrame:
    """Return ``signature``, ``doc_id`` and ``spare`` for every signature that occurs in more than one set.

    Most signatures are unique, so they are shuffled as packed arrays into ``heaps`` hash partitions and expanded to
    rows only if they have a duplicate there. Two occurrences in one batch slice prove that a signature is shared.
    Further occurrences go to overflow partitions with negative ids, which are chosen by document id and are not
    filtered, so a hot signature cannot skew a partition.
    """
    scheme = PartEnum(config.percent)
    columns = ["signature", "doc_id", "spare"]

    def partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in iter_text_slices(batches):
            doc_idx, signatures, prune_limits = scheme.signatures(
                build_shingle_sets(batch_texts, config.words)
            )
            doc_ids = batch["doc_id"].to_numpy()
            partition_ids = (signatures >> 1) % heaps
            order = np.argsort(signatures)
            sorted_sigs = signatures[order]
            partition_ids[order[2:][sorted_sigs[2:] == sorted_sigs[:-2]]] = (
                -1 - int(mix64(doc_ids[:1])[0]) % heaps
            )
            order = np.argsort(
                partition_ids.astype(np.min_scalar_type(-heaps)), kind="stable"
            )
            offsets = np.flatnonzero(
                np.diff(partition_ids[order], prepend=-heaps - 1, append=heaps)
            ).astype(np.int32)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values[order])
                for values in (signatures, doc_ids[doc_idx], prune_limits)
            ]
            yield pa.record_batch(
                [pa.array(partition_ids[order[offsets[:-1]]]), *list_arrays],
                ["heap", *columns],
            )

    def drop_unique_signatures(key: tuple[pa.Scalar], partition: pa.Table) -> pa.Table:
        entries = pa.table(
            {name: pc.list_flatten(partition[name]) for name in columns}
        ).combine_chunks()
        signatures = entries["signature"].to_numpy()
        order = np.argsort(signatures)
        is_duplicate = np.pad(np.diff(signatures[order]) == 0, 1)
        return entries.take(
            order if key[0].as_py() < 0 else order[is_duplicate[:-1] | is_duplicate[1:]]
        )

    packed = texts.mapInArrow(
        partition_signatures,
        "heap bigint, signature array<bigint>, doc_id array<bigint>, spare array<int>",
    )
    return scratch_table(
        packed.groupBy("heap").applyInArrow(
            drop_unique_signatures, "signature bigint, doc_id bigint, spare int"
        )
    )


def _assign_buckets(shared_signatures: DataFrame) -> DataFrame:
    """Return (``doc_id``, ``bucket``) pairs such that any two similar sets share at least one bucket.

    All sets prune signatures in the same global order, so two similar sets both keep their rarest shared signature.
    Near-duplicates share hundreds of signatures. Keying each bucket by its minimum document id, then remapping it to
    that document's minimum bucket, merges these into roughly one bucket.
    """
    signature_stats = shared_signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("bucket")
    )
    signature = F.col("signature")
    band_window = Window.partitionBy("doc_id", signature.bitwiseAND(1), "spare")
    frequency_rank = F.row_number().over(
        band_window.orderBy(F.desc("holders"), signature)
    )
    ranked = lookup_join(shared_signatures, signature_stats, ["signature"]).withColumn(
        "place", frequency_rank
    )
    assignments = scratch_table(
        ranked.where(F.col("place") > F.col("spare"))
        .select("doc_id", "bucket")
        .distinct()
    )
    return _remap_column(
        assignments, "bucket", assignments.groupBy("doc_id").agg(F.min("bucket"))
    ).distinct()


def _salted_block_id(salt: Column, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", salt), n_blocks)


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block.

    Multi-block buckets are partitioned twice with different salts, so that intra-block edges can connect the bucket.
    """
    salted = members.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2))))
    )
    tile = F.xxhash64(
        "bucket", "deal", _salted_block_id(F.col("deal"), F.col("blocks"))
    )
    return salted.select("doc_id", F.col("doc_id").alias("node"), tile.alias("tile"))


def _mark_largest_component(members: DataFrame) -> DataFrame:
    """Flag the members of each bucket's largest component (``node``) as ``settled``."""
    counts = members.groupBy("bucket", "node").count()
    largest = counts.groupBy("bucket").agg(
        F.max(F.struct("count", "node"))["node"].alias("largest")
    )
    flagged = lookup_join(members, largest, ["bucket"]).withColumn(
        "settled", F.col("node") == F.col("largest")
    )
    return scratch_table(flagged)


def _build_all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of members in a bucket where at least one is not ``settled``."""
    settled = F.col("settled")
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    block_counts = members.groupBy("bucket").agg(
        F.ceil(F.sum(F.when(settled, 0).otherwise(F.col("share")))).alias("n_open"),
        F.ceil(F.sum(F.when(settled, F.col("share")).otherwise(0))).alias("n_settled"),
    )
    block = F.when(settled, n_open + _salted_block_id(F.lit(0), n_settled)).otherwise(
        _salted_block_id(F.lit(0), n_open)
    )
    max_paired_block = F.when(settled, n_open).otherwise(n_open + n_settled) - 1
    members_with_counts = lookup_join(
        members, block_counts.where(n_open > 0), ["bucket"], "inner"
    )
    paired = members_with_counts.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), max_paired_block))
    )
    tile = F.xxhash64("bucket", F.least(block, "partner"), F.greatest(block, "partner"))
    return paired.select("doc_id", "node", tile.alias("tile"))


def _find_edges(
    tiles: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return the similarity edges between nodes in each tile, or if ``spanning``, a forest with the same components."""
    scheme = PartEnum(config.percent)

    def find_tile_edges(members: list[tuple]) -> np.ndarray:
        nodes, node_idx = np.unique(
            [node for _, node, _ in members], return_inverse=True
        )
        pairs = scheme.similar(
            [np.frombuffer(shingles, np.uint64) for _, _, shingles in members]
        )
        endpoints = np.sort(node_idx[np.array(pairs)], axis=0)
        if spanning:
            endpoints = np.array(
                [
                    find_min_reachable_nodes(len(nodes), *endpoints),
                    np.arange(len(nodes)),
                ]
            )
        return nodes[endpoints[:, endpoints[0] != endpoints[1]]]

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (batch for batch, _ in iter_text_slices(batches, "shingles"))
        members = (
            member for batch in slices for member in zip(*batch.to_pydict().values())
        )
        for _, tile in groupby(members, itemgetter(0)):
            if (edges := find_tile_edges(list(tile))).size:
                yield pa.record_batch(list(edges), ["left", "right"])

    tile_shingles = shingle_sets.join(materialize_for_join(tiles), "doc_id").select(
        "tile", "node", "shingles"
    )
    return (
        tile_shingles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_partition_edges, "left bigint, right bigint")
    )


def _find_min_component_ids(edges: DataFrame) -> DataFrame:
    """Map each node in ``edges`` to the minimum node id in its connected component."""
    components = scratch_table(connected_components(scratch_table(edges)))
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    return scratch_table(
        lookup_join(components, min_ids, ["component"]).select("node", "least")
    )


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in ``column`` using a two-column (old, new) ``mapping``, leaving unmapped values unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "new_name"), [column])
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")
