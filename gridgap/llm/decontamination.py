"""Detect benchmark contamination in a corpus with spaced seeds, using only built-in Spark functions.

A seed is the hash of the tokens in a span at the positions where a mask is ``1``, so it tolerates substitutions at the
``0`` positions (Ma, Tromp and Li, "PatternHunter", 2002). Matching seeds give a candidate alignment between a document
and a benchmark item, which is then verified token by token.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridgap.llm.corpus import materialize_for_join
from gridgap.operators.joins import MAX_BROADCAST_KEYS, lookup_join
from gridgap.scratch import scratch_table

# Bloom filter size in 64-bit words, giving a false positive rate of about 1% with ten million seeds.
_BLOOM_FILTER_WORDS = 1 << 21

# Scripts written without spaces between words, plus the long-vowel marks shared by the two kana scripts.
_UNSPACED_SCRIPTS = """
    Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese Balinese
""".split()
_UNSPACED_CHAR_CLASS = (
    "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS) + r"ーｰ"
)
# Unicode script lookups are slow, so match ASCII letters and digits first.
_TOKEN_PATTERN = rf"(?:[a-z0-9]++|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_CHAR_CLASS}]])++|[\p{{L}}\p{{M}}\p{{N}}]\p{{M}}*+"


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for an overlap: ``window`` aligned tokens with at most ``substitutions`` mismatches.

    An item shorter than the window must match exactly and in full. Increase ``min_item_tokens`` to ignore short items
    that are just common phrases. The masks are validated to detect every overlap, wherever its substitutions occur.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1110111", "111010011")
    min_item_tokens: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_tokens <= self.window:
            raise ValueError("min_item_tokens must lie between 1 and the window")
        seed_positions = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatch_positions) for seed in seed_positions):
                raise ValueError(
                    f"The masks miss a window with substitutions at {mismatch_positions}"
                )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Find overlaps between documents and benchmark items (``item_id``, ``text``), returning one row per alignment.

    Tokens are lowercased runs of letters and digits, or single characters in scripts without spaces. Positions are
    zero-based. Each row has ``doc_id``, ``text_hash``, ``item_id``, ``doc_start``, ``item_start``, ``n_tokens`` and
    ``n_substituted``, and spans the first to the last window that satisfies the rule. Texts that are null or have no
    tokens never match. Duplicate rows count once, and ``text_hash`` distinguishes texts with a duplicate or null id.

    Seeds and matches use broadcast joins up to ``max_broadcast`` rows and shuffle joins above that. On the corpus side,
    only the seeds that pass :func:`apply_bloom_filter` are shuffled.
    """
    items = benchmark.select("item_id", "text").distinct()
    items = items.select(
        "item_id",
        F.xxhash64("item_id", "text").alias("item"),
        _tokenize().alias("item_tokens"),
    )
    items = scratch_table(items.where(F.size("item_tokens") >= rule.min_item_tokens))
    item_size = F.size("item_tokens")
    short_sizes = (
        items.where(item_size < min(map(len, rule.masks)))
        .agg(F.collect_set(item_size))
        .first()[0]
    )
    item_seeds = _generate_seeds(
        items.select("item", F.col("item_tokens").alias("tokens")),
        rule,
        short_sizes,
        whole_only=True,
    )
    item_seeds = scratch_table(
        item_seeds.withColumnRenamed("position", "item_position")
    )

    texts = docs.select(_row_key().alias("row"), "text")
    doc_seeds = _generate_seeds(
        texts.select("row", _tokenize().alias("tokens")),
        rule,
        short_sizes,
        whole_only=False,
    )
    if item_seeds.count() <= max_broadcast:
        matches = doc_seeds.join(F.broadcast(item_seeds), "seed")
    else:
        matches = apply_bloom_filter(doc_seeds, item_seeds).join(item_seeds, "seed")
    shift = F.col("position") - F.col("item_position")
    alignments = materialize_for_join(
        matches.select("row", "item", shift.alias("shift")).distinct(), max_broadcast
    )

    candidates = (
        texts.join(alignments, "row", "left_semi")
        .distinct()
        .select("row", _evaluate_once(_tokenize()).alias("tokens"))
    )
    return _verify_alignments(candidates.join(alignments, "row"), items, rule)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, overlapping item count (``n_items``) and longest overlap.

    The longest overlap is described by ``item_id``, ``doc_start``, ``n_tokens`` and ``n_substituted``, which are null
    for uncontaminated rows. Ties are broken by the lowest item id, then the earliest start.
    """
    detail_cols = ["item_id", "doc_start", "n_tokens", "n_substituted"]
    overlaps = find_overlaps(docs, benchmark, rule).groupBy(
        F.struct("doc_id", "text_hash").alias("row")
    )
    overlap_stats = overlaps.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min(F.struct((-F.col("n_tokens")).alias("order"), *detail_cols)).alias(
            "longest"
        ),
    )
    return lookup_join(
        docs.select(_row_key().alias("row")), overlap_stats, ["row"]
    ).select(
        "row.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *(f"longest.{name}" for name in detail_cols),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows that overlap a benchmark item, leaving the rest unchanged. Each row is checked on its own text."""
    overlaps = find_overlaps(docs, benchmark, rule)
    contaminated_keys = materialize_for_join(
        overlaps.select(F.struct("doc_id", "text_hash").alias("row")).distinct()
    )
    return docs.join(
        contaminated_keys, _row_key() == contaminated_keys["row"], "left_anti"
    )


def apply_bloom_filter(
    seeds: DataFrame, known_seeds: DataFrame, n_words: int = _BLOOM_FILTER_WORDS
) -> DataFrame:
    """Keep all rows whose ``seed`` is in ``known_seeds``, plus a few false positives, without shuffling ``seeds``.

    Each known seed sets four bits in one word of a Bloom filter, so at most ``n_words`` rows are broadcast.
    """
    word_idx = F.pmod("seed", F.lit(n_words))
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in range(40, 64, 6)
        )
    )
    bloom = known_seeds.groupBy(word_idx.alias("word")).agg(
        F.bit_or(bits).alias("bits")
    )
    return seeds.join(
        F.broadcast(bloom),
        (word_idx == bloom.word) & (bloom.bits.bitwiseAND(bits) == bits),
        "left_semi",
    )


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0)


def _evaluate_once(value: Column) -> Column:
    """Explode a one-element array so that Spark does not recompute ``value`` for every reference and joined row."""
    return F.explode(F.array(value))


def _generate_seeds(
    df: DataFrame, rule: OverlapRule, short_sizes: list[int], whole_only: bool
) -> DataFrame:
    """Explode ``tokens`` into one ``seed`` per mask and ``position``.

    Items with a length in ``short_sizes`` are shorter than all of the rule's masks, so their seed hashes every token.
    A mask that extends past the last token produces a truncated seed. ``whole_only`` drops those seeds, which is only
    needed on one side of the join.
    """
    position = F.col("position")
    length = F.size("tokens")
    masks = [*rule.masks, *("1" * size for size in short_sizes)]
    last_start = F.greatest(length - min(map(len, masks)), F.lit(0))
    seeds = [
        F.xxhash64(
            F.lit(mask),
            *(F.get("tokens", position + offset) for offset in _get_mask_offsets(mask)),
        )
        for mask in masks
    ]
    if whole_only:
        conditions = [
            *(position + len(mask) <= length for mask in rule.masks),
            *(length == size for size in short_sizes),
        ]
        seeds = [F.when(condition, seed) for condition, seed in zip(conditions, seeds)]
    exploded = df.withColumn("position", F.explode(F.sequence(F.lit(0), last_start)))
    return (
        exploded.withColumn("seed", F.explode(F.array(*seeds)))
        .where(F.col("seed").isNotNull())
        .drop("tokens")
    )


def _verify_alignments(
    alignments: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Compare document ``tokens`` with the ``item`` at offset ``shift``, and return overlaps that satisfy ``rule``."""
    doc_offset = F.greatest("shift", F.lit(0))
    item_offset = F.greatest(-F.col("shift"), F.lit(0))
    # Truncate to the longest item's length to avoid carrying the whole document through the join for every match.
    max_item_size = items.agg(F.max(F.size("item_tokens"))).first()[0] or 0
    pairs = lookup_join(
        alignments.withColumn(
            "tokens", F.slice("tokens", doc_offset + 1, max_item_size)
        ),
        items,
        ["item"],
        "inner",
    )

    length = F.least(F.size("tokens"), F.size("item_tokens") - item_offset)
    positions = F.sequence(F.lit(0), length - 1)
    mismatches = F.filter(
        positions,
        lambda pos: F.get("tokens", pos) != F.get("item_tokens", pos + item_offset),
    )
    max_mismatches = F.when(
        F.size("item_tokens") >= rule.window, rule.substitutions
    ).otherwise(0)
    min_length = F.least(F.size("item_tokens"), F.lit(rule.window))

    def build_span(prev_mismatch: Column, index: Column) -> Column:
        """Return the longest span that starts just after ``prev_mismatch`` and stays within the mismatch limit."""
        stop = F.coalesce(F.get("differing", index + max_mismatches), length)
        return F.struct((prev_mismatch + 1).alias("start"), stop.alias("stop"))

    spans = F.transform(F.array_prepend("differing", -1), build_span)
    valid_spans = F.filter(
        spans, lambda span: span["stop"] - span["start"] >= min_length
    )
    start = F.array_min("stretches.start")
    stop = F.array_max("stretches.stop")
    compared = pairs.withColumn("differing", _evaluate_once(mismatches)).withColumn(
        "stretches", valid_spans
    )
    return compared.where(F.size("stretches") > 0).select(
        "row.*",
        "item_id",
        (doc_offset + start).alias("doc_start"),
        (item_offset + start).alias("item_start"),
        (stop - start).alias("n_tokens"),
        F.size(F.filter("differing", lambda pos: pos.between(start, stop - 1))).alias(
            "n_substituted"
        ),
    )
