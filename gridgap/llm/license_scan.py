"""Detect the license of each file using only built-in Spark functions.

Passages that contain a key term are compared with the license templates by cosine similarity of sparse TF-IDF vectors
over unigrams and bigrams. A file without its own notice inherits from the nearest directory that has a license file.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridgap.llm.corpus import materialize_for_join
from gridgap.llm.license_templates import ALL_RIGHTS_RESERVED, build_standard_templates
from gridgap.operators.joins import lookup_join
from gridgap.operators.skew import get_shuffle_partitions
from gridgap.scratch import scratch_table

MIN_SIMILARITY = 0.55
UNRECOGNISED_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][a-z0-9.-]+)?(\.(txt|md|rst|lesser))?$"
)
_SEGMENT_END_PATTERN = r"\n|(?<=[.!?])\s+(?=\p{Lu})"


class _TemplateIndex(NamedTuple):
    """Inverted index of the templates: template count, document frequency per term, and TF-IDF weighted postings."""

    n_templates: int
    frequencies: DataFrame
    postings: DataFrame


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``similarity`` and ``stated_in`` for each row of ``files``.

    ``files`` has columns ``doc_id``, ``path`` and ``text``; ``templates`` has ``license`` and ``text``. ``stated_in``
    is the path of the declaring file: the file itself or the license file it inherits from. ``similarity`` is the
    score of that file's best-matching passage for the selected license.

    If a file has several notices, or a directory several license files, the one with the most matching text is
    selected, with ties broken by license name. Any license takes precedence over a bare "all rights reserved". A
    license file that matches no template is reported as ``NOASSERTION``, which also blocks inheritance from parent
    directories. A single-word match on a longer template, such as "MIT", counts only in a license file.

    ``license``, ``similarity`` and ``stated_in`` are null if no license applies. A null or empty text declares no
    license, a null path inherits none, and rows with the same id and path are treated as one file.
    """
    templates = (
        build_standard_templates(files.sparkSession) if templates is None else templates
    )
    file_key = F.struct("doc_id", "path").alias("file")
    index = _build_template_index(templates)
    max_gap_words = (
        templates.agg(F.max(F.array_size(_tokenize("text")))).first()[0] or 0
    )
    passages = scratch_table(
        _extract_passages(
            files.select(file_key, "text"),
            _select_key_terms(index, min_similarity),
            max_gap_words,
        )
    )
    passage_matches = _match_templates(
        passages.select("passage", "text").distinct(), index
    )
    file_matches = lookup_join(
        passages.drop("text"),
        passage_matches.where(F.col("similarity") >= min_similarity),
        ["passage"],
    )
    file_matches = file_matches.where(_is_license_file() | ~F.col("is_stray_word"))
    file_matches = file_matches.groupBy("file", "license").agg(
        *(F.max(metric).alias(metric) for metric in ("similarity", "evidence"))
    )

    license_id = F.coalesce("license", F.when(_is_license_file(), UNRECOGNISED_LICENSE))
    sort_key = F.struct(
        license_id == UNRECOGNISED_LICENSE,
        license_id == ALL_RIGHTS_RESERVED,
        -F.col("evidence"),
    ).alias("preference")
    candidate = F.struct(
        sort_key,
        license_id.alias("license"),
        "similarity",
        F.col("file.path").alias("stated_in"),
    )
    declared_licenses = scratch_table(
        file_matches.where(license_id.isNotNull())
        .groupBy("file")
        .agg(F.min(candidate).alias("own"))
    )

    file_dirs = files.select(file_key).withColumn("directory", _directory_parts())
    dir_licenses = (
        declared_licenses.where(_is_license_file())
        .groupBy(_directory_parts().alias("ancestor"))
        .agg(F.min("own").alias("rule"))
    )
    resolved = lookup_join(
        lookup_join(file_dirs, declared_licenses, ["file"]),
        _resolve_inherited_licenses(file_dirs, dir_licenses),
        ["directory"],
    )
    resolved = resolved.withColumn("verdict", F.coalesce("own", "inherited"))
    return resolved.select(
        "file.*", "verdict.license", "verdict.similarity", "verdict.stated_in"
    )


def _is_license_file() -> Column:
    return F.col("file.path").rlike(_LICENSE_FILE_PATTERN).eqNullSafe(True)


def _directory_parts() -> Column:
    """Return the directory components of the file's path, or an empty array for the root."""
    return F.array_remove(F.split(F.regexp_replace("file.path", "[^/]*$", ""), "/"), "")


def _extract_passages(
    files: DataFrame, key_terms: list[int], max_gap_words: int
) -> DataFrame:
    """Extract candidate passages per file: each mention, all mentions concatenated, and each mention-to-mention span.

    A mention is a segment that contains a key term. The two mentions of a span may be up to ``max_gap_words`` apart,
    the length of the longest template, so a notice gets its own passage regardless of line wrapping or surrounding
    text. A license file also yields its full text and each of its paragraphs.
    """

    def slice_window(segments: Column, start: Column) -> Column:
        def extend_window(acc: Column, segment: Column) -> Column:
            return F.when(acc[1] > max_gap_words, acc).otherwise(
                F.array(acc[0] + 1, acc[1] + segment["n_words"])
            )

        segment_and_word_counts = F.aggregate(
            F.slice(segments, start + 2, max_gap_words + 1),
            F.lit([1, 0]),
            extend_window,
        )
        return F.slice(segments, start + 1, segment_and_word_counts[0])

    def wrap_as_window(text: Column) -> Column:
        return F.array(
            F.struct(
                text.alias("text"),
                F.lit(0).alias("n_words"),
                F.lit(True).alias("is_mention"),
            )
        )

    def build_windows(segments: Column) -> Column:
        mention_windows = F.transform(
            segments,
            lambda segment, i: F.when(segment["is_mention"], slice_window(segments, i)),
        )
        mention_text = F.array_join(
            F.filter(segments, lambda segment: segment["is_mention"])["text"], "\n"
        )
        return F.concat(
            F.array_compact(mention_windows),
            F.transform(
                F.concat(
                    F.array_remove(F.array(mention_text), ""), license_file_passages
                ),
                wrap_as_window,
            ),
        )

    def build_span(segment: Column, end: Column) -> Column:
        return F.when(
            segment["is_mention"],
            F.array_join(F.slice("stretch", 1, end + 1)["text"], "\n"),
        )

    text = F.coalesce("text", F.lit(""))
    license_file_passages = F.when(
        _is_license_file(), F.array_append(F.split(text, r"\n\s*\n"), text)
    ).otherwise(F.array())
    # Explode to one window per mention before building spans, so no single row holds every span of a long file.
    windows = files.select(
        "file",
        F.explode(
            _evaluate_once(_split_segments(text, key_terms), build_windows)
        ).alias("stretch"),
    )
    spans = windows.select(
        "file",
        F.explode(F.array_compact(F.transform("stretch", build_span))).alias("text"),
    )
    return spans.withColumn("passage", F.xxhash64("text"))


def _split_segments(text: Column, key_terms: list[int]) -> Column:
    """Split text into lines or sentences, returning ``text``, ``n_words`` and ``is_mention`` for each that has words.

    A segment is a mention if it contains a key term, including a bigram that crosses into the previous or next segment.
    """

    def flag_mentions(segments: Column) -> Column:
        def flag_segment(segment: Column, i: Column) -> Column:
            prev_word = F.try_element_at(F.get(segments, i - 1)["words"], F.lit(-1))
            next_word = F.get(F.get(segments, i + 1)["words"], 0)
            terms = _evaluate_once(
                F.concat(F.array(prev_word), segment["words"], F.array(next_word)),
                extract_terms,
            )
            is_mention = F.exists(
                terms, lambda term: F.xxhash64(term).isin(key_terms)
            ).alias("is_mention")
            return F.struct(
                segment["text"].alias("text"),
                F.size(segment["words"]).alias("n_words"),
                is_mention,
            )

        return F.transform(segments, flag_segment)

    def extract_terms(padded_words: Column) -> Column:
        return F.concat(
            F.slice(padded_words, 2, F.size(padded_words) - 2),
            _build_bigrams(padded_words),
        )

    tokenized = F.transform(
        F.split(text, _SEGMENT_END_PATTERN),
        lambda x: F.struct(x.alias("text"), _tokenize(x).alias("words")),
    )
    return _evaluate_once(
        F.filter(tokenized, lambda segment: F.size(segment["words"]) > 0), flag_mentions
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, bound as a lambda variable so Spark does not recompute it for each reference."""
    return F.transform(F.array(value), func)[0]


def _tokenize(text: Column | str) -> Column:
    """Split text into lowercase words, normalising versions so that ``v2`` and ``2.0`` give the same token."""
    text = F.regexp_replace(F.lower(text), r"\.(?<=\d\.)0\b|v(?=\d)", " ")
    return F.regexp_extract_all(
        F.replace(text, F.lit("licence"), F.lit("license")),
        F.lit(r"\p{L}+|\d+(\.\d+)?"),
        0,
    )


def _build_bigrams(words: Column) -> Column:
    """Return the bigram starting at each word; the last element is null."""
    return F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: F.concat(left, F.lit(" "), right),
    )


def _compute_term_frequencies(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the sublinear term frequency ``tf`` and the ``spelling`` of each hashed unigram and bigram, per key."""
    spelling = F.explode(F.concat("words", _build_bigrams(F.col("words")))).alias(
        "spelling"
    )
    terms = df.withColumn("words", _tokenize("text")).select(*key_cols, spelling)
    grouped = terms.where(F.col("spelling").isNotNull()).groupBy(
        *key_cols, F.xxhash64("spelling").alias("term")
    )
    return grouped.agg(
        (1 + F.log(F.count("*"))).alias("tf"), F.min("spelling").alias("spelling")
    )


def _add_tfidf_weights(
    terms: DataFrame, key_col: str, n_templates: int, doc_frequencies: DataFrame
) -> DataFrame:
    """Add each term's ``idf`` and TF-IDF ``weight``, and the L2 ``norm`` of the weights per key.

    IDF is computed over the templates, which emphasises terms that distinguish licenses and makes a passage's score
    independent of the corpus. An out-of-vocabulary term is treated as if it occurred in 10% of the templates.
    """
    idf = 1 + F.log(
        (1 + n_templates) / (1 + F.coalesce("frequency", F.lit(n_templates / 10)))
    )
    weighted = terms.join(doc_frequencies, "term", "left").withColumns(
        {"idf": idf, "weight": F.col("tf") * idf}
    )
    return weighted.withColumn(
        "norm", F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(key_col)))
    )


def _build_template_index(templates: DataFrame) -> _TemplateIndex:
    templates = templates.select("license", "text").dropna().distinct()
    templates = scratch_table(
        templates.withColumn("template", F.xxhash64("license", "text"))
    )
    n_templates = templates.count()
    terms = scratch_table(_compute_term_frequencies(templates, "template", "license"))
    doc_frequencies = materialize_for_join(
        terms.groupBy("term").agg(F.count("*").alias("frequency"))
    )
    return _TemplateIndex(
        n_templates,
        doc_frequencies,
        _add_tfidf_weights(terms, "template", n_templates, doc_frequencies),
    )


def _select_key_terms(index: _TemplateIndex, min_similarity: float) -> list[int]:
    """Return term hashes for prefix filtering: a passage needs at least one of them to reach ``min_similarity``.

    Cosine similarity is bounded by the norm of the template's shared terms divided by its full norm. Terms are
    therefore pruned from each template while their combined bound stays below the threshold, allowing for rounding.
    Any order is correct, but pruning stop words first, then short and common terms, filters out the most ordinary prose.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    has_content_word = F.exists(
        F.split("spelling", " "), lambda word: ~word.isin(stop_words)
    )
    pruning_window = Window.partitionBy("template").orderBy(
        has_content_word, F.col("idf") * F.length("spelling"), "term"
    )
    similarity_bound = F.sqrt(F.sum(F.col("weight") ** 2).over(pruning_window)) / F.col(
        "norm"
    )
    key_postings = index.postings.withColumn("reachable", similarity_bound).where(
        F.col("reachable") >= min_similarity - 1e-6
    )
    return key_postings.agg(F.collect_set("term")).first()[0]


def _match_templates(passages: DataFrame, index: _TemplateIndex) -> DataFrame:
    """Return each passage's best template match: ``license``, cosine ``similarity`` and dot product (``evidence``).

    ``is_stray_word`` is true if the passage shares only a single word with a multi-word template.
    """
    postings = index.postings.select(
        "term",
        "template",
        "license",
        F.col("weight").alias("template_weight"),
        F.col("norm").alias("template_norm"),
    )
    # Term counts, weights and dot products are all computed within the passage's partition. That costs far more than
    # the input size suggests, so set an explicit partition count to stop AQE from coalescing these partitions.
    repartitioned = passages.repartition(get_shuffle_partitions(passages), "passage")
    vectors = _add_tfidf_weights(
        _compute_term_frequencies(repartitioned, "passage"),
        "passage",
        index.n_templates,
        index.frequencies,
    )
    terms_by_pair = vectors.join(materialize_for_join(postings), "term").groupBy(
        "passage", "template", "license"
    )
    dot_product = F.sum(F.col("weight") * F.col("template_weight"))
    cosine = dot_product / (F.max("norm") * F.max("template_norm"))
    is_single_word_match = (
        (F.count("*") == 1) & (F.max("template_weight") < F.max("template_norm"))
    ).alias("is_stray_word")
    # Round so that floating-point summation order does not affect tie-breaking.
    scored = terms_by_pair.agg(
        F.round(cosine, 6).alias("similarity"),
        F.round(dot_product, 6).alias("evidence"),
        is_single_word_match,
    )
    match_cols = ("license", "similarity", "evidence", "is_stray_word")
    best_match = F.min(F.struct(-F.col("similarity"), *match_cols)).alias("best")
    return (
        scored.groupBy("passage")
        .agg(best_match)
        .select("passage", *(f"best.{name}" for name in match_cols))
    )


def _resolve_inherited_licenses(files: DataFrame, dir_licenses: DataFrame) -> DataFrame:
    """Return the license each ``directory`` inherits from its nearest licensed ``ancestor``, including itself."""
    directories = files.select("directory").dropna().distinct()
    dir_depths = directories.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size("directory")))
    )
    ancestors = dir_depths.withColumn(
        "ancestor", F.slice("directory", 1, F.col("depth"))
    )
    licensed_ancestors = lookup_join(ancestors, dir_licenses, ["ancestor"], "inner")
    return licensed_ancestors.groupBy("directory").agg(
        F.max_by("rule", "depth").alias("inherited")
    )
