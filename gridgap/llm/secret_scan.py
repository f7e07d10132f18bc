"""Detect and redact credentials using only built-in Spark functions.

A high-recall regex extracts candidates: long tokens, assigned values, passwords in URLs and private keys. Most are
harmless, such as checksums, ids, placeholders and long words. A random forest, trained on labelled findings and then
compiled to ``CASE`` expressions, filters out those false positives.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridgap.scratch import scratch_table

MAX_TRAINING_FINDINGS = 50_000
SECRET_THRESHOLD = 0.5
REDACTION_MASK = "[SECRET]"

_KEY_LABEL_PATTERN = r"[A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
_CANDIDATE_PATTERN = (
    r"(?<![\w+/-])(?:"
    # A key's body may have header lines, and inside a JSON string its line breaks are escaped.
    rf"-----BEGIN {_KEY_LABEL_PATTERN}(?:[\w+/=\s\\:,.()]++|-(?!-))++-----END {_KEY_LABEL_PATTERN}"
    r"|(?<=:)[^\s:@/\"']{6,}+(?=@)"
    r"|(?<=[\"'])(?<=[=:] ?.)[^\s\"']{8,}+(?=[\"'])"
    r"|(?<=\w=)[^\s\"'&;,]{8,}+"
    r"|(?<=[=:] )(?<=(?i:password|passwd|pwd|secret|token|key) ?. )[^\s\"'&;,]{8,}+"
    r"|[\w+/-]{16,}+(?:(?:\.[\w-]{16,}+){2})?={0,2}"
    r")"
)
_CONTEXT_CHARACTERS = 48
# Candidates have at least six characters, so this many are enough to fill the context on one side.
_CONTEXT_CANDIDATES = _CONTEXT_CHARACTERS // 6

# Words that are common in identifiers, file names and placeholders but rare in random strings.
DICTIONARY = """
    access account admin api app application auth bar base build cache change class client code com config connection
    content controller core data database default demo dev docs dummy enter env environment error example factory fake
    file foo get goes handler here home host http image index insert internal item java key lib list local login main
    manager message model module name none null number object org package page pass password path placeholder private
    production project public redacted replace request resource response sample secret server service session set
    settings source src static storage string system test text the this todo token type update url user usr util value
    variable version with www your
""".split()

# Patterns matched against a candidate's lowercased preceding context, surrounding context and file path.
_PRECEDING_CONTEXT_PATTERNS = (
    r"(token|secret|passw(or)?d|pwd|credentials?|key|auth|bearer)[^a-z]*( is )?[^a-z]*$",
    r"(sha\d*|md5|hash|checksum|digest|commit|rev(ision)?|etag|integrity|(\b|_|uu)id)[^a-z]*$",
    r"[=:]\s*[\"']?$",
    r"://[^\s:/]+:$",
)
_NEARBY_CONTEXT_PATTERNS = (r"(?<![.@/])\b(example|dummy|fake|placeholder|sample)\b",)
_PATH_PATTERNS = (
    r"(^|[/_.])(test|fixture|example|doc)s?[/_.]",
    r"(lock(\.json)?|\.sum|\.svg)$",
    r"\.(env|ya?ml|ini)$",
)
# Prefixes of provider-issued API keys, JWTs and private keys.
_KNOWN_PREFIX_PATTERN = (
    r"^(AKIA|ASIA|AIza|gh[pousr]_|glpat-|[sr]k_live_|xox[abprs]-|eyJ|-----BEGIN)"
)


@dataclass(frozen=True)
class SecretForest:
    """Decision trees as SQL over the ``features`` array; each returns 1 for a secret and 0 for a false positive."""

    trees: tuple[str, ...]


def fit_secret_forest(
    findings: DataFrame,
    trees: int = 15,
    max_depth: int = 10,
    max_findings: int = MAX_TRAINING_FINDINGS,
) -> SecretForest:
    """Train a forest on findings with ``path``, ``before``, ``candidate``, ``after`` and the label ``is_secret``.

    Samples at most ``max_findings`` distinct findings in hash order, skipping those without a candidate or a label.
    If none remain, the forest classifies every candidate as a secret.
    """
    input_cols = ["path", "before", "candidate", "after"]
    labelled_df = findings.select(*input_cols, "is_secret").where(
        (F.length("candidate") > 0) & F.col("is_secret").isNotNull()
    )
    sample_df = (
        labelled_df.distinct()
        .orderBy(F.xxhash64(*input_cols, "is_secret"))
        .limit(max_findings)
    )
    features = _extract_features(*map(F.col, input_cols)).alias("features")
    training_df = scratch_table(
        sample_df.select(features, F.col("is_secret").cast("double").alias("label"))
    )
    if training_df.isEmpty():
        return SecretForest(("1",))
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
    )
    model = classifier.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    tree_dumps = re.split(r"Tree \d+ .*\n", model.toDebugString)[1:]
    return SecretForest(
        tuple(_tree_to_sql(iter(tree_dump.splitlines())) for tree_dump in tree_dumps)
    )


def find_secrets(
    docs: DataFrame, forest: SecretForest, path: str | None = None
) -> DataFrame:
    """Scan the full text of each document and return one row per candidate, with the forest's prediction.

    The columns are ``doc_id``, ``start`` (zero-based character offset), ``score`` (the fraction of trees that predict
    a secret) and the inputs of :func:`fit_secret_forest`, so reviewed findings can be used for retraining. ``path``
    names a nullable column of file paths. Null or empty texts have no candidates, and duplicate rows produce
    duplicate findings. Only the findings are shuffled.
    """
    scored_df = _score_candidates(
        docs, ["doc_id", F.monotonically_increasing_id().alias("row")], forest, path
    )
    findings_df = scored_df.select(
        "doc_id", "row", "path", F.posexplode_outer(F.arrays_zip("findings", "scores"))
    )
    findings_df = findings_df.where(F.col("pos").isNotNull()).select(
        "*", "col.findings.*", F.col("col.scores").alias("score")
    )
    end = F.sum(F.col("gap") + F.length("candidate")).over(
        Window.partitionBy("row").orderBy("pos")
    )
    start = (end - F.length("candidate")).alias("start")
    is_secret = (F.col("score") >= SECRET_THRESHOLD).alias("is_secret")
    return findings_df.select(
        "doc_id", start, "path", "before", "candidate", "after", "score", is_secret
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    mask: str = REDACTION_MASK,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, without a shuffle. All rows, columns and nulls are preserved."""
    scored_df = _score_candidates(docs, [F.struct("*").alias("row")], forest, path)
    masked_candidates = F.zip_with(
        "candidates",
        "scores",
        lambda value, score: F.when(score >= SECRET_THRESHOLD, mask).otherwise(value),
    )
    segments = F.zip_with(
        "gaps", masked_candidates, lambda gap, value: F.concat_ws("", gap, value)
    )
    redacted_text = F.when(
        F.size("candidates") > 0, F.array_join(segments, "")
    ).otherwise(F.col("row.text"))
    return scored_df.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _score_candidates(
    docs: DataFrame,
    passthrough_cols: list[Column | str],
    forest: SecretForest,
    path: str | None,
) -> DataFrame:
    """Add arrays of each text's ``candidates``, the ``gaps`` around them, their ``findings`` and their ``scores``."""
    candidates = F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0).alias(
        "candidates"
    )
    df = docs.select(
        *passthrough_cols,
        "text",
        (F.col(path) if path else F.lit(None)).cast("string").alias("path"),
        candidates,
    )
    df = df.withColumn(
        "gaps", F.when(F.size("candidates") > 0, F.split("text", _CANDIDATE_PATTERN))
    )

    def reconstruct_text(first_gap: Column, last_gap: Column) -> Column:
        gaps = F.slice("gaps", first_gap + 1, last_gap - first_gap + 1)
        inner_candidates = F.slice("candidates", first_gap + 1, last_gap - first_gap)
        return F.array_join(
            F.zip_with(
                gaps, inner_candidates, lambda gap, value: F.concat_ws("", gap, value)
            ),
            "",
        )

    def build_finding(candidate: Column, index: Column) -> Column:
        width = F.lit(_CONTEXT_CHARACTERS)
        before = F.right(
            reconstruct_text(F.greatest(index - _CONTEXT_CANDIDATES, F.lit(0)), index),
            width,
        )
        after = F.left(
            reconstruct_text(index + 1, index + 1 + _CONTEXT_CANDIDATES), width
        )
        gap_length = F.length(F.get("gaps", index))
        return F.struct(
            before.alias("before"),
            candidate.alias("candidate"),
            after.alias("after"),
            gap_length.alias("gap"),
        )

    def featurize_finding(finding: Column) -> Column:
        return _extract_features(
            F.col("path"), finding["before"], finding["candidate"], finding["after"]
        )

    scores_sql = f"transform(described, features -> ({' + '.join(forest.trees)}) / {len(forest.trees)})"
    df = df.withColumn("findings", F.transform("candidates", build_finding))
    return df.withColumn(
        "described", F.transform("findings", featurize_finding)
    ).withColumn("scores", F.expr(scores_sql))


def _extract_features(
    path: Column, before: Column, candidate: Column, after: Column
) -> Column:
    length = F.length(candidate)

    def char_fraction(pattern: str, text: Column = candidate) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / length

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    def match_flags(text: Column, patterns: tuple[str, ...]) -> list[Column]:
        return [
            F.lower(F.coalesce(text, F.lit(""))).rlike(pattern) for pattern in patterns
        ]

    composition = [
        char_fraction(r"\d"),
        char_fraction("[A-Z]"),
        char_fraction("[0-9a-fA-F]"),
        char_fraction("[^0-9a-zA-Z]"),
    ]
    transitions = [
        match_rate(r"\d(?=[a-zA-Z])|[a-zA-Z](?=\d)"),
        match_rate("[a-z](?=[A-Z])"),
        match_rate(r"(.)(?=\1)"),
    ]
    dictionary_coverage = char_fraction(
        "|".join(sorted(DICTIONARY, key=len, reverse=True)), F.lower(candidate)
    )
    context_flags = [
        *match_flags(before, _PRECEDING_CONTEXT_PATTERNS),
        *match_flags(F.concat_ws(" ", before, after), _NEARBY_CONTEXT_PATTERNS),
    ]
    features = [
        length,
        *composition,
        *transitions,
        dictionary_coverage,
        candidate.rlike(_KNOWN_PREFIX_PATTERN),
        *match_flags(path, _PATH_PATTERNS),
    ]
    return F.array(*(feature.cast("double") for feature in [*features, *context_flags]))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Consume one subtree of Spark's ``toDebugString`` output and convert it to a SQL expression."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(int(float(line.split()[-1])))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"CASE WHEN features[{feature}] <= {threshold}D THEN {left_sql} ELSE {_tree_to_sql(lines)} END"
