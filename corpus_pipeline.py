"""Convert raw documents to token ids with four cleaning stages and a tokenization stage.

Each stage consumes the full output of the previous one. Null or empty texts are never flagged as toxic, duplicate or
contaminated, so they pass through and produce no token ids. Rows with the same id and text are deduplicated. Extra
columns reach the last stage unchanged, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap.llm import byte_bpe
from gridgap.llm.decontamination import drop_contaminated
from gridgap.llm.jaccard_join import drop_near_duplicates
from gridgap.llm.queries import BYTE_VOCABULARY, read_corpus_table
from gridgap.llm.secret_examples import generate_synthetic_findings
from gridgap.llm.secret_scan import fit_secret_forest, redact_secrets
from gridgap.llm.token_ids import resolve_vocabulary_path
from gridgap.llm.toxicity import drop_toxic, fit_toxicity
from gridgap.scratch import scratch_table
from gridgap.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked transitively by 80% five-word shingle similarity."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and recompute ``n_chars``."""
    masked = redact_secrets(
        docs, fit_secret_forest(generate_synthetic_findings(spark)), path="source"
    )
    return masked.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode with byte-level BPE, returning ``doc_id``, ``n_tokens``, packed ``ids`` and a ``round_trips`` flag."""
    return byte_bpe.encode_and_verify(
        docs, byte_bpe.read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)
