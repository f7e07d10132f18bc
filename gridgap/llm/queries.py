"""Queries that run the operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap.llm import byte_bpe
from gridgap.llm.decontamination import build_contamination_report
from gridgap.llm.jaccard_join import find_near_duplicate_groups
from gridgap.llm.quality import fit_quality, score_quality
from gridgap.llm.secret_examples import generate_synthetic_findings
from gridgap.llm.secret_scan import find_secrets, fit_secret_forest
from gridgap.llm.sharding import write_shards
from gridgap.llm.token_files import read_token_files, write_token_files
from gridgap.llm.token_ids import make_tokenizer_encoder, resolve_vocabulary_path
from gridgap.llm.top_k import exact_top_k
from gridgap.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from gridgap.llm.training import in_fold
from gridgap.scratch import new_scratch_path
from gridgap.sources.tables import table_path

SHARDS = range(64)
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT_ID = 1
QUALITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards and read them back with their slot and shard."""
    return write_shards(
        read_corpus_table(spark, data_dir), new_scratch_path(spark), SHARDS
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read them back, returning each document's offset, token count and token id checksum."""
    path = new_scratch_path(spark)
    encoder = make_tokenizer_encoder(
        spark, resolve_vocabulary_path(WORD_VOCABULARY), by_word=True
    )
    write_token_files(
        read_corpus_table(spark, data_dir), path, encoder, END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with 25% of the documents held out, then score every document."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(4, 2)
    model = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return _build_predictions(
        score_quality(docs, model), is_held_out, QUALITY_THRESHOLD
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY))
    encoded = byte_bpe.encode(read_corpus_table(spark, data_dir), ranks).withColumn(
        "ids_sha256", F.sha2("ids", 256)
    )
    decoded = byte_bpe.decode(encoded, ranks)
    return decoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its connected component of near-duplicates."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, along with its longest match."""
    return build_contamination_report(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five embeddings by inner product for each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return exact_top_k(embeddings.where(F.col("vec_id") % 50 == 0), embeddings, k=5)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and classify candidate secrets. Values are replaced with fingerprints so the report does not leak them."""
    findings = find_secrets(
        read_corpus_table(spark, data_dir),
        fit_secret_forest(generate_synthetic_findings(spark)),
        "source",
    )
    length = F.length("candidate").alias("length")
    fingerprint = F.sha2("candidate", 256).alias("fingerprint")
    return findings.select("doc_id", "start", length, fingerprint, "score", "is_secret")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the documents held out, then score every document."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(5, 0)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return _build_predictions(
        score_toxicity(docs, model), is_held_out, TOXICITY_THRESHOLD
    )


def _build_predictions(
    scored_docs: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
