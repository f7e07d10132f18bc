"""A fastText-style document quality classifier using supervised subword embeddings.

The model follows Joulin et al., "Bag of tricks for efficient text classification", EACL 2017. Unigrams, bigrams and
character n-grams are hashed to rows of an embedding table. A document is represented by its mean embedding, which a
softmax layer maps to the probabilities of low and high quality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridgap.llm.corpus import map_texts
from gridgap.llm.training import SampleLimits, collect_labelled_sample
from gridgap.llm.words import (
    TokenizedTexts,
    hash_character_ngrams,
    mix64,
    run_starts,
    run_sums,
    split_words,
    hash_words,
)

BUCKET_BITS = 19
NGRAM_SIZES = (3, 4)

# Mean pooling scales down both an embedding's gradient and its contribution to the output, so embeddings need a much
# higher learning rate.
_EMBEDDING_LEARNING_RATE = 200


@dataclass(frozen=True)
class QualityModel:
    """Model parameters: one ``embeddings`` row per hash bucket, and the softmax layer's ``weights`` and ``bias``."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limits: SampleLimits = SampleLimits(),
    embedding_dim: int = 8,
    steps: int = 20_000,
    learning_rate: float = 0.1,
) -> QualityModel:
    """Train with stochastic gradient descent on a sample of the labelled documents, capped by ``sample_limits``.

    Each step uses one document, and ``learning_rate`` decays linearly to zero over ``steps``. Training is
    deterministic for the same input rows. If there is no labelled text, the model scores every document 0.5.
    """
    texts, targets = collect_labelled_sample(docs, labels, label_col, sample_limits)
    feature_bags = [
        _build_bag_of_features(texts.slice(doc_idx, 1)) for doc_idx in range(len(texts))
    ]
    rng = np.random.default_rng(0)
    embeddings = (
        rng.random((1 << BUCKET_BITS, embedding_dim), np.float32) - 0.5
    ) / embedding_dim
    weights = np.zeros((embedding_dim, 2), np.float32)
    bias = np.zeros(2, np.float32)
    for step, doc_idx in enumerate(
        rng.integers(len(feature_bags), size=steps) if feature_bags else []
    ):
        buckets, frequencies = feature_bags[doc_idx]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ vectors
        gradient = _softmax(doc_embedding @ weights + bias)
        gradient[targets[doc_idx]] -= 1
        gradient *= learning_rate * (1 - step / steps)
        embeddings[buckets] = vectors - np.outer(
            frequencies, _EMBEDDING_LEARNING_RATE * (weights @ gradient)
        )
        weights -= np.outer(doc_embedding, gradient)
        bias -= gradient
    return QualityModel(embeddings, weights, bias)


def score_quality(
    docs: DataFrame, model: QualityModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and ``score``, the probability that the full text has label 1, without a shuffle.

    A text that is null or has no words is scored from the bias alone. Every row is scored, including duplicates.
    """
    # Averaging commutes with the linear layer, so broadcast only the two logits per bucket.
    bucket_logits = docs.sparkSession.sparkContext.broadcast(
        model.embeddings @ model.weights
    )
    bias = model.bias

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        unigrams, bigrams = _hash_word_features(words)
        ngrams, ngram_counts = hash_character_ngrams(
            words.vocabulary, NGRAM_SIZES, BUCKET_BITS
        )
        word_logits = bucket_logits.value.take(unigrams, axis=0) + run_sums(
            bucket_logits.value.take(ngrams, axis=0), ngram_counts
        )
        position_logits = word_logits.take(
            words.ids, axis=0
        ) + bucket_logits.value.take(bigrams, axis=0)
        logit_sums = run_sums(position_logits.astype(np.float64), words.counts)
        feature_counts = run_sums((ngram_counts + 2)[words.ids], words.counts)
        return [
            pa.array(
                _softmax(logit_sums / np.maximum(feature_counts, 1)[:, None] + bias)[
                    :, 1
                ]
            )
        ]

    return map_texts(docs, score_batch, "score double", keep_cols)


def _hash_word_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each distinct word and of the bigram ending at each position.

    A bigram is hashed from the difference of its word hashes, so all bigrams of two identical words share one bucket.
    """
    hashes = hash_words(words.vocabulary)
    current = hashes[words.ids]
    previous = np.roll(current, 1)
    previous[run_starts(words.counts)[words.counts > 0]] = 0
    shift = 64 - BUCKET_BITS
    return (hashes >> shift).astype(np.int32), (
        mix64(current - previous) >> shift
    ).astype(np.int32)


def _build_bag_of_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature buckets of one text and their relative frequencies."""
    words = split_words(text)
    unigrams, bigrams = _hash_word_features(words)
    ngrams, _ = hash_character_ngrams(
        words.vocabulary.take(words.ids), NGRAM_SIZES, BUCKET_BITS
    )
    buckets, counts = np.unique(
        np.concatenate([unigrams[words.ids], bigrams, ngrams]), return_counts=True
    )
    return buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
