"""A toxicity classifier: a bidirectional GRU with attention pooling over character and word inputs.

Each word enters as its own embedding beside one that is composed of its character n-grams, so unseen spellings of a
known stem are recognised. The network scores every overlapping window of a text, and the text takes the score of its
worst window: a short toxic passage is not diluted by a long clean document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridgap.llm.corpus import map_texts, quote_column_names
from gridgap.llm.gru import Adam, ForwardPass, Weights, initialize_weights, sigmoid
from gridgap.llm.training import SampleLimits, collect_labelled_sample
from gridgap.llm.words import (
    hash_character_ngrams,
    concat_ranges,
    run_starts,
    run_sums,
    split_words,
    hash_words,
)

WINDOW, STRIDE = 64, 48
NGRAM_SIZES = (4, 5, 6)
TOXICITY_THRESHOLD = 0.5

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…"
_HASH_BITS, _SLOT_BITS = 31, 20
_MAX_FEATURES = 20_000
# It takes several n-grams of a known word to weigh as much as the word.
_NGRAM_WEIGHT = 0.2
_LABEL_NOISE_RATE = 0.1
_WINDOWS_PER_PASS = 512


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the known words and n-grams, an embedding for each, and the network. Row 0 is for all others."""

    features: np.ndarray
    embeddings: np.ndarray
    weights: Weights


class _WindowedTexts:
    """Some texts as overlapping windows of words, with the hashed features of each distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        written = split_words(texts)
        plain = pc.utf8_trim(
            pc.utf8_lower(written.vocabulary), _PUNCTUATION
        ).dictionary_encode()
        self.ids = plain.indices.to_numpy()[written.ids]
        self.counts = written.counts
        self.words = (hash_words(plain.dictionary) >> (64 - _HASH_BITS)).astype(
            np.int32
        )
        self.ngrams, self.ngram_counts = hash_character_ngrams(
            plain.dictionary, NGRAM_SIZES, _HASH_BITS
        )
        self.n_windows = np.where(
            self.counts > 0,
            1 + (np.maximum(self.counts - WINDOW, 0) + STRIDE - 1) // STRIDE,
            0,
        )

    def windows(self, texts: np.ndarray) -> np.ndarray:
        """The word ids of all windows of these texts, a window to a column, with -1 after the end of a short text."""
        counts = np.repeat(self.counts[texts], self.n_windows[texts])
        n_windows = self.n_windows[texts]
        places = (
            np.minimum(
                concat_ranges(0, n_windows) * STRIDE, np.maximum(counts - WINDOW, 0)
            )
            + np.arange(WINDOW)[:, None]
        )
        starts = np.repeat(run_starts(self.counts)[texts], n_windows)
        return np.where(
            places < counts, self.ids.take(starts + places, mode="clip"), -1
        )


class _EmbeddingInputs:
    """The embedding rows that each distinct word of a reading is made of. The word -1 has none."""

    def __init__(self, reading: _WindowedTexts, features: np.ndarray) -> None:
        # Of two features in one slot, the later and more telling one stays.
        slots = np.zeros(1 << _SLOT_BITS, np.uint16)
        slots[features >> (_HASH_BITS - _SLOT_BITS)] = np.arange(len(features))

        def rows_of(hashes: np.ndarray) -> np.ndarray:
            rows = slots.take(hashes >> (_HASH_BITS - _SLOT_BITS))
            return rows * (features.take(rows) == hashes)

        ngram_rows = np.concatenate(
            [rows_of(part) for part in np.array_split(reading.ngrams, 16)]
        )
        known = np.flatnonzero(ngram_rows)
        self._word_rows = np.append(rows_of(reading.words), 0)
        self._ngram_rows = ngram_rows[known]
        self._counts = np.diff(
            np.searchsorted(known, np.cumsum(reading.ngram_counts)),
            prepend=0,
            append=len(known),
        )
        self._starts = run_starts(self._counts)

    def vectors(self, words: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
        """For each word, its own embedding followed by the squashed sum of its n-grams' embeddings."""
        spelling = run_sums(
            embeddings.take(self._ngrams_of(words), axis=0), self._counts[words]
        )
        return np.hstack(
            [
                embeddings.take(self._word_rows[words], axis=0),
                np.tanh(spelling * _NGRAM_WEIGHT),
            ]
        )

    def descend(
        self, words: np.ndarray, embeddings: np.ndarray, by_vector: np.ndarray
    ) -> None:
        """Take one step against a gradient by the vectors of these words."""
        own, spelling = np.hsplit(by_vector, 2)
        spelling = (
            spelling
            * _NGRAM_WEIGHT
            * (1 - np.hsplit(self.vectors(words, embeddings), 2)[1] ** 2)
        )
        np.subtract.at(embeddings, self._word_rows[words], own)
        np.subtract.at(
            embeddings,
            self._ngrams_of(words),
            np.repeat(spelling, self._counts[words], axis=0),
        )
        embeddings[0] = 0

    def _ngrams_of(self, words: np.ndarray) -> np.ndarray:
        return self._ngram_rows[concat_ranges(self._starts[words], self._counts[words])]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    bound: SampleLimits = SampleLimits(),
    dimensions: int = 4,
    hidden: int = 8,
    steps: int = 150,
) -> ToxicityModel:
    """Fit to a sample of the labelled documents, no larger than ``bound``; see :func:`train_toxicity`."""
    return train_toxicity(
        *collect_labelled_sample(docs, labels, label, bound), dimensions, hidden, steps
    )


def train_toxicity(
    texts: pa.Array,
    targets: np.ndarray,
    dimensions: int,
    hidden: int,
    steps: int,
    batch: int = 16,
    rate: float = 0.05,
) -> ToxicityModel:
    """Learn from labels of whole texts. The same input always gives the same model.

    Each step draws ``batch`` texts of either label and learns from the highest-scoring window of each, which is the
    window that decides its score. Without any text, the model calls nothing toxic.
    """
    random = np.random.default_rng(0)
    reading = _WindowedTexts(texts)
    features, evidence = _select_discriminative_features(reading, targets)
    embeddings = np.zeros((len(features), dimensions), np.float32)
    embeddings[:, 0] = evidence
    weights = initialize_weights(2 * dimensions, hidden, bias=-1.0, random=random)
    inputs = _EmbeddingInputs(reading, features)
    optimiser = Adam(weights)
    by_label = [np.flatnonzero(targets == value) for value in np.unique(targets)]

    for step in range(steps if by_label else 0):
        drawn = np.concatenate([random.choice(rows, batch) for rows in by_label])
        windows = reading.windows(drawn)
        words, local = np.unique(windows, return_inverse=True)
        local = local.reshape(windows.shape)
        vectors = inputs.vectors(words, embeddings)
        logits = _compute_window_logits(weights, vectors, local, windows >= 0)
        n_windows = reading.n_windows[drawn]
        worst = [
            start + logits[start : start + size].argmax()
            for start, size in zip(run_starts(n_windows), n_windows)
        ]

        run = ForwardPass(
            weights,
            vectors[local[:, worst]].swapaxes(1, 2),
            windows[:, worst] >= 0,
            for_training=True,
        )
        by_weights, by_inputs = run.gradients(
            _compute_loss_gradient(sigmoid(run.logits), targets[drawn]) / len(drawn)
        )
        optimiser.step(by_weights, rate * (1 - step / steps))
        by_vector = by_inputs.swapaxes(1, 2).reshape(-1, 2 * dimensions)
        inputs.descend(windows[:, worst].ravel(), embeddings, rate * by_vector)
    return ToxicityModel(features, embeddings, weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The columns in ``keep`` and ``score``, the highest probability of toxicity among all windows of the text.

    A text that is null or has no words scores 0. Every row is scored, also a repeated one, and nothing is shuffled.
    """

    def kernel(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(score_texts(texts, model))]

    return map_texts(docs, kernel, "score double", keep)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """The rows that score below ``threshold``, with all their columns unchanged."""
    others = F.struct(*quote_column_names(docs.drop("text").columns)).alias("others")
    scored = score_toxicity(docs.select(others, "text"), model, keep=["others", "text"])
    kept = scored.where(F.col("score") < threshold).select("others.*", "text")
    return kept.select(quote_column_names(docs.columns))


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The score of each text."""
    reading = _WindowedTexts(texts)
    scores = np.zeros(len(texts))
    worded = np.flatnonzero(reading.counts)
    if len(worded):
        vectors = _EmbeddingInputs(reading, model.features).vectors(
            np.arange(len(reading.words) + 1), model.embeddings
        )
        windows = reading.windows(worded)
        logits = _compute_window_logits(model.weights, vectors, windows, windows >= 0)
        scores[worded] = sigmoid(
            np.maximum.reduceat(logits, run_starts(reading.n_windows[worded])).astype(
                np.float64
            )
        )
    return scores


def _compute_loss_gradient(scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The gradient of the log loss if any text may be labelled toxic by mistake.

    A toxic label that nothing in its text bears out then stops pulling, instead of blaming harmless words.
    """
    explained = (1 - _LABEL_NOISE_RATE) * scores
    return np.where(
        targets == 1, (scores - 1) * explained / (explained + _LABEL_NOISE_RATE), scores
    )


def _compute_window_logits(
    weights: Weights, vectors: np.ndarray, windows: np.ndarray, present: np.ndarray
) -> np.ndarray:
    logits = []
    for start in range(0, windows.shape[1], _WINDOWS_PER_PASS):
        some = slice(start, start + _WINDOWS_PER_PASS)
        inputs = vectors.take(windows[:, some], axis=0).swapaxes(1, 2)
        logits.append(ForwardPass(weights, inputs, present[:, some]).logits)
    return np.concatenate(logits)


def _select_discriminative_features(
    reading: _WindowedTexts, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The words and n-grams that best tell the labels apart, least telling first, and how toxic each one looks.

    That is its log-count ratio (Wang and Manning, 2012) less a margin for chance, and its embedding starts from it.
    The few decisive words among hundreds are then found from a few dozen toxic examples.
    """
    uses = np.zeros((2, len(reading.words)), np.int32)
    for target, ids in zip(
        targets, np.split(reading.ids, np.cumsum(reading.counts)[:-1])
    ):
        uses[target, ids] += 1
    odds = np.log((uses[1].sum() + 1) / (uses[0].sum() + 1))
    ngram_ends = np.cumsum(reading.ngram_counts)

    # Hash, ratio and margin of the best features so far. Counting one range of hashes at a time bounds the memory.
    best = np.empty((3, 0))
    width = 1 << (_HASH_BITS - 5)
    for low in range(0, 1 << _HASH_BITS, width):
        words, ngrams = (
            np.flatnonzero((low <= h) & (h <= low + width - 1))
            for h in (reading.words, reading.ngrams)
        )
        hashes, feature = np.unique(
            np.append(reading.words[words], reading.ngrams[ngrams]), return_inverse=True
        )
        holders = np.append(words, np.searchsorted(ngram_ends, ngrams, side="right"))
        clean, toxic = (np.bincount(feature, counts[holders]) + 0.5 for counts in uses)
        best = np.hstack(
            [
                best,
                [
                    hashes,
                    np.log(toxic / clean) - odds,
                    2.5 * np.sqrt(1 / toxic + 1 / clean),
                ],
            ]
        )
        best = best[
            :, np.argsort(np.abs(best[1]) - best[2], kind="stable")[-_MAX_FEATURES:]
        ]
    hashes, ratio, margin = np.pad(best, [(0, 0), (1, 0)])
    return hashes.astype(np.int32), np.maximum(ratio - margin, 0)
