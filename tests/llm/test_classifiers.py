"""Tests for the quality and toxicity classifiers: held-out accuracy, gradients and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from gridgap.llm import queries
from gridgap.llm.gru import ForwardPass, Weights, initialize_weights
from gridgap.llm.quality import fit_quality, score_quality
from gridgap.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity, score_texts
from gridgap.llm.training import SampleLimits, collect_labelled_sample
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_rows,
    sort_null_safe,
    prose,
)
from tests.support import create_df, to_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def make_toxic_text(seed, n_words, positions):
    """Generate text with synthetic toxic words, which share a stem, at the given positions."""
    words = prose(seed, n_words)
    for pos in positions:
        words[pos] = "grux" + words[pos][:4]
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (n, make_toxic_text(n, 100, [n % 100, n * 7 % 100] if n % 4 == 0 else []))
        for n in range(240)
    ]
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, 1, int(n % 4 == 0)) for n in range(240)] + [(-1, 1, 1), (-3, 1, 1)],
    )
    return fit_toxicity(documents(spark, rows + EDGE_CASE_ROWS), labels)


@pytest.mark.parametrize(
    "query, label, folds, fold, threshold",
    [
        (queries.quality_scores, "quality", 4, 2, 0.7),
        (queries.toxicity_scores, "toxic", 5, 0, 0.5),
    ],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, sample_dir, query, label, folds, fold, threshold
):
    true_labels = dict(read_rows(sample_dir, "labels", "doc_id", label))
    rows = to_sorted_rows(query(spark, sample_dir))
    assert len(rows) == len(read_rows(sample_dir, "documents", "doc_id"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    for target in (0, 1):
        correct = [
            predicted == target
            for n, held_out, _, predicted in rows
            if held_out and true_labels.get(n) == target
        ]
        assert np.mean(correct) >= 0.8


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    rows = [(n, " ".join(prose(n, 20))) for n in range(60)]
    label_rows = [(n, n % 2, None) for n in range(60)] + [
        (None, 1, 1),
        (-1, 1, 1),
        (-7, 0, 0),
        (5, None, None),
    ]
    docs = documents(spark, rows * 2 + EDGE_CASE_ROWS)
    labels = create_df(spark, LABELS_SCHEMA, label_rows)
    limits = SampleLimits(40, 2800)
    sample, targets = collect_labelled_sample(docs, labels, "quality", limits)
    assert np.bincount(targets).tolist() == [10, 10]
    assert set(zip(sample.to_pylist(), targets)) <= {(text, n % 2) for n, text in rows}
    assert (
        collect_labelled_sample(docs.repartition(5), labels, "quality", limits)[0]
        == sample
    )


def test_quality_score_averages_over_full_text_and_handles_edge_cases(spark):
    def make_text(seed, is_high_quality):
        return " ".join(
            word if is_high_quality else word.upper() + "!!" for word in prose(seed, 60)
        )

    labels = create_df(spark, LABELS_SCHEMA, [(n, n % 2, 0) for n in range(60)])
    model = fit_quality(
        documents(spark, [(n, make_text(n, n % 2)) for n in range(60)]),
        labels,
        steps=3000,
    )
    held_out_rows = [
        (1, make_text(70, True)),
        (2, make_text(71, False)),
        (3, " ".join([make_text(72, True), *[make_text(73, False)] * 30])),
    ]
    scored = to_sorted_rows(
        score_quality(documents(spark, held_out_rows + EDGE_CASE_ROWS), model)
    )
    assert len(scored) == len(held_out_rows + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored
    )
    scores = dict(scored)
    assert scores[1] > 0.9 and scores[2] < 0.1 and scores[3] < 0.1
    assert scores[-1] == scores[-2] == scores[-3]


def test_models_trained_without_labels_are_neutral(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:5])
    empty_docs = documents(spark, [])
    labels = create_df(spark, LABELS_SCHEMA)
    quality = fit_quality(empty_docs, labels)
    toxicity = fit_toxicity(empty_docs, labels)
    assert set(to_sorted_rows(score_quality(docs, quality), "score")) == {(0.5,)}
    assert drop_toxic(docs, toxicity).count() == 5
    assert (
        score_quality(empty_docs, quality).collect()
        == score_toxicity(empty_docs, toxicity).collect()
        == []
    )


def test_detects_short_toxic_passage_anywhere_in_long_text(toxicity_model):
    positions = [0, 47, 62, 63, 2500, 4997]
    texts = [
        make_toxic_text(900, 5000, []),
        *(make_toxic_text(900, 5000, [pos, pos + 2]) for pos in positions),
    ]
    clean_score, *toxic_scores = score_texts(pa.array(texts), toxicity_model)
    assert clean_score < 0.2 and min(toxic_scores) > 0.8
    assert score_texts(pa.array(texts[3:4]), toxicity_model)[0] == pytest.approx(
        toxic_scores[2], abs=1e-5
    )


def test_drops_only_toxic_rows_and_preserves_columns(spark, toxicity_model):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (-4, make_toxic_text(901, 30, [3, 9]).upper()),
            (None, make_toxic_text(902, 30, [0, 29])),
        ],
    )
    filtered = drop_toxic(docs, toxicity_model)
    assert filtered.columns == docs.columns
    assert sort_null_safe(
        to_sorted_rows(filtered, "doc_id", "text", "score")
    ) == sort_null_safe((*row, "extra") for row in EDGE_CASE_ROWS)
    assert (
        to_sorted_rows(
            score_toxicity(documents(spark, EDGE_CASE_ROWS[:3]), toxicity_model),
            "score",
        )
        == [(0,)] * 3
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = Weights(
        *(
            rng.normal(0, 0.7, values.shape)
            for values in initialize_weights(3, 4, 0, rng)
        )
    )
    inputs = rng.normal(size=(6, 3, 2))
    logit_grads = np.array([1.0, -2.0])
    mask = np.arange(6)[:, None] < [6, 4]
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, for_training=True
    ).gradients(logit_grads)
    for values, gradient in zip([*weights, inputs], [*weight_grads, input_grads]):
        direction = rng.normal(size=values.shape)
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            values += step * direction
            losses.append(ForwardPass(weights, inputs, mask).logits @ logit_grads)
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
            (gradient * direction).sum(), rel=1e-5
        )
