"""Tests for the quality classifier: gradients, attention weights and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    table,
    with_edge_case_rows,
)
from tillcast.llm import quality
from tillcast.llm.attention import ForwardPass, init_weights
from tillcast.llm.quality import (
    fit_quality_model,
    extract_passage_features,
    score_quality,
)
from tillcast.llm.queries import quality_scores
from tillcast.sources.tables import read_table

LABELS_SCHEMA = "doc_id bigint, label int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.3, layer.shape)
        for name, layer in init_weights(5, rng).items()
    }
    features = rng.normal(size=(8, 5))
    bag_sizes = np.array([1, 4, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(weight_overrides):
        scores = ForwardPass(weights | weight_overrides, features, bag_sizes).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        ForwardPass(weights, features, bag_sizes).gradients(labels).items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        central_diff = (
            compute_loss({name: weights[name] + delta})
            - compute_loss({name: weights[name] - delta})
        ) / 2
        assert central_diff == pytest.approx(np.sum(gradient * delta), rel=1e-4)


def test_features_are_independent_of_batching():
    batch_features = extract_passage_features(pa.array(EDGE_CASE_TEXTS))[0]
    assert np.array_equal(
        batch_features,
        np.vstack(
            [
                extract_passage_features(pa.array([text], pa.string()))[0]
                for text in EDGE_CASE_TEXTS
            ]
        ),
    )


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    rng = random.Random(2)

    def make_document(doc_id):
        noisy_passage = " ".join(
            f"{word}$$$" for word in generate_text(rng, 64).split()
        )
        return " ".join(
            noisy_passage if doc_id % 2 and i == doc_id % 7 else generate_text(rng, 64)
            for i in range(7)
        )

    docs = create_documents_df(
        spark, [(doc_id, make_document(doc_id)) for doc_id in range(200)]
    )
    model = fit_quality_model(
        docs,
        table(
            spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(140)], LABELS_SCHEMA
        ),
        steps=200,
    )
    for row in score_quality(docs.filter("doc_id >= 140"), model).collect():
        assert (row.score < 0.5) == row.doc_id % 2
        assert sum(row.attention) == pytest.approx(1)
        assert row.score > 0.5 or np.argmax(row.attention) == row.doc_id % 7


def test_accuracy_on_held_out_documents(spark, sample_dir):
    held_out_df = (
        quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    keep_rate_by_label = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert keep_rate_by_label[0] < 0.1 and keep_rate_by_label[1] > 0.97


@pytest.mark.parametrize(
    ("bound", "bags"), [({"max_documents": 4}, 4), ({"max_passages": 7}, 3)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, bags):
    monkeypatch.setattr(
        quality, "train", lambda features, bag_sizes, *_: bag_sizes.tolist()
    )
    docs = create_documents_df(spark, [(doc_id, "a " * 100) for doc_id in range(20)])
    assert (
        fit_quality_model(
            docs,
            table(spark, [(doc_id, 1) for doc_id in range(90)], LABELS_SCHEMA),
            **bound,
        )
        == [2] * bags
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = with_edge_case_rows(["good words", "$$$ $$$", "long " * 500_000])
    labels_df = table(
        spark,
        [(0, 1), (0, 1), (1, 0), (3, 0), (3, 1), (4, None), (None, 1), (999, 0)],
        LABELS_SCHEMA,
    )
    docs = create_documents_df(spark, rows)
    scored_rows = score_quality(
        docs, fit_quality_model(docs, labels_df, steps=20)
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({(row.text or "", round(row.score, 9)) for row in scored_rows}) == len(
        {text or "" for _, text in rows}
    )


def test_handles_empty_inputs(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(create_documents_df(spark, []), model).collect() == []
    assert (
        score_quality(create_documents_df(spark, [(1, "a")]), model).first().score
        == 0.5
    )
