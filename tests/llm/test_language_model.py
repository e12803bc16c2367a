"""Tests for the Pitman-Yor model: Gibbs sampling against exact enumeration, probabilities and the unigram baseline."""

import random
from collections import Counter
from dataclasses import replace
from itertools import product
from math import log10, prod

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    lowercase_ascii,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tillcast.llm.language_model import PitmanYorSettings, fit_language_model
from tillcast.llm.parcels import compress_array, decompress_array
from tillcast.llm.perplexity import score_texts
from tillcast.llm.queries import language_model_scores
from tillcast.llm.seating import sample_table_counts, log_stirling_numbers

FAST_SETTINGS = PitmanYorSettings(burn_in=0, samples=2)


def draw_table_samples(n_customers, table_weight, n_draws):
    return sample_table_counts(
        np.full(n_draws, n_customers),
        np.full(n_draws, table_weight),
        0.75,
        np.arange(n_draws, dtype=np.uint64),
    )


def test_sampled_table_counts_match_enumerated_distribution():
    seatings = [()]
    for _ in range(6):
        seatings = [
            (*prev[:i], size + 1, *prev[i + 1 :])
            for prev in seatings
            for i, size in enumerate((*prev, 0))
        ]
    weights = [
        prod(1.3 * prod(seated - 0.75 for seated in range(1, size)) for size in sizes)
        for sizes in seatings
    ]
    expected = np.bincount(list(map(len, seatings)), weights) / sum(weights)
    assert np.bincount(draw_table_samples(6, 1.3, 100_000)) / 100_000 == pytest.approx(
        expected, abs=0.005
    )


@pytest.mark.parametrize("pull", [0.01, 2.0, 40.0, 300.0, 50_000.0])
def test_sampler_matches_exact_moments_for_large_customer_counts(pull):
    table_counts = np.arange(301)
    log_weights = log_stirling_numbers(0.75, 300)[300] + table_counts * np.log(pull)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    sample = draw_table_samples(300, pull, 4000)
    assert sample.mean() == pytest.approx(mean, rel=0.03)
    assert sample.std() == pytest.approx(
        np.sqrt(probs @ (table_counts - mean) ** 2), rel=0.1, abs=0.15
    )


@given(
    st.lists(st.integers(0, 2**63 - 1)),
    st.sampled_from([np.int64, np.uint64, np.float32]),
    st.booleans(),
)
def test_array_compression_round_trip(values, dtype, sort_values):
    column = np.array(sorted(values) if sort_values else values, dtype)
    assert (
        np.array_equal(decompress_array(compress_array(column)), column)
        and decompress_array(compress_array(column)).dtype == dtype
    )


def test_scores_match_closed_form_when_training_tokens_are_unique(spark):
    settings = replace(
        FAST_SETTINGS, discount=0.5, strength=1, parent_discount=0.5, parent_strength=1
    )
    model = fit_language_model(create_documents_df(spark, [(1, "a b")]), settings)
    p_unknown = (1 + 0.5 * 3) / 4 / 4
    p_unigram = 0.5 / 4 + p_unknown
    p_bigram = (0.5 + 1.5 * p_unigram) / 2
    scores = dict(
        score_texts(create_documents_df(spark, [(1, "A b"), (2, "b z")]), model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        {
            1: 3 * log10(p_bigram),
            2: log10(0.75 * p_unigram * 0.75 * p_unknown * p_unigram),
        }
    )


def test_text_probabilities_sum_to_one(spark):
    train_df = create_documents_df(
        spark, list(enumerate(["", "a", "a", "b", "a b", "b a"] * 40))
    )
    model = fit_language_model(train_df, FAST_SETTINGS)
    texts = [
        " ".join(words)
        for length in range(9)
        for words in product("ab?", repeat=length)
    ]
    total = (
        score_texts(create_documents_df(spark, list(enumerate(texts))), model)
        .selectExpr("sum(pow(10, score))")
        .first()[0]
    )
    assert total == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("fan_out", [512, 2], ids=["direct", "relayed"])
def test_edge_case_scores_are_independent_of_partitioning(spark, fan_out):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [generate_text(rng, rng.randrange(60), 30) for _ in range(60)]
    )
    train_df = create_documents_df(spark, rows)
    unsharded_model = fit_language_model(train_df, FAST_SETTINGS)
    sharded_model = fit_language_model(
        train_df.repartition(3),
        replace(FAST_SETTINGS, bytes_per_cell=3000, fan_out=fan_out),
    )
    assert unsharded_model.cells.count == 1 < sharded_model.cells.count

    counts = Counter(
        token
        for _, text in rows
        for token in [*split_words(lowercase_ascii(text)), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    docs = create_documents_df(spark, [*rows, (-1, "la w1 new " * 2000)]).repartition(3)
    scored_rows = score_texts(docs, unsharded_model).orderBy("doc_id", "text").collect()
    assert len(scored_rows) == docs.count()
    for row, sharded_row in zip(
        scored_rows,
        score_texts(docs, sharded_model, passes=3).orderBy("doc_id", "text").collect(),
    ):
        tokens = [*split_words(lowercase_ascii(row.text)), None]
        assert (row.n_tokens, row.n_known) == (
            sharded_row.n_tokens,
            sharded_row.n_known,
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert sharded_row.base_score == pytest.approx(
            sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
            rel=1e-9,
        )
        assert row.score == pytest.approx(sharded_row.score) and row.score < 0


def test_fits_and_scores_long_text_without_truncation(spark):
    docs = create_documents_df(spark, [(1, "la la ti " * 600_000 + "do")])
    model = fit_language_model(docs, FAST_SETTINGS)
    row = score_texts(docs, model).first()
    assert row.n_tokens == row.n_known == model.n_tokens == 1_800_002
    assert row.perplexity == pytest.approx(2 ** (2 / 3), rel=1e-3)


def test_model_outperforms_baseline_on_held_out_documents(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).filter("held_out").collect()
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in held_out
    )


def test_handles_empty_inputs(spark):
    model = fit_language_model(
        create_documents_df(spark, []), replace(FAST_SETTINGS, samples=1)
    )
    assert score_texts(create_documents_df(spark, []), model).collect() == []
    row = score_texts(create_documents_df(spark, [(1, "a b")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
