"""Tests for sequence packing: bounds checked against the exact optimum, and token round trips."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tillcast.llm.bins import best_fit_decreasing, bin_count_lower_bound
from tillcast.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    }
    return min(
        optimal_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8), st.sampled_from([20, 21]))
def test_best_fit_matches_reference_and_lower_bound_is_valid(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        loads = [*loads, 0]
        loads[loads.index(best_fit_load)] += length
        loads = [load for load in loads if load]
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(lengths), capacity), lengths)
    ) == sorted(loads)
    assert (
        sum(lengths) / capacity
        <= bin_count_lower_bound(np.array(lengths), capacity)
        <= optimal_bin_count(lengths, capacity)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.full(10, 51), 100) == 10
    assert bin_count_lower_bound(np.full(10, 34), 100) == 5


def test_documents_round_trip_through_packed_sequences(spark, tokenizer, library_ids):
    rng = random.Random(1)
    boundary_texts = [" a" * size for size in (62, 63, 64, 127, 128)]
    rows = with_edge_case_rows(
        [generate_text(rng, rng.randrange(40)) for _ in range(80)]
        + boundary_texts
        + [" a" * 50_000]
    )
    packed_df = pack_pieces(
        with_conflicting_columns(
            tokenize_and_split(create_documents_df(spark, rows), tokenizer, 2, 64)
        ),
        64,
        300,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    expected = []
    for doc_id, token_ids in (
        (doc_id, [*library_ids(text), 2]) for doc_id, text in rows
    ):
        starts = [0, *range(len(token_ids) % 64 or 64, len(token_ids) + 1, 64)]
        expected += [
            (doc_id, piece, start, token_ids[start:end])
            for piece, (start, end) in enumerate(zip(starts, starts[1:]))
        ]
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(len(piece[3]) for piece in expected)


def test_exchanges_reduce_sequence_count_and_report_correct_optimality_gap(spark):
    rng = random.Random(2)
    pieces_df = table(
        spark, [(rng.randrange(15, 70),) for _ in range(800)], "length bigint"
    )
    baseline, exchanged = (
        pack_pieces(pieces_df, 100, 50, n_exchanges).collect() for n_exchanges in (0, 3)
    )
    assert len({row.sequence_id for row in exchanged}) < len(
        {row.sequence_id for row in baseline}
    )
    partitions = defaultdict(list)
    loads = defaultdict(int)
    for row in sorted(exchanged, key=lambda row: row.offset):
        partitions[row.partition_id].append(row)
        assert row.offset == loads[row.sequence_id] <= 100 - row.length
        loads[row.sequence_id] += row.length
    assert len(exchanged) == 800
    for partition_rows in partitions.values():
        lower_bound = bin_count_lower_bound(
            np.array([row.length for row in partition_rows]), 100
        )
        assert {row.gap for row in partition_rows} == {
            len({row.sequence_id for row in partition_rows}) - lower_bound
        }


def test_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(PythonException, match="from 1 to 8 tokens"):
        pack_pieces(table(spark, [(9,)], "length bigint"), 8).collect()


def test_handles_empty_input(spark, tokenizer):
    assert (
        pack_pieces(
            tokenize_and_split(create_documents_df(spark, []), tokenizer, 2)
        ).collect()
        == []
    )
