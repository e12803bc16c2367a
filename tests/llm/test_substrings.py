"""Test repeated-passage removal against a brute-force sliding-window search."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tillcast.llm import substrings
from tillcast.llm.relative_lz import ReferenceBlock
from tillcast.llm.substrings import remove_repeated_passages


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def brute_force_substring_dedup(rows, width):
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(sliding_windows(split_words(text), width), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, window in enumerate(sliding_windows(words, width))
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(width)
        }
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def assert_matches_brute_force(spark, rows, width):
    result = remove_repeated_passages(create_documents_df(spark, rows), width).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_substring_dedup(rows, width))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("ab", min_size=4, max_size=70)),
        min_size=1,
        max_size=5,
    )
)
def test_lz_parse_flags_exactly_the_windows_seen_in_earlier_passages(passages):
    block = ReferenceBlock(
        pa.array([" ".join(text) for _, text in passages]),
        np.array([doc_id for doc_id, _ in passages]),
    )
    repeated = block.repeated_windows(4)
    for (doc_id, text), start in zip(passages, block.starts):
        seen = {
            window
            for other_id, other_text in passages
            if other_id < doc_id
            for window in sliding_windows(other_text, 4)
        }
        assert (
            repeated[start : start + len(text)].tolist()
            == [window in seen for window in sliding_windows(text, 4)] + [False] * 3
        )


def test_finds_window_spanning_two_short_factors():
    block = ReferenceBlock(
        pa.array(["a b c x", "b c d e", "a b c d e"]), np.array([1, 2, 3])
    )
    assert np.flatnonzero(block.repeated_windows(4)).tolist() == [block.starts[2] + 1]


def test_matches_brute_force_on_duplicates_edits_boilerplate_and_edge_cases(
    spark, tiny_batches
):
    rng = random.Random(2)
    source = generate_text(rng, 400).split()
    boilerplate = generate_text(rng, 70)
    texts = [" ".join(source)] * 3 + [
        f"{generate_text(rng, 30)} {boilerplate} {generate_text(rng, 5)}"
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(rng, 9)} {' '.join(source[40:40 + size])} end"
        for size in (49, 50, 51)
    ]
    texts += [
        " ".join(word if rng.random() > 0.015 else "edit" for word in source)
        for _ in range(20)
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, with_edge_case_rows(texts), 50)


@pytest.mark.parametrize("width", [1, 9])
def test_matches_brute_force_when_all_ngrams_are_frequent(spark, tiny_batches, width):
    rng = random.Random(3)
    assert_matches_brute_force(
        spark, [(-i, generate_text(rng, 40, 2)) for i in range(30)], width
    )


def test_removes_suffix_of_long_text_and_preserves_remaining_whitespace(spark):
    rng = random.Random(4)
    shared = generate_text(rng, 50)
    long_text = generate_text(rng, 400_000)
    rows = [
        (1, shared),
        (2, f"{long_text}\n{shared} "),
        (3, f" a\tb {shared}\n\nc  d"),
        (4, None),
        (5, f" {shared} "),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(create_documents_df(spark, rows)).collect()
    }
    assert [result[doc_id].text for doc_id in range(1, 6)] == [
        shared,
        long_text,
        " a\tb c  d",
        None,
        "",
    ]
    assert [tuple(span) for span in result[3].spans] == [(2, 52)]
    assert result[3]["a.b"] == result[3].variant == "extra"


def test_shared_line_shorter_than_window_yields_no_candidates(spark):
    rng = random.Random(5)
    line = generate_text(rng, 45)
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 60)} u{doc_id} {line} v{doc_id} {generate_text(rng, 60)}",
        )
        for doc_id in range(80)
    ]
    assert (
        substrings._find_candidate_passages(
            create_documents_df(spark, rows), 50
        ).count()
        == 0
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
