"""Tests for benchmark decontamination, using a brute-force search as the reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    lowercase_ascii,
    sort_rows,
    generate_text,
    table,
    with_edge_case_rows,
)
from tillcast.llm.decontamination import find_contamination, remove_contamination
from tillcast.llm.fm_index import FMIndex

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(rows, items, window_size):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    for doc_id, text in rows:
        words = tokenize(text)
        hits = set()
        item_ids = set()
        for item_id, item_words in (
            (item_id, tokenize(item_text)) for item_id, item_text in items
        ):
            size = min(window_size, len(item_words))
            ngrams = {
                tuple(item_words[start : start + size])
                for start in range(len(item_words) - size + 1)
            } - {()}
            for start in range(len(words)):
                if tuple(words[start : start + size]) in ngrams:
                    hits.update(range(start, start + size))
                    item_ids.add(item_id)
        yield doc_id, len(words), len(hits), sorted(map(str, item_ids - {None})), bool(
            hits
        ) and 20 * len(hits) >= len(words)


@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(suffix, pattern):
    symbols = [1, 2, 3, *suffix]
    index = FMIndex(np.array(symbols))
    length = np.array([len(pattern)])
    [first], [count] = index.search(np.array(pattern), length, length)
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 700, "benchmark_bytes": 700}])
def test_matches_are_independent_of_shard_and_benchmark_block_size(spark, sizes):
    rng = random.Random(1)
    rows = with_edge_case_rows(
        [generate_text(rng, rng.randrange(150), 4) for _ in range(40)]
    )
    items = [
        (item_id, generate_text(rng, rng.randrange(3, 9), 4).upper())
        for item_id in range(5, 17)
    ]
    items += [
        items[0],
        (30, items[1][1]),
        (31, None),
        (32, "?!"),
        (33, "É"),
        (None, "two, three"),
        (34, "la la " * 4),
    ]
    flagged_df = find_contamination(
        create_documents_df(spark, rows),
        table(spark, items, BENCHMARK_SCHEMA),
        window=5,
        **sizes,
    )
    actual = flagged_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_contamination(rows, items, 5))


def test_threshold_document_boundaries_and_span_removal(spark):
    rng = random.Random(2)
    item_words = [f"q{index}" for index in range(14)]
    excerpt = " ".join(item_words[:13])
    rows = [
        (1, f"{generate_text(rng, 247)} {excerpt}"),
        (2, f"{generate_text(rng, 248)} {excerpt}"),
        (3, " ".join(item_words[:7])),
        (4, " ".join(item_words[7:])),
        (5, f"Before: {', '.join(item_words)}. After!"),
        (6, f"{generate_text(rng, 400_000)} {excerpt}"),
    ]
    flagged_df = find_contamination(
        create_documents_df(spark, rows).coalesce(1),
        table(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA),
    )
    cleaned_rows = remove_contamination(flagged_df).orderBy("doc_id").collect()
    assert [(row.n_hit, row.contaminated) for row in cleaned_rows] == [
        (13, True),
        (13, False),
        (0, False),
        (0, False),
        (14, True),
        (13, False),
    ]
    assert (cleaned_rows[4].text, [tuple(span) for span in cleaned_rows[4].spans]) == (
        "Before: After!",
        [(1, 15)],
    )


def test_handles_empty_inputs(spark):
    empty_benchmark_df = table(spark, [], BENCHMARK_SCHEMA)
    assert (
        find_contamination(create_documents_df(spark, []), empty_benchmark_df).collect()
        == []
    )
    flagged_df = find_contamination(
        create_documents_df(spark, [(1, "a b"), (2, None)]), empty_benchmark_df
    )
    assert sort_rows(
        flagged_df.select("n_words", "n_hit", "contaminated").collect()
    ) == [(0, 0, False), (2, 0, False)]
