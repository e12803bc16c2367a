"""Test word splitting, hashing, suffix arrays and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import lowercase_ascii, table, split_words
from tillcast.llm.components import EDGE_SCHEMA, connected_components
from tillcast.llm.suffixes import suffix_array
from tillcast.llm.words import Words, iter_text_blocks

text_lists = st.lists(st.none() | st.text("aAb \n\x00é\u00a0", max_size=40), max_size=8)


@given(text_lists)
def test_words_match_regex_split_and_hash_without_collisions(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    expected = [split_words(lowercase_ascii(text)) for text in texts]
    flat_words = [word.encode() for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flat_words
    hashes = words.hashes().tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(Words(pa.array(variants)).hashes())) == 100


def test_oversized_text_gets_its_own_block():
    assert list(iter_text_blocks(pa.array(["a", None, "b" * 900, "c"]), 200)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


@given(st.lists(st.integers(0, 2), min_size=2, max_size=60))
def test_suffix_array_matches_naive_sort(symbols):
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def test_suffix_array_sorts_sequence_too_long_for_packed_keys():
    symbols = np.random.default_rng(0).integers(1 << 12, size=(1 << 21) + 5)
    order = suffix_array(symbols)
    padded = np.append(symbols + 1, [0, 0])
    assert (
        np.diff(padded[order] << 26 | padded[order + 1] << 13 | padded[order + 2]) >= 0
    ).all()


def test_connected_components_on_large_path_and_star_graphs(spark, tiny_batches):
    path = random.Random(1).sample(range(-150, 150), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, node) for node in range(1000, 1500)),
        (5000, 5000),
    ]
    roots = dict(connected_components(table(spark, edges, EDGE_SCHEMA)).collect())
    assert roots == dict.fromkeys(range(-149, 150), -150) | dict.fromkeys(
        [*range(1001, 1500), 2000], 1000
    )
