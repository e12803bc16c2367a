"""Test encoding and cached token counts against the reference tokenizer libraries."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)
from tillcast.errors import InputError
from tillcast.llm import tokens
from tillcast.llm.token_counts import count_tokens
from tillcast.llm.tokens import ChunkEncoder, TokenizerFile

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000aZé1.|'😀à…",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizer.open()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert isinstance(encoder, ChunkEncoder)
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert ids.tolist() == [token for text in texts for token in library_ids(text)]
    assert counts.tolist() == [len(library_ids(text)) for text in texts]


def test_encoding_is_exact_when_cache_is_full(tokenizer, library_ids, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 9000)
    encoder, rng = tokenizer.open(), random.Random(1)
    for text in (generate_text(rng, 700) for _ in range(4)):
        assert encoder.encode(pa.array([text]))[0].tolist() == library_ids(text)


def test_other_tokenizer_formats():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    hf_encodings = Tokenizer.from_file(
        f"{tokenizer_dir}/word_bpe_49k.json"
    ).encode_batch(texts, add_special_tokens=False)
    sp_encodings = SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    ).encode(texts)
    for name, expected in (
        ("word_bpe_49k.json", hf_encodings),
        ("piece_bpe_32k.model", sp_encodings),
    ):
        assert TokenizerFile.load(name).open().encode(pa.array(EDGE_CASE_TEXTS))[
            1
        ].tolist() == list(map(len, expected))
    with pytest.raises(InputError):
        TokenizerFile.load("byte_bpe_50k.tiktoken")


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, configure, tokenizer, library_ids, tmp_path
):
    configure("spark.tillcast.rowsPerTask", 10)
    rng = random.Random(2)
    cache_path = str(tmp_path / "cache")
    initial_rows = with_edge_case_rows(
        [generate_text(rng, 400_000), "a <|endoftext|> b", *["copy"] * 40]
    )
    extended_rows = [*initial_rows, (100, "new"), (101, "new"), (102, "New")]
    sizes = {
        text: (len((text or "").encode()), len(library_ids(text)))
        for text in {text for _, text in extended_rows}
    }
    cached_texts = set()
    for rows in (initial_rows, extended_rows, extended_rows):
        expected = [
            (doc_id, *sizes[text], (text or "") in cached_texts)
            for doc_id, text in rows
        ]
        assert sort_rows(
            count_tokens(
                create_documents_df(spark, rows), tokenizer, cache_path
            ).collect()
        ) == sort_rows(expected)
        cached_texts = {text or "" for _, text in rows}
        assert spark.read.parquet(cache_path).count() == len(cached_texts)
    other_tokenizer_df = count_tokens(
        create_documents_df(spark, [(1, "copy")]),
        TokenizerFile.load("piece_bpe_32k.model"),
        cache_path,
    )
    assert not other_tokenizer_df.first().cached


def test_empty_input_does_not_write_cache(spark, tokenizer, tmp_path):
    assert (
        count_tokens(create_documents_df(spark, []), tokenizer, str(tmp_path)).collect()
        == []
    )
    assert not list(tmp_path.iterdir())
