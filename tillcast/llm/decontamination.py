"""Detect benchmark contamination in training documents.

Each task splits its documents into shards, builds a word-level FM-index per shard, runs a backward search for every
benchmark n-gram, locates the matches and merges them into spans. Documents are never shuffled. Instead, the benchmark
is sent to the executors in size-bounded blocks, each of which requires one pass over the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, array_union, arrow_udf, expr, sort_array

from tillcast.llm.arrays import (
    lengths_to_offsets,
    coverage_mask,
    make_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    make_struct_array,
)
from tillcast.llm.fm_index import FMIndex
from tillcast.llm.frames import checkpoint_and_clean_shuffles, with_struct_fields
from tillcast.llm.spans import SPANS_TYPE, remove_spans, spans_to_mask, mask_to_spans
from tillcast.llm.words import NOT_ALPHANUMERIC, ROW_BYTES, Words, iter_text_blocks

# Separator appended to each document in a shard to prevent matches across documents. Word IDs start at the next symbol.
DOCUMENT_END = 1


class BenchmarkIndex:
    """The n-grams of a block of benchmark items, stored as ranges over a single sequence of word IDs."""

    def __init__(self, items: list[Row], window: int):
        words = Words(
            pa.array([item.text for item in items], pa.string()),
            NOT_ALPHANUMERIC,
            lower=True,
        )
        ngram_sizes = np.minimum(words.counts, window)
        ngram_counts = np.where(ngram_sizes > 0, words.counts - ngram_sizes + 1, 0)
        self.symbols, self.vocabulary = words.symbols()
        self.item_ids = pa.array([item.item_id for item in items], pa.string())
        self.items = lengths_to_segment_ids(ngram_counts)
        self.ends, self.lengths = (
            concat_ranges(words.bounds[:-1] + ngram_sizes, ngram_counts),
            ngram_sizes[self.items],
        )

    def spelled_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Re-encode the sequence with a shard's vocabulary, using -1 for out-of-vocabulary words."""
        symbols = pc.add(pc.index_in(self.vocabulary, vocabulary), DOCUMENT_END + 1)
        return symbols.fill_null(-1).to_numpy()[self.symbols]


def _build_benchmark_indexes(
    benchmark: DataFrame, window: int, max_block_bytes: int
) -> Iterator[BenchmarkIndex]:
    block, block_bytes = [], 0
    for item in benchmark.selectExpr(
        "string(item_id) AS item_id", "coalesce(text, '') AS text"
    ).toLocalIterator():
        if block_bytes >= max_block_bytes:
            yield BenchmarkIndex(block, window)
            block, block_bytes = [], 0
        block.append(item)
        block_bytes += len(item.text.encode()) + ROW_BYTES
    yield BenchmarkIndex(block, window)


def _search_shard(
    texts: pa.Array, existing_spans: pa.ListArray, ngrams: BenchmarkIndex
) -> pa.Array:
    words = Words(texts, NOT_ALPHANUMERIC, lower=True)
    symbols, vocabulary = words.symbols()
    index = FMIndex(
        np.insert(symbols + DOCUMENT_END + 1, words.bounds[1:], DOCUMENT_END)
    )
    first_rows, counts = index.search(
        ngrams.spelled_in(vocabulary), ngrams.ends, ngrams.lengths
    )

    # Deduplicate matches so that an n-gram shared by several items is located only once.
    matched_ngrams = np.flatnonzero(counts)
    matches = np.stack(
        [
            first_rows[matched_ngrams],
            counts[matched_ngrams],
            ngrams.lengths[matched_ngrams],
        ]
    )
    (first_rows, counts, lengths), ngram_to_match = np.unique(
        matches, axis=1, return_inverse=True
    )
    match_ids = lengths_to_segment_ids(counts)
    positions = index.locate(concat_ranges(first_rows, counts))
    doc_indices = (
        np.searchsorted(lengths_to_offsets(words.counts + 1), positions, "right") - 1
    )
    starts = positions - doc_indices
    hit_mask = coverage_mask(
        len(words), starts, starts + lengths[match_ids]
    ) | spans_to_mask(words, existing_spans)

    doc_matches = (
        pa.table({"match": match_ids, "document": doc_indices})
        .group_by(["match", "document"])
        .aggregate([])
    )
    items = pa.table(
        {
            "match": ngram_to_match,
            "item_id": ngrams.item_ids.take(ngrams.items[matched_ngrams]),
        }
    ).drop_null()
    doc_items = (
        doc_matches.join(items, "match", join_type="inner")
        .group_by(["document", "item_id"])
        .aggregate([])
    )
    doc_items = doc_items.sort_by("document")
    items_per_document = np.bincount(
        doc_items["document"].to_numpy(), minlength=len(texts)
    )
    return make_struct_array(
        n_words=words.counts,
        n_hit=np.diff(lengths_to_offsets(hit_mask)[words.bounds]),
        spans=mask_to_spans(words, hit_mask),
        item_ids=make_list_array(
            items_per_document, doc_items["item_id"].combine_chunks()
        ),
    )


def _build_search_column(ngrams: BenchmarkIndex, shard_bytes: int) -> Column:
    @arrow_udf(
        f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, item_ids array<string>"
    )
    def search(texts: pa.Array, spans: pa.Array) -> pa.Array:
        shards = iter_text_blocks(texts, shard_bytes)
        return pa.concat_arrays(
            [_search_shard(texts[shard], spans[shard], ngrams) for shard in shards]
        )

    return search("text", "spans")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 2 << 20,
    benchmark_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words in each document's ``text`` that are covered by a matching ``benchmark`` n-gram.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is ``window``
    consecutive words of an item (``item_id``, ``text``), or the entire item if it is shorter. Adds ``n_words``,
    ``n_hit``, the merged ``spans``, the matching ``item_ids`` as sorted strings, and ``contaminated``, which is true
    if there are matches and they cover at least ``min_percent`` of the document's words.

    Null and empty texts have no words in either input. Rows are evaluated independently, including duplicates. Items
    with a null ID still match but are not listed, and duplicate IDs are listed once. An empty benchmark matches nothing.
    """
    annotated_df = docs.withColumns(
        {"spans": array().cast(SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    for block_number, ngrams in enumerate(
        _build_benchmark_indexes(benchmark, window, benchmark_bytes)
    ):
        result = _build_search_column(ngrams, shard_bytes)
        result = result.withField(
            "item_ids", sort_array(array_union("item_ids", result["item_ids"]))
        )
        annotated_df = (
            checkpoint_and_clean_shuffles(annotated_df, "searched")
            if block_number
            else annotated_df
        )
        annotated_df = with_struct_fields(
            annotated_df, result, "n_words", "n_hit", "spans", "item_ids"
        )
    return annotated_df.withColumn(
        "contaminated", expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def remove_contamination(annotated_df: DataFrame) -> DataFrame:
    """Remove the words covered by ``spans`` from ``text`` in the output of ``find_contamination``."""
    return annotated_df.withColumn(
        "text", remove_spans("text", "spans", NOT_ALPHANUMERIC)["text"]
    )
