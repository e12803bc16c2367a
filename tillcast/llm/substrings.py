"""Deduplicate long substrings across documents using relative Lempel-Ziv (RLZ) factorization.

Factorizing every document against every block of the corpus would be quadratic, so reference blocks are partitioned by
content. Each window of words has an anchor (a minimizer): the smallest hash among its n-grams. Identical windows have
identical anchors. A document is split into overlapping passages, each a run of windows with the same anchor, and a
block holds all passages for its anchors. A document therefore reaches every block that could contain a duplicate of
one of its windows, and is factorized there against passages from earlier documents. Hashes only select the block;
factorization compares the actual words.

Boilerplate would skew the blocks, so n-grams shared by many documents are used as anchors only as a fallback. A window
with such an anchor is entirely boilerplate, and is deduplicated within each task before the shuffle.
"""

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from tillcast.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
)
from tillcast.llm.frames import (
    checkpoint_and_clean_shuffles,
    left_join_columns,
    with_struct_fields,
)
from tillcast.llm.relative_lz import ReferenceBlock
from tillcast.llm.spans import remove_spans
from tillcast.llm.words import Words, iter_text_blocks
from tillcast.session import get_shuffle_partitions

# Common n-grams are tracked in a bitmap of 2^24 slots, with at most 2^18 set. They only affect where a window is
# compared, never whether it is. An n-gram is a candidate once its document count in one text block hits the threshold.
SLOT_BITS = 24
MAX_COMMON_NGRAMS = 1 << 18
COMMON_NGRAM_BLOCK_THRESHOLD = 3

ANCHORED_SCHEMA = "anchor bigint, doc_id bigint, variant int, start bigint, byte_start int, byte_length int"
# A row is either a passage that begins at word ``start``, or a span of repeated words from ``start`` to ``end``.
PARSED_SCHEMA = "anchor bigint, doc_id bigint, variant int, start bigint, end bigint, passage binary"


def _hash_ngrams(words: Words, gram: int) -> np.ndarray:
    """Hash the n-gram of ``gram`` words starting at each word, ignoring text boundaries."""
    word_hashes = np.pad(words.hashes(), (0, gram))
    ngram_hashes = np.zeros(len(words), np.uint64)
    for offset in range(gram):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += word_hashes[offset : offset + len(words)]
    return mix64(ngram_hashes)


def _find_window_starts(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of every window of ``width`` words within a text."""
    window_counts = np.maximum(words.counts - width + 1, 0)
    return lengths_to_segment_ids(window_counts), concat_ranges(
        words.bounds[:-1], window_counts
    )


def _find_shared_ngrams(
    batches: Iterator[pa.RecordBatch], gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in iter_text_blocks(batch["text"]):
            words = Words(batch["text"][block_slice])
            text_idx, word_idx = _find_window_starts(words, gram)
            text_bits = len(words.counts).bit_length()
            keys = np.sort(
                _hash_ngrams(words, gram)[word_idx] >> text_bits << text_bits
                | text_idx.view(np.uint64)
            )
            keys = keys[runs(keys)[0]]
            run_starts, doc_counts = runs(keys >> text_bits)
            common = doc_counts >= COMMON_NGRAM_BLOCK_THRESHOLD
            slots = (keys[run_starts[common]] >> (64 - SLOT_BITS)).view(np.int64)
            yield pa.record_batch({"slot": slots, "documents": doc_counts[common]})


def _build_common_ngram_bitmap(docs_df: DataFrame, gram: int) -> np.ndarray:
    """Build a packed bitmap of the n-grams with more than 1 / ``MAX_COMMON_NGRAMS`` of all shared occurrences."""
    shared_df = docs_df.select("text").mapInArrow(
        partial(_find_shared_ngrams, gram=gram), "slot bigint, documents bigint"
    )
    counts_df = checkpoint_and_clean_shuffles(
        shared_df.groupBy("slot").agg(F.sum("documents").alias("documents")), "grams"
    )
    total = counts_df.agg(F.sum("documents")).first()[0] or 0
    common = np.zeros(1 << SLOT_BITS, bool)
    common[
        counts_df.filter(col("documents") > total // MAX_COMMON_NGRAMS)
        .select("slot")
        .toArrow()["slot"]
        .to_numpy()
    ] = True
    return np.packbits(common, bitorder="little")


def _compute_anchors(
    words: Words, window: int, gram: int, common: np.ndarray
) -> np.ndarray:
    """Return the anchor of the window starting at each word. It is negative if all the window's n-grams are common."""
    hashes = _hash_ngrams(words, gram)
    slots = (hashes >> (64 - SLOT_BITS)).view(np.int64)
    min_hashes = hashes >> 1 | (common[slots >> 3] >> (slots & 7)).view(np.uint64) << 63
    n_covered = 1
    ngrams_per_window = window - gram + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return min_hashes.view(np.int64)


def _extract_anchored_passages(
    batches: Iterator[pa.RecordBatch], window: int, gram: int, common: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_slice in iter_text_blocks(batch["text"]):
            words = Words(batch["text"][block_slice])
            text_idx, word_idx = _find_window_starts(words, window)
            anchors = _compute_anchors(words, window, gram, common)[word_idx]
            # Cap the run length, because periodic text can keep the same anchor indefinitely.
            run_starts, run_lengths = runs(
                text_idx,
                anchors,
                concat_ranges(0, runs(text_idx, anchors)[1]) // window,
            )
            text_idx = text_idx[run_starts]
            word_idx = word_idx[run_starts]
            yield pa.record_batch(
                {
                    "anchor": anchors[run_starts],
                    "doc_id": batch["doc_id"][block_slice].take(text_idx),
                    "variant": batch["variant"][block_slice].take(text_idx),
                    "start": word_idx - words.bounds[text_idx],
                    "byte_start": (
                        words.starts[word_idx] - words.offsets[text_idx]
                    ).astype(np.int32),
                    "byte_length": (
                        words.ends[word_idx + run_lengths + window - 2]
                        - words.starts[word_idx]
                    ).astype(np.int32),
                }
            )


def _document_join_condition(docs_df: DataFrame, results_df: DataFrame) -> Column:
    """Match on id and text hash, to distinguish rows that share an id but have different text."""
    return docs_df["doc_id"].eqNullSafe(results_df["id"]) & (
        F.hash(docs_df["text"]) == results_df["variant"]
    )


def _collect_by_document(df: DataFrame, *fields: str) -> DataFrame:
    return df.groupBy(col("doc_id").alias("id"), "variant").agg(
        collect_list(struct(*fields)).alias("entries")
    )


def _find_candidate_passages(docs_df: DataFrame, window: int) -> DataFrame:
    """Return the passages whose anchor is, or may be, shared with another document."""
    gram = max(1, window // 3)
    keyed_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "hash(text) AS variant", "text"
    ).dropna(subset="doc_id")
    extract_fn = partial(
        _extract_anchored_passages,
        window=window,
        gram=gram,
        common=_build_common_ngram_bitmap(docs_df, gram),
    )
    is_common = col("anchor") < 0
    anchor_window = Window.partitionBy("anchor", when(is_common, col("doc_id")))
    is_shared = is_common | (
        F.min("doc_id").over(anchor_window) < F.max("doc_id").over(anchor_window)
    )
    positions_df = (
        keyed_df.mapInArrow(extract_fn, ANCHORED_SCHEMA)
        .withColumn("shared", is_shared)
        .filter("shared")
    )
    candidates_df = _collect_by_document(
        positions_df, "anchor", "start", "byte_start", "byte_length"
    )
    texts_df = docs_df.join(
        candidates_df.hint("shuffle_hash"),
        _document_join_condition(docs_df, candidates_df),
    ).select(
        candidates_df["id"].alias("doc_id"),
        candidates_df["variant"],
        candidates_df["entries"],
        docs_df["text"].cast("binary").alias("bytes"),
    )
    return texts_df.selectExpr(
        "doc_id", "variant", "bytes", "inline(entries)"
    ).selectExpr(
        "anchor",
        "doc_id",
        "variant",
        "start",
        "bigint(NULL) AS end",
        "substring(bytes, byte_start + 1, byte_length) AS passage",
    )


def _factorize_block(
    block: pa.RecordBatch, window: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return a block's repeated spans, and the passages with at least one window not found in an earlier document."""
    doc_ids = block["doc_id"].to_numpy()
    starts, sizes = runs(block["anchor"].to_numpy())
    shared_idx = np.flatnonzero(
        np.repeat(doc_ids[starts] < doc_ids[starts + sizes - 1], sizes)
    )
    if not shared_idx.size:
        return block[:0], block
    reference = ReferenceBlock(block["passage"].take(shared_idx), doc_ids[shared_idx])
    is_repeated = reference.repeated_windows(window)
    starts, window_counts = runs(is_repeated)
    starts, window_counts = (
        starts[is_repeated[starts]],
        window_counts[is_repeated[starts]],
    )
    passage_idx = np.searchsorted(reference.starts, starts, "right") - 1
    rows = shared_idx[passage_idx]
    span_lengths = window_counts + window - 1
    span_starts = (
        block["start"].to_numpy()[rows] + starts - reference.starts[passage_idx]
    )
    # Spans no longer need an anchor. Use the document id instead to distribute them evenly across partitions.
    columns = [
        doc_ids[rows],
        doc_ids[rows],
        block["variant"].take(rows),
        span_starts,
        span_starts + span_lengths,
        pa.nulls(len(rows), pa.binary()),
    ]
    is_novel = np.ones(len(block), bool)
    is_novel[rows[span_lengths == (reference.ends - reference.starts)[passage_idx]]] = (
        False
    )
    return pa.record_batch(columns, schema=block.schema), block.filter(is_novel)


def _factorize_partition(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans and the remaining candidate passages, from input sorted by anchor and document id.

    Passages of the last anchor carry over to the next block. Spans from an earlier stage pass through unchanged.
    """
    carryover = []
    for batch in batches:
        yield batch.filter(batch["passage"].is_null())
        passages = batch.filter(batch["passage"].is_valid())
        for block_slice in iter_text_blocks(passages["passage"]):
            spans, novel_passages = _factorize_block(
                pa.concat_batches([*carryover, passages[block_slice]]), window
            )
            last_anchor_start = runs(novel_passages["anchor"].to_numpy())[0][-1]
            carryover = [novel_passages[last_anchor_start:]]
            yield from (spans, novel_passages[:last_anchor_start])
    yield from carryover


def _find_repeated_spans(passages_df: DataFrame, window: int) -> DataFrame:
    """Factorize within each partition, then by anchor. Common anchors are salted to limit skew, then merged."""

    def factorize(df: DataFrame) -> DataFrame:
        sorted_df = df.sortWithinPartitions("anchor", "doc_id")
        return sorted_df.mapInArrow(
            partial(_factorize_partition, window=window), PARSED_SCHEMA
        )

    is_span = isnull("passage")
    is_common = isnotnull("passage") & (col("anchor") < 0)
    salt = when(
        is_common,
        pmod(
            F.hash("doc_id"),
            lit(isqrt(get_shuffle_partitions(passages_df.sparkSession)) + 1),
        ),
    )
    by_anchor_df = factorize(factorize(passages_df).repartition("anchor", salt))
    return factorize(
        by_anchor_df.filter(is_span | is_common).repartition("anchor")
    ).filter(is_span)


def remove_repeated_passages(docs_df: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original input, so the earliest
    document keeps its copy, and repeats within a document are preserved. Adds ``n_words`` (before removal),
    ``n_removed`` and the merged ``spans`` of removed words.

    All input rows are returned. A null text stays null and has no words. Rows with the same id are not deduplicated
    against each other, and rows with a null id are neither modified nor used as references.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    spans_df = _collect_by_document(
        _find_repeated_spans(_find_candidate_passages(docs_df, window), window),
        "start",
        "end",
    )
    spans_df = checkpoint_and_clean_shuffles(
        spans_df.withColumnRenamed("entries", "spans"), "spans"
    )
    joined_df = left_join_columns(
        docs_df, spans_df, _document_join_condition(docs_df, spans_df), "spans"
    )
    return with_struct_fields(
        joined_df,
        remove_spans("text", "spans"),
        "text",
        "n_words",
        "n_removed",
        "spans",
    )
