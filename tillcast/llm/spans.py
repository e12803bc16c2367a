"""Utilities for masking and removing word spans. Spans are half-open and zero-based within each text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillcast.llm.arrays import (
    lengths_to_offsets,
    coverage_mask,
    make_list_array,
    lengths_to_segment_ids,
    runs,
    make_struct_array,
)
from tillcast.llm.words import WHITESPACE, Words, to_binary_array, iter_text_blocks

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def spans_to_mask(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the words covered by their text's spans."""
    word_offsets = words.bounds[
        lengths_to_segment_ids(pc.list_value_length(spans).fill_null(0).to_numpy())
    ]
    starts, ends = (
        word_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    return coverage_mask(len(words), starts, ends)


def _find_masked_runs(
    words: Words, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text_ids = words.owners()
    starts, lengths = runs(mask, text_ids)
    is_masked = mask[starts]
    return text_ids[starts[is_masked]], starts[is_masked], (starts + lengths)[is_masked]


def mask_to_spans(words: Words, mask: np.ndarray) -> pa.ListArray:
    """Convert a word mask to a sorted list of merged spans for each text."""
    text_ids, starts, ends = _find_masked_runs(words, mask)
    spans = make_struct_array(
        start=starts - words.bounds[text_ids], end=ends - words.bounds[text_ids]
    )
    return make_list_array(np.bincount(text_ids, minlength=len(words.counts)), spans)


def _remove_masked_words(words: Words, mask: np.ndarray) -> pa.Array:
    text_ids, starts, ends = _find_masked_runs(words, mask)
    at_end = ends == words.bounds[text_ids + 1]
    at_start = starts == words.bounds[text_ids]
    # Remove each span's trailing separators. If the span ends the text, remove its leading separators too.
    previous_end = np.where(at_start, words.offsets[text_ids], words.ends[starts - 1])
    byte_starts = np.where(at_end, previous_end, words.starts[starts])
    byte_ends = np.where(
        at_end,
        words.offsets[text_ids + 1],
        words.starts[np.minimum(ends, len(words) - 1)],
    )
    retained_slices = map(
        slice, [0, *byte_ends.tolist()], [*byte_starts.tolist(), None]
    )
    n_removed_bytes = np.bincount(
        text_ids, byte_ends - byte_starts, len(words.counts)
    ).astype(np.int64)
    retained_data = b"".join(words.data[byte_slice] for byte_slice in retained_slices)
    return to_binary_array(
        retained_data, words.offsets - lengths_to_offsets(n_removed_bytes)
    ).cast(pa.string())


def remove_spans(
    text: Column | str, spans: Column | str, separators: bytes = WHITESPACE
) -> Column:
    """Return a struct of ``text`` with the spans removed, the original ``n_words``, ``n_removed`` and merged ``spans``.

    Spans may overlap and be in any order; a null list is treated as empty. The remaining text keeps its spacing, and
    null text stays null.
    """

    def remove_from_block(texts: pa.Array, span_lists: pa.ListArray) -> pa.Array:
        words = Words(texts, separators)
        mask = spans_to_mask(words, span_lists)
        return make_struct_array(
            text=pc.if_else(texts.is_valid(), _remove_masked_words(words, mask), None),
            n_words=words.counts,
            n_removed=np.diff(lengths_to_offsets(mask)[words.bounds]),
            spans=mask_to_spans(words, mask),
        )

    @arrow_udf(f"text string, n_words bigint, n_removed bigint, spans {SPANS_TYPE}")
    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                remove_from_block(texts[block], span_lists[block])
                for block in iter_text_blocks(texts)
            ]
        )

    return remove_from_batch(text, spans)
