"""Vectorized word splitting on UTF-8 bytes, without creating a Python object per word."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    slice_by_size,
)

# Word separators: either ASCII whitespace or all non-alphanumeric ASCII bytes.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Texts are processed in blocks of this size, regardless of Spark's batch size. A longer text gets its own block.
BLOCK_BYTES = 2 << 20
ROW_BYTES = 64


def iter_text_blocks(
    texts: pa.Array, target_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each about ``target_bytes`` in size."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, target_bytes
    )


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their byte offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the given byte offsets into an Arrow binary array, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class Words:
    """The words of a text block, indexed consecutively. Null texts have no words; ``lower`` lowercases ASCII only.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` is ``data[offsets[t]:offsets[t + 1]]``, and contains
    ``counts[t]`` words starting at index ``bounds[t]``.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        data, self.offsets = to_bytes_and_offsets(texts)
        self.data = data.lower() if lower else data
        word_byte_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(
            b"\0" + data.translate(word_byte_table) + b"\0", bool
        )
        prev_is_word = is_word_byte[:-1]
        next_is_word = is_word_byte[1:]
        is_mid_word = prev_is_word & next_is_word
        is_mid_word[self.offsets] = False
        self.starts = np.flatnonzero(next_is_word ^ is_mid_word)
        self.ends = np.flatnonzero(prev_is_word ^ is_mid_word)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return lengths_to_segment_ids(self.counts)

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, 2 * len(self), 2)
        )

    def symbols(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their ids and the block's vocabulary."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, stable across blocks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_lane(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts]
                << (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
            )

        lengths = self.ends - self.starts
        hashes = (
            hash_lane(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_lanes = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_lanes)
        lane_offsets = 8 * concat_ranges(1, n_extra_lanes)
        lane_hashes = mix64(
            hash_lane(
                self.starts[word_idx] + lane_offsets, lengths[word_idx] - lane_offsets
            )
            + lane_offsets.view(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_word_idx] += np.add.reduceat(
            lane_hashes, lengths_to_offsets(n_extra_lanes)[:-1]
        )
        return hashes
