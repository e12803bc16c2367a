"""Relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel) of passages against older passages in the same block."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillcast.llm.arrays import lengths_to_offsets, concat_ranges
from tillcast.llm.suffixes import suffix_array
from tillcast.llm.words import Words

# Number of words compared per iteration when matching two suffixes.
STRIDE = 32


class NextSmallerIndex:
    """A sparse table of range minima for next-smaller-value queries."""

    def __init__(self, values: np.ndarray):
        self.minima = [np.pad(values, (0, 1))]
        while (width := 1 << (len(self.minima) - 1)) < len(values):
            previous_level = self.minima[-1]
            self.minima.append(
                np.pad(
                    np.minimum(previous_level[:-width], previous_level[width:]),
                    (0, width),
                )
            )

    def find(self, positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the first index at or after each position with a value below its limit, or ``len(values)`` if none.

        Values and limits must be positive.
        """
        for level in reversed(range(len(self.minima))):
            positions = positions + (self.minima[level][positions] >= limits) * (
                1 << level
            )
        return positions


class ReferenceBlock:
    """A suffix array that matches each passage only against older ones, meaning those with a lower ``ages`` value.

    Passage ``p`` occupies the positions from ``starts[p]`` to ``ends[p]``. Words are compared exactly.
    """

    def __init__(self, passages: pa.Array, ages: np.ndarray):
        words = Words(passages)
        symbols, vocabulary = words.symbols()
        # Terminate each passage with a unique sentinel so that matches cannot cross passage boundaries.
        symbols = np.insert(
            symbols, words.bounds[1:], len(vocabulary) + np.arange(len(passages))
        )
        self.starts = lengths_to_offsets(words.counts + 1)[:-1]
        self.ends = self.starts + words.counts
        self.suffixes = suffix_array(symbols)
        self.rows = np.empty_like(self.suffixes)
        self.rows[self.suffixes] = np.arange(len(symbols))
        ranks = np.unique(ages, return_inverse=True)[1] + 1
        self.ages = np.repeat(
            ranks.astype(np.min_scalar_type(len(ages))), words.counts + 1
        )
        suffix_ages = self.ages[self.suffixes]
        self.older_below = NextSmallerIndex(suffix_ages)
        self.older_above = NextSmallerIndex(suffix_ages[::-1])
        self.strides = sliding_window_view(np.pad(symbols, (0, STRIDE)), STRIDE)

    def _shared_words(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        prefix_lengths = np.zeros_like(left)
        active = np.arange(len(left))
        while active.size:
            mismatches = (
                self.strides[left[active] + prefix_lengths[active]]
                != self.strides[right[active] + prefix_lengths[active]]
            )
            has_mismatch = mismatches.any(axis=1)
            prefix_lengths[active] += np.where(
                has_mismatch, mismatches.argmax(axis=1), STRIDE
            )
            active = active[~has_mismatch]
        return prefix_lengths

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return, for each start position, the length in words of the longest match in an older passage.

        The best match is the nearest older suffix on one side or the other in the suffix array.
        """
        size = len(self.rows)
        rows = self.rows[positions]
        ages = self.ages[positions]
        longest = np.zeros_like(positions)
        for older_rows in (
            self.older_below.find(rows + 1, ages),
            size - 1 - self.older_above.find(size - rows, ages),
        ):
            valid = np.flatnonzero((older_rows >= 0) & (older_rows < size))
            prefix_lengths = self._shared_words(
                positions[valid], self.suffixes[older_rows[valid]]
            )
            longest[valid] = np.maximum(longest[valid], prefix_lengths)
        return longest

    def repeated_windows(self, window: int) -> np.ndarray:
        """Return a mask of the positions that start a sequence of ``window`` words found in an older passage.

        All passages are parsed in lockstep into maximal factors. Windows inside a factor are repeated. A greedy
        parse may also split a repeated window, but the second factor then extends at least to that window's end.
        Only windows that cross a factor's start and end within that factor therefore need an extra lookup.
        """
        is_repeated = np.zeros(len(self.rows), bool)
        previous_starts = self.starts
        starts = self.starts
        ends = self.ends
        boundary_windows = []
        while starts.size:
            lengths = self.longest_match(starts)
            last = starts + lengths - window
            is_repeated[concat_ranges(starts, np.maximum(last - starts + 1, 0))] = True
            first = np.maximum(previous_starts, starts - window) + 1
            boundary_windows.append(
                concat_ranges(
                    first, np.maximum(np.minimum(last, starts - 1) - first + 1, 0)
                )
            )
            next_starts = starts + np.maximum(lengths, 1)
            active = (starts + window < ends) & (next_starts < ends)
            previous_starts = starts[active]
            starts = next_starts[active]
            ends = ends[active]
        candidates = np.concatenate(boundary_windows)
        is_repeated[candidates] = self.longest_match(candidates) >= window
        return is_repeated
