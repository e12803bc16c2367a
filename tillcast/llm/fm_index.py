"""An FM-index (Ferragina and Manzini) over one shard's word IDs, with vectorized phrase search."""

import numpy as np

from tillcast.llm.arrays import lengths_to_offsets
from tillcast.llm.suffixes import suffix_array

# Suffix array sampling interval. Locating an occurrence takes fewer steps than this.
SAMPLE_STEP = 16


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones = lengths_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.ones[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        lower_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self.ones[word_indices] + np.bitwise_count(
            self.words[word_indices] & lower_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (the matrix layout of Claude and Navarro), lowest bit first.

    Leaves are in symbol order, so descending from a position gives the number of smaller symbols in the sequence
    plus the symbol's rank at that position. This is the LF mapping, the only query the FM-index needs.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self.levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map ``positions`` to leaf positions for ``symbols``, which default to the symbols stored at ``positions``."""
        for level, bits in enumerate(self.levels):
            is_right = (
                bits.at(positions) if symbols is None else (symbols & (1 << level)) != 0
            )
            ranks = bits.rank(positions)
            positions = np.where(is_right, bits.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A phrase index over a sequence of positive symbols that stores neither the sequence nor its full suffix array."""

    def __init__(self, symbols: np.ndarray):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(terminated)
        self.transform = WaveletTree(terminated[suffixes - 1])
        is_sampled = suffixes % SAMPLE_STEP == 0
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffixes[is_sampled]
        self.size = len(terminated)

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and the match count for each phrase, using backward search.

        A phrase is ``symbols[end - length:end]``. Negative values represent out-of-vocabulary symbols.
        """
        rows = np.repeat([[0], [self.size]], len(ends), axis=1)
        oov_prefix_sums = lengths_to_offsets(symbols < 0)
        rows[1, oov_prefix_sums[ends] > oov_prefix_sums[ends - lengths]] = 0
        for n_matched in range(lengths.max(initial=0)):
            active = np.flatnonzero((rows[0] < rows[1]) & (lengths > n_matched))
            rows[:, active] = self.transform.descend(
                rows[:, active], symbols[ends[active] - n_matched - 1]
            )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by stepping backward to a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while pending.size:
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.descend(rows[~is_sampled])
            steps = steps + 1
        return positions
