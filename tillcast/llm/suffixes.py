"""Suffix array construction over the word ids of a text block."""

import numpy as np


def _sort_by(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Values must fit in ``value_bits`` bits, and keys in twice as many."""
    if 3 * value_bits < 64:
        packed = np.sort(keys << value_bits | values)
        return packed >> value_bits, packed & ((1 << value_bits) - 1)
    order = np.argsort(keys)
    return keys[order], values[order]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of each suffix in sorted order. Symbols are integers from 0 to the sequence length.

    Uses Larsson-Sadakane prefix doubling: each iteration sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bits = size.bit_length()
    order = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    positions = np.arange(size)
    suffixes = np.arange(size)
    keys = symbols.astype(np.int64)
    prefix_length = 1
    while positions.size:
        keys, suffixes = _sort_by(keys, suffixes, bits)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(positions * is_boundary[:-1]) + 1
        order[positions], rank[suffixes] = suffixes, group_ranks
        tied_idx = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        positions = positions[tied_idx]
        suffixes = suffixes[tied_idx]
        keys = (
            group_ranks[tied_idx] << bits
            | rank[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return order
