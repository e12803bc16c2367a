"""Per-partition bin packing using best-fit decreasing, with lower bounds for checking optimality."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

# Maximum number of parameter values to try per family of dual feasible functions. Any subset gives a valid bound.
MAX_DUAL_PARAMETERS = 512


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin ID, placing items longest first into the fullest bin that fits them."""
    order = np.argsort(-lengths, kind="stable")
    # Bit r of ``free_space_mask`` is set if some bin has exactly r units of free space.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    num_bins = 0
    assignments = []
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
        assignments.append(bin_id)
    bin_ids = np.empty(len(lengths), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def dual_feasible_values(
    sizes: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the sizes and capacity transformed by dual feasible functions, which preserve bin feasibility."""
    for k in np.unique(
        np.linspace(1, max(capacity // 2, 1), MAX_DUAL_PARAMETERS).astype(np.int64)
    ).tolist():
        # Martello and Toth: map sizes below k to zero and sizes above capacity - k to a full bin.
        yield np.where(
            sizes > capacity - k, capacity, np.where(sizes < k, 0, sizes)
        ), capacity
        # Carlier, Clautiaux and Moukrim: count whole units of k, valuing large items by their residual capacity.
        units = capacity // k
        large_values = 2 * (units - (capacity - sizes) // k)
        small_values = 2 * (sizes // k)
        yield np.where(
            2 * sizes > capacity,
            large_values,
            np.where(2 * sizes < capacity, small_values, units),
        ), 2 * units
        # Fekete and Schepers: round down to multiples of 1/(k + 1) of a bin and count each as 1/k.
        # Exact multiples keep their relative size.
        quotient, remainder = np.divmod((k + 1) * sizes, capacity)
        yield np.where(remainder == 0, k * sizes, quotient * capacity), k * capacity


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items."""
    sizes, counts = np.unique(lengths, return_counts=True)
    return max(
        -(-int(dual_sizes @ counts) // dual_capacity)
        for dual_sizes, dual_capacity in dual_feasible_values(sizes, capacity)
    )


def repack(lengths: np.ndarray, bin_ids: np.ndarray, capacity: int) -> np.ndarray:
    """Return the packing with the fewest bins: the original, a repack of its underfilled bins, or a full repack."""
    in_underfilled_bin = (np.bincount(bin_ids, lengths) < capacity)[bin_ids]
    partial_repack = bin_ids.copy()
    partial_repack[in_underfilled_bin] = len(bin_ids) + best_fit_decreasing(
        lengths[in_underfilled_bin], capacity
    )
    packings = (bin_ids, partial_repack, best_fit_decreasing(lengths, capacity))
    return min(
        (np.unique(packing, return_inverse=True)[1] for packing in packings), key=np.max
    )
