"""Isolation forest (Liu, Ting and Zhou, 2008) for one training window.

All trees are built together, level by level, as flat arrays: node ``i`` of a level has children ``2i`` and ``2i + 1``.
If a node's randomly selected feature is constant, its points go to the left child without adding to their path length.
"""

import io
from typing import NamedTuple

import numpy as np

from tillcast.settings import CONTAMINATION

FEATURES = ("units_sold", "revenue", "avg_price", "day_of_week")
TREES = 100
SAMPLE_SIZE = 256
SEED = 42
# Floating-point sums vary slightly with row order. Round the features so that this does not change the trees.
FEATURE_DECIMALS = 6
_LARGEST_FEATURE = 1e37


class IsolationForest(NamedTuple):
    """A fitted forest: internal node splits in level order, normalised leaf path lengths, and the anomaly threshold."""

    features: np.ndarray
    splits: np.ndarray
    leaf_depths: np.ndarray
    threshold: float


def _to_feature_matrix(days: np.ndarray) -> np.ndarray:
    return (
        days.clip(-_LARGEST_FEATURE, _LARGEST_FEATURE)
        .round(FEATURE_DECIMALS)
        .astype(np.float32, order="C")
    )


def _average_path_length(sample_sizes: np.ndarray) -> np.ndarray:
    """Return the expected path length needed to isolate a point, for each sample size."""
    n = np.maximum(sample_sizes, 3)
    return np.where(
        sample_sizes > 2,
        2 * (np.log(n - 1) + np.euler_gamma - (n - 1) / n),
        sample_sizes == 2,
    )


def _compute_anomaly_scores(depths: np.ndarray) -> np.ndarray:
    """Convert depths to scores. The float32 depths sum exactly in any order, so identical days get identical scores."""
    return 2.0 ** -(depths.reshape(-1, TREES).sum(axis=1, dtype=np.float64) / TREES)


def _grow(
    points: np.ndarray, sampled: np.ndarray, levels: int, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build the trees and return split features, split values, leaf depths, and each point's leaf in each tree.

    ``sampled`` is a mask over (point, tree) pairs that marks the points used to choose each tree's splits.
    """
    pairs = np.concatenate([np.flatnonzero(sampled), np.flatnonzero(~sampled)])
    rows = pairs // TREES
    sample_slice = slice(np.count_nonzero(sampled))
    offsets = rows * len(FEATURES)
    nodes = pairs - rows * TREES
    # Reuse the buffers across levels. Reallocating them or checking bounds costs as much as the computation itself.
    indices, values, thresholds = np.empty_like(nodes), *np.empty(
        (2, len(nodes)), np.float32
    )
    depths, features, splits = np.zeros(TREES, np.uint8), [], []
    for _ in range(levels):
        feature = random.integers(len(FEATURES), size=len(depths), dtype=np.uint8)
        feature.astype(np.intp).take(nodes, out=indices, mode="wrap")
        indices += offsets
        points.take(indices, out=values, mode="wrap")
        low, high = (
            np.full(len(depths), sign * _LARGEST_FEATURE, np.float32)
            for sign in (1, -1)
        )
        np.minimum.at(low, nodes[sample_slice], values[sample_slice])
        np.maximum.at(high, nodes[sample_slice], values[sample_slice])
        can_split = high > low
        split = np.where(
            can_split,
            low + (high - low) * random.random(len(low), np.float32),
            np.float32("inf"),
        )
        split.take(nodes, out=thresholds, mode="wrap")
        nodes += nodes
        nodes += values > thresholds
        depths = np.repeat(depths + can_split, 2)
        features.append(feature)
        splits.append(split)
    indices[pairs] = nodes
    return np.concatenate(features), np.concatenate(splits), depths, indices


def fit(days: np.ndarray, fit_index: int) -> IsolationForest:
    """Fit a forest on a matrix of days by ``FEATURES``. Deterministic for a given window and ``fit_index``."""
    rng = np.random.default_rng([SEED, fit_index])
    points = _to_feature_matrix(days)
    sample_size = min(SAMPLE_SIZE, len(points))
    # The threshold needs every day's score. Deduplicate identical days (e.g. those without sales) to score them once.
    _, unique_idx, inverse_idx = np.unique(
        points.view(f"V{points[0].nbytes}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    candidates = np.tile(inverse_idx * TREES, (TREES, 1))
    sample_idx = (
        rng.permuted(candidates, axis=1, out=candidates)[:, :sample_size]
        + np.arange(TREES)[:, None]
    ).ravel()
    sampled = np.zeros(len(unique_idx) * TREES, bool)
    sampled[sample_idx] = True
    features, splits, depths, leaves = _grow(
        points[unique_idx], sampled, (sample_size - 1).bit_length(), rng
    )
    avg_path_lengths = _average_path_length(np.arange(sample_size + 1))
    leaf_depths = depths + avg_path_lengths.take(
        np.bincount(leaves.take(sample_idx), minlength=len(depths))
    )
    leaf_depths = (leaf_depths / avg_path_lengths[sample_size]).astype(np.float32)
    threshold = np.quantile(
        _compute_anomaly_scores(leaf_depths.take(leaves))[inverse_idx],
        1 - CONTAMINATION,
    )
    return IsolationForest(features, splits, leaf_depths, float(threshold))


def score(forest: IsolationForest, days: np.ndarray) -> np.ndarray:
    """Return anomaly scores between 0 and 1. Days isolated in fewer splits score higher."""
    points = _to_feature_matrix(days)
    rows, nodes = np.divmod(np.arange(len(points) * TREES), TREES)
    level_offset = 0
    while level_offset < len(forest.splits):
        values = points.take(
            rows * len(FEATURES) + forest.features[level_offset:].take(nodes)
        )
        nodes = 2 * nodes + (values > forest.splits[level_offset:].take(nodes))
        level_offset = 2 * level_offset + TREES
    return _compute_anomaly_scores(forest.leaf_depths.take(nodes))


def to_bytes(forest: IsolationForest) -> bytes:
    """Serialize a forest for storage in a binary column."""
    with io.BytesIO() as buffer:
        for value in forest:
            np.save(buffer, value)
        return buffer.getvalue()


def from_bytes(serialized: bytes) -> IsolationForest:
    """Deserialize a forest written by ``to_bytes``."""
    with io.BytesIO(serialized) as buffer:
        *arrays, threshold = [np.load(buffer) for _ in IsolationForest._fields]
    return IsolationForest(*arrays, float(threshold))
