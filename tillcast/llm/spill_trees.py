"""Random-projection trees with overlapping splits (Dasgupta and Sinha; Liu et al.), fitted on a sample.

Each level splits its nodes at the median of a random projection. Vectors in a band around the median go to both
children, so close pairs are rarely separated. Trees are added until the forest reaches the target recall on synthetic
pairs at the similarity threshold.
"""

from math import ceil, log

import numpy as np

from tillcast.llm.arrays import lengths_to_segment_ids, concat_ranges

# Nodes with fewer sample vectors than this compute their band from the nearest ancestor with enough vectors.
SAMPLE_PER_NODE = 128
MIN_SAMPLE_CLUSTER_SIZE = 4
MAX_TREES = 256
# A leaf id stores the leaf's index within its tree in this many low bits, and the tree id in the high bits.
NODE_BITS = 48
# Vectors and directions are quantized to multiples of this before multiplication. Projections are then exact in any
# summation order, so a vector is routed to the same leaves in every task and batch.
QUANTIZATION_STEP = 2.0**-20


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, avoiding overflow and underflow. Zero rows stay zero."""
    scaled = vectors.astype(float)
    for order in (np.inf, 2):
        norms = np.linalg.norm(scaled, order, axis=1, keepdims=True)
        scaled /= np.where(norms > 0, norms, 1)
    return scaled


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / QUANTIZATION_STEP) * QUANTIZATION_STEP


class SpillTree:
    """A spill tree with one projection direction per level and one overlap band per node."""

    def __init__(
        self, sample: np.ndarray, depth: int, spill: float, rng: np.random.Generator
    ):
        self.directions = _quantize(rng.normal(size=(depth, sample.shape[1])))
        self.bands = []
        nodes = [np.arange(len(sample))]
        for projected in self.directions @ sample.T:
            bands = [
                np.quantile(projected[node], [0.5 - spill / 2, 0.5 + spill / 2])
                for node in nodes
            ]
            self.bands.append(np.array(bands))
            if len(nodes[-1]) >= 2 * SAMPLE_PER_NODE:
                nodes = [
                    child
                    for node in nodes
                    for child in np.array_split(node[np.argsort(projected[node])], 2)
                ]

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Route vectors to their leaves and return parallel arrays of row and leaf indices, ordered by row."""
        rows = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), np.int64)
        for level, (projected, bands) in enumerate(
            zip(self.directions @ vectors.T, self.bands)
        ):
            low, high = bands[nodes * len(bands) >> level].T
            first_child = projected[rows] >= high
            last_child = projected[rows] >= low
            child_counts = 1 + (first_child != last_child)
            rows = rows[lengths_to_segment_ids(child_counts)]
            nodes = concat_ranges(2 * nodes + first_child, child_counts)
        return rows, nodes


def _deduplicate_sample(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Keep one vector per tight cluster. A large cluster would skew the medians and be split at every level."""
    keep_mask = [
        (sample[:row] @ vector < threshold).all() for row, vector in enumerate(sample)
    ]
    return sample[keep_mask]


def find_cluster_centres(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized centres of tight clusters with at least ``MIN_SAMPLE_CLUSTER_SIZE`` sample vectors."""
    sample = normalize_rows(sample)
    clusters = (
        sample[sample @ leader >= threshold]
        for leader in _deduplicate_sample(sample, threshold)
    )
    sums = [
        cluster.sum(axis=0)
        for cluster in clusters
        if len(cluster) >= MIN_SAMPLE_CLUSTER_SIZE
    ]
    return normalize_rows(np.reshape(sums, (-1, sample.shape[1])))


def assign_cliques(
    centres: np.ndarray, vectors: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the index of the first centre within half the threshold angle of each vector, or -1 if there is none.

    Any two vectors assigned to the same centre meet the similarity threshold.
    """
    if not len(centres) or centres.shape[1] != vectors.shape[1]:
        return np.full(len(vectors), -1)
    in_range = normalize_rows(vectors) @ centres.T > np.sqrt((1 + threshold) / 2) + 1e-9
    return np.where(in_range.any(axis=1), in_range.argmax(axis=1), -1)


def build_forest(
    sample: np.ndarray,
    reduction_factor: float,
    threshold: float,
    recall: float,
    spill: float,
    min_trees: int,
    seed: int,
) -> list[SpillTree]:
    """Build a forest that targets ``recall`` for pairs at the similarity threshold.

    The depth is chosen so that each leaf holds at most about ``1 / reduction_factor`` of the vectors.
    """
    rng = np.random.default_rng(seed)
    sample = normalize_rows(sample)
    queries = sample[rng.integers(len(sample), size=2048)]
    orthogonal = rng.normal(size=queries.shape)
    orthogonal = normalize_rows(
        orthogonal - np.sum(orthogonal * queries, axis=1, keepdims=True) * queries
    )
    neighbours = threshold * queries + np.sqrt(1 - threshold**2) * orthogonal
    sample = _deduplicate_sample(sample, threshold)

    depth = max(0, ceil(log(reduction_factor) / log(2 / (1 + spill))))
    trees = []
    shares_leaf = np.zeros(len(queries), bool)
    while (
        len(trees) < (min_trees if depth else 1)
        or shares_leaf.mean() < recall
        and len(trees) < MAX_TREES
    ):
        trees.append(SpillTree(sample, depth, spill, rng))
        row_leaf_keys = [
            rows << depth | nodes
            for rows, nodes in map(
                trees[-1].route, (queries, normalize_rows(neighbours))
            )
        ]
        shares_leaf[np.intersect1d(*row_leaf_keys) >> depth] = True
    return trees


def _prepare_for_routing(trees: list[SpillTree], vectors: np.ndarray) -> np.ndarray:
    """Normalize and quantize vectors, padding or truncating them to the trees' dimension."""
    dim = trees[0].directions.shape[1]
    return _quantize(
        np.pad(normalize_rows(vectors), [(0, 0), (0, max(0, dim - vectors.shape[1]))])[
            :, :dim
        ]
    )


def assign_leaves(
    trees: list[SpillTree], vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's leaf count across the forest and the flattened leaf ids, ordered by vector."""
    prepared = _prepare_for_routing(trees, vectors)
    routes = [tree.route(prepared) for tree in trees]
    rows = np.concatenate([rows for rows, _ in routes])
    leaf_ids = np.concatenate(
        [tree_id << NODE_BITS | nodes for tree_id, (_, nodes) in enumerate(routes)]
    )
    return (
        np.bincount(rows, minlength=len(vectors)),
        leaf_ids[np.argsort(rows, kind="stable")],
    )


def filter_pairs_by_first_leaf(
    leaf_id: int,
    trees: list[SpillTree],
    vectors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the row pairs that share no leaf with an id below ``leaf_id``.

    Rows are rerouted one tree at a time, and only while they belong to a remaining pair. This avoids storing a leaf
    list per vector, so memory use does not grow with the forest.
    """
    prepared = _prepare_for_routing(trees, vectors)
    for tree_id, tree in enumerate(trees[: (leaf_id >> NODE_BITS) + 1]):
        if not left.size:
            break
        is_paired = np.zeros(len(vectors), bool)
        is_paired[left] = is_paired[right] = True
        rows, nodes = tree.route(prepared[is_paired])
        leaf_ids, columns, leaf_sizes = np.unique(
            tree_id << NODE_BITS | nodes, return_inverse=True, return_counts=True
        )
        membership = np.zeros((is_paired.sum(), len(leaf_ids)), bool)
        membership[rows, columns] = True
        earlier_membership = membership[
            :, (leaf_ids < leaf_id) & (leaf_sizes > 1)
        ].astype(np.float32)
        row_index = np.cumsum(is_paired) - 1
        is_new_pair = (earlier_membership @ earlier_membership.T)[
            row_index[left], row_index[right]
        ] == 0
        left = left[is_new_pair]
        right = right[is_new_pair]
    return left, right
