"""Tests for near-duplicate vector detection, using all-pairs cosine similarity as the reference."""

import numpy as np
import pytest

from tests.llm.corpora import sort_rows, table, with_conflicting_columns
from tillcast.llm.components import find_component_roots
from tillcast.llm.embeddings import ForestSettings, find_near_duplicate_vectors
from tillcast.llm.frames import assign_tiles
from tillcast.llm.spill_trees import (
    filter_pairs_by_first_leaf,
    build_forest,
    assign_leaves,
    normalize_rows,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - np.sum(orthogonal * vectors, axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def get_actual_and_expected_links(spark, vectors, settings):
    vectors = vectors.astype(np.float32)
    result_df = find_near_duplicate_vectors(
        table(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA),
        settings=settings,
    )
    expected_links = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    np.fill_diagonal(expected_links, False)
    return result_df.toArrow().sort_by("vec_id"), expected_links


def test_finds_pairs_just_above_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.normal(size=(1500, 48)) + 0.4)
    perturbed = [
        make_vectors_at_cosine(originals[:1000], 0.951, rng),
        make_vectors_at_cosine(originals[1000:], 0.949, rng),
    ]
    actual, expected_links = get_actual_and_expected_links(
        spark, np.vstack([originals, *perturbed]), ForestSettings(leaf_size=64)
    )
    link_counts = actual["n_links"].to_numpy()
    assert (link_counts <= expected_links.sum(axis=1)).all()
    assert link_counts.sum() >= 0.98 * expected_links.sum() > 0


@pytest.mark.parametrize(
    "tightness", [0.997, 0.9875], ids=["all in the core", "half on the rim"]
)
def test_links_in_skewed_cluster_are_counted_exactly_once(spark, configure, tightness):
    configure("spark.tillcast.rowsPerTask", 20)
    rng = np.random.default_rng(2)
    background = normalize_rows(rng.normal(size=(500, 32)))
    cluster = make_vectors_at_cosine(
        np.repeat(background[:1], 200, axis=0), tightness, rng
    )
    vectors = rng.permutation(
        np.vstack([background, cluster, np.repeat(cluster[:2], 40, axis=0)])
    )
    actual, expected_links = get_actual_and_expected_links(
        spark, vectors, ForestSettings(leaf_size=64, tile_size=70)
    )
    assert actual["n_links"].to_pylist() == expected_links.sum(axis=1).tolist()
    assert (
        actual["component_id"].to_pylist()
        == find_component_roots(len(vectors), *np.nonzero(expected_links)).tolist()
    )


def test_tiles_cover_each_pair_once_and_skip_intra_clique_pairs(spark):
    members_df = spark.range(300).selectExpr(
        "id", "0 AS leaf", "if(id >= 25, 7, NULL) AS clique"
    )
    tiles_df = assign_tiles(members_df, ["leaf"], "id", 20, "clique")
    assert tiles_df.filter("clique = 7").count() == 2 * 275
    pairs_df = (
        tiles_df.alias("a")
        .join(tiles_df.alias("b"), ["low", "high"])
        .filter("a.id < b.id AND (low = high OR a.part != b.part)")
    )
    assert sorted(pairs_df.select("a.id", "b.id").collect()) == [
        (a, b) for a in range(25) for b in range(a + 1, 300)
    ]


def test_leaves_are_balanced_and_overlap():
    vectors = np.random.default_rng(3).normal(size=(8000, 32)) + 1
    trees = build_forest(vectors[:2000], 16, 0.95, 0.99, 0.1, 4, seed=0)
    counts, leaves = assign_leaves(trees, vectors)
    assert counts.min() >= len(trees) and counts.mean() > 1.2 * len(trees)
    assert np.unique_counts(leaves).counts.max() < 2 * len(vectors) / 16


def test_pair_is_assigned_to_first_shared_leaf_regardless_of_batch():
    vectors = np.random.default_rng(4).normal(size=(101, 5))
    trees = build_forest(vectors, 6, 0.95, 0.9, 0.2, 3, seed=0)
    leaf_sets = [
        set(assign_leaves(trees, vector[None])[1].tolist()) for vector in vectors
    ]
    actual = []
    for leaf in set.union(*leaf_sets):
        members = np.flatnonzero([leaf in leaves for leaves in leaf_sets])
        left, right = filter_pairs_by_first_leaf(
            leaf, trees, vectors[members], *np.triu_indices(len(members), 1)
        )
        actual += [(a, b, leaf) for a, b in zip(members[left], members[right])]
    pairs = zip(*np.triu_indices(len(vectors), 1))
    assert sorted(actual) == [
        (a, b, min(leaf_sets[a] & leaf_sets[b]))
        for a, b in pairs
        if leaf_sets[a] & leaf_sets[b]
    ]


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    unmatched = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [nan, 1.0],
        [inf, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3e38, 9e37]),
        (3, [1e-40, 6e-41]),
        (None, [1.0, 0.0]),
    ]
    rows += [(4, [1.0] * 5000), (5, [2.0] * 5000), *enumerate(unmatched, 10)]
    expected = [(1, 2, 1, True)] * 2 + [
        (2, 3, 1, False),
        (3, 1, 1, False),
        (None, 0, None, True),
    ]
    expected += [
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 19)),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(table(spark, rows, EMBEDDINGS_SCHEMA))
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
    )
