"""Detect near-duplicate embeddings using a forest of random-projection trees.

Identical vectors are deduplicated first. Each distinct vector is then routed through all trees and compared with the
others in its leaves by exact cosine similarity, and matches are merged into connected components. Pairs are never
shuffled: each leaf emits a match count per vector and just enough edges to preserve connectivity. A pair that shares
several leaves is counted only in the first. Oversized leaves are split into tiles and compared exhaustively. Only
pairs in the core of a large cluster skip comparison: the triangle inequality guarantees that they match, so they are
counted without being materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, first, lit, shiftright, xxhash64

from tillcast.llm.arrays import make_list_array
from tillcast.llm.components import connected_components, find_component_roots
from tillcast.llm.frames import assign_tiles, checkpoint_and_clean_shuffles
from tillcast.llm.spill_trees import (
    NODE_BITS,
    SpillTree,
    assign_cliques,
    find_cluster_centres,
    filter_pairs_by_first_leaf,
    build_forest,
    assign_leaves,
    normalize_rows,
)
from tillcast.operators.lookups import salted_join

VALID_EMBEDDING_SQL = """exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"""
# Concatenate two differently seeded 64-bit hashes into a 128-bit digest.
EMBEDDING_DIGEST_SQL = "unhex(lpad(hex(xxhash64(embedding)), 16, '0') || lpad(hex(xxhash64(1, embedding)), 16, '0'))"
MATCH_SCHEMA = "node bigint, root bigint, links bigint"


@dataclass(frozen=True)
class ForestSettings:
    """Index parameters. The forest is fitted on at most ``sample_size`` vectors, then used to index all vectors.

    ``spill`` is the fraction of a node's vectors assigned to both children. ``recall`` is the target recall for pairs
    exactly at the threshold; more similar pairs have higher recall.
    """

    leaf_size: int = 512
    spill: float = 0.06
    min_trees: int = 8
    recall: float = 0.995
    sample_size: int = 4096
    tile_size: int = 1024
    trees_per_pass: int = 2
    seed: int = 0


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _fit_index(
    vectors: DataFrame, threshold: float, settings: ForestSettings
) -> tuple[list[SpillTree], np.ndarray]:
    sample_ids = (
        vectors.select("node")
        .orderBy(xxhash64("node", lit(settings.seed)))
        .limit(settings.sample_size)
    )
    sample = (
        vectors.join(broadcast(sample_ids), "node")
        .toArrow()
        .sort_by("node")["embedding"]
        .combine_chunks()
    )
    if not len(sample):
        return [], np.zeros((0, 0))
    dims = sample.value_lengths().to_numpy()
    matrix = _to_matrix(sample.filter(dims == np.bincount(dims).argmax()))
    n_leaves = vectors.count() / settings.leaf_size
    trees = build_forest(
        matrix,
        n_leaves,
        threshold,
        settings.recall,
        settings.spill,
        settings.min_trees,
        settings.seed,
    )
    return trees, find_cluster_centres(matrix, threshold)


def _route_vectors(
    batches: Iterator[pa.RecordBatch],
    trees: list[SpillTree],
    centres: np.ndarray,
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(dims == dim)
            matrix = _to_matrix(dim_batch["embedding"])
            cliques = assign_cliques(centres, matrix, threshold)
            dim_batch = dim_batch.append_column(
                "leaves", make_list_array(*assign_leaves(trees, matrix))
            )
            yield dim_batch.append_column("clique", pa.array(cliques, mask=cliques < 0))


def _compare_tile(
    tile: pa.RecordBatch, trees: list[SpillTree], threshold: float
) -> pa.Table:
    nodes, copies, part = (tile[name].to_numpy() for name in ("node", "copies", "part"))
    leaf, low, high = (tile[name][0].as_py() for name in ("leaf", "low", "high"))
    matrix = _to_matrix(tile["embedding"])
    unit_vectors = normalize_rows(matrix)
    left = np.flatnonzero(part == low)
    right = np.flatnonzero(part == high)
    is_match = unit_vectors[left] @ unit_vectors[right].T >= threshold
    is_match = np.triu(is_match, 1) if low == high else is_match
    cliques = tile["clique"].fill_null(-1).to_numpy()
    is_match &= (cliques[left, None] != cliques[right]) | (cliques[right] < 0)

    rows, columns = np.nonzero(is_match)
    left, right = filter_pairs_by_first_leaf(
        leaf, trees, matrix, left[rows], right[columns]
    )
    match_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    roots = nodes[find_component_roots(len(tile), left, right)]
    return pa.table(
        {"node": nodes, "root": roots, "links": match_counts.astype(np.int64)}
    ).filter(match_counts > 0)


def _match_within_cliques(routed_df: DataFrame) -> DataFrame:
    members = routed_df.dropna(subset="clique")
    # Safe to broadcast: there are fewer cliques than sampled vectors.
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    return members.join(broadcast(cliques), "clique").selectExpr(
        "node", "root", "size - copies AS links"
    )


def _compare_in_leaves(
    vectors: DataFrame, threshold: float, settings: ForestSettings
) -> Iterator[DataFrame]:
    """Yield matches for a few trees at a time to limit the disk space used by replicated vectors."""
    trees, centres = _fit_index(vectors, threshold, settings)
    schema = vectors.selectExpr(
        "*", "CAST(NULL AS array<bigint>) AS leaves", "bigint(NULL) AS clique"
    ).schema
    route = partial(_route_vectors, trees=trees, centres=centres, threshold=threshold)
    routed_df = checkpoint_and_clean_shuffles(
        vectors.mapInArrow(route, schema), "routed"
    )
    yield _match_within_cliques(routed_df)
    members = routed_df.selectExpr(
        "*", "explode(leaves) AS leaf", "size(embedding) AS width"
    ).drop("leaves")

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(
            tile.sort_by("node").combine_chunks().to_batches()[0], trees, threshold
        )

    for start in range(0, max(len(trees), 1), settings.trees_per_pass):
        pass_df = members.filter(
            shiftright("leaf", NODE_BITS).between(
                start, start + settings.trees_per_pass - 1
            )
        )
        tiles = assign_tiles(
            pass_df, ["leaf", "width"], "node", settings.tile_size, "clique"
        )
        yield checkpoint_and_clean_shuffles(
            tiles.groupBy("leaf", "width", "low", "high").applyInArrow(
                compare, MATCH_SCHEMA
            ),
            "findings",
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Match rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, its direct match count ``n_links``, the smallest ID in its connected component as
    ``component_id``, and ``kept``, which flags the component's representative. There are no false positives, but a
    few matches may be missed.

    Identical vectors always match, as do duplicate rows. A row has no matches if its ID is null, or if its vector is
    null, empty, all zeros or has a null or non-finite element. Vectors of different dimensions never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    digest_sql = f"if(vec_id IS NOT NULL AND {VALID_EMBEDDING_SQL}, {EMBEDDING_DIGEST_SQL}, NULL)"
    hashed_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", f"{digest_sql} AS digest"
    )
    distinct_df = (
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            first("embedding").alias("embedding"),
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
        )
    )
    distinct_df = checkpoint_and_clean_shuffles(distinct_df, "vectors")
    matches = reduce(
        DataFrame.union,
        _compare_in_leaves(distinct_df.drop("digest"), threshold, settings),
    )
    roots = connected_components(matches.filter("node != root").select("node", "root"))
    match_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    results_by_digest = (
        distinct_df.join(match_counts, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(root, node) AS component_id",
        )
    )
    return salted_join(
        hashed_df.drop("embedding"), results_by_digest, ["digest"], ["vec_id"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) <=> vec_id AS kept",
    )
