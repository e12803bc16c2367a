"""Near-duplicate document detection with SimHash (Charikar) and a similarity join on a segment-popcount embedding.

A fingerprint is split into segments, and each segment's popcount is one coordinate of a point. Flipping a bit changes
one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming distance between
their fingerprints. A range join on a grid finds candidate pairs, and only those are verified by Hamming distance.

A single grid over all axes would give each cell thousands of neighbours. The axes are therefore partitioned across a
few grids: points that are close overall fall within a much smaller radius in at least one grid.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count

from tillcast.llm.arrays import (
    lengths_to_offsets,
    make_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
    slice_by_size,
)
from tillcast.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from tillcast.llm.frames import assign_tiles, checkpoint_and_clean_shuffles
from tillcast.llm.words import Words, to_bytes_and_offsets, iter_text_blocks
from tillcast.operators.lookups import salted_join

SEED = 42
# A segment and its popcount each take two bits, so a point fits in 64 bits like its fingerprint.
NUM_AXES = 32
LOW_BITS_MASK = 0x5555555555555555
MAX_PAIRS_IN_MEMORY = 1 << 19
# Radius 2 shuffles five times as many rows as radius 1, but compares only a twentieth of the pairs.
WIDE_RADIUS_THRESHOLD = 50_000_000


def _hash_shingles(words: Words, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of each shingle and the shingle count per text."""
    joined_words, _ = to_bytes_and_offsets(
        pc.binary_join(make_list_array(np.array([len(words)]), words.strings()), b" ")
    )
    word_starts = lengths_to_offsets(words.ends - words.starts + 1)
    widths = np.minimum(words.counts, shingle_size)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(widths, counts)] - 1
    shingles = (
        joined_words[start:end]
        for start, end in zip(memoryview(starts), memoryview(ends))
    )
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_words)
        ),
        counts,
    )


def _compute_fingerprints(texts: pa.Array, shingle_size: int) -> np.ndarray:
    hashes, counts = _hash_shingles(Words(texts, lower=True), shingle_size)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = lengths_to_segment_ids(counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > counts[:, None], bitorder="little"
    ).view("<i8")


def simhash(text: Column | str, shingle_size: int = 4) -> Column:
    """Compute a text's 64-bit SimHash. A bit is set if it is set in more than half of the word shingle hashes.

    A-Z is lowercased. A text shorter than ``shingle_size`` is one shingle. Null texts and texts without words hash
    to zero.
    """

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(texts[block], shingle_size)
                    for block in iter_text_blocks(texts)
                ]
            )
        )

    return fingerprint(text)


def plan_grids(max_distance: int, radius: int) -> list[tuple[range, int]]:
    """Return each grid's axes and radius. Points outside the radius in every grid are over ``max_distance`` apart."""
    n_full_grids, remainder = divmod(max_distance + 1, radius + 1)
    radii = [radius] * n_full_grids + [remainder - 1] * (remainder > 0)
    # A grid with a larger radius needs more axes to be as selective as the others.
    cumulative_weights = lengths_to_offsets(np.array(radii) + 2)
    axis_bounds = (NUM_AXES * cumulative_weights // cumulative_weights[-1]).tolist()
    return list(zip(map(range, axis_bounds, axis_bounds[1:]), radii))


def _assign_grid_cells(
    fingerprints: DataFrame, grid_id: int, axes: range, radius: int
) -> DataFrame:
    """Replicate each point to its own cell and every cell within ``radius`` coordinate increments of it.

    Two points are matched in the cell at their element-wise maximum, where their ``steps`` sum to their distance.
    """
    bits = f"shiftrightunsigned(shiftleft(fingerprint, {64 - 2 * axes.stop}), {64 - 2 * len(axes)})"
    low = f"({bits} & {LOW_BITS_MASK})"
    high = f"(shiftrightunsigned({bits}, 1) & {LOW_BITS_MASK})"
    point = f"({low} ^ {high}) | shiftleft({low} & {high}, 1)"
    cells = fingerprints.selectExpr(
        "fingerprint", f"{point} AS cell", "0 AS steps", "0 AS axis"
    )
    for _ in range(radius):
        # Increment coordinates in axis order. The index past the last axis is a no-op sentinel.
        popcount = "(shiftrightunsigned(cell, 2 * next) & 3)"
        exploded = cells.selectExpr(
            "*", f"explode(sequence(axis, {len(axes)})) AS next"
        )
        cells = exploded.filter(f"next = {len(axes)} OR {popcount} < 2").selectExpr(
            "fingerprint",
            f"if(next = {len(axes)}, cell, cell ^ shiftleft({popcount} ^ ({popcount} + 1), 2 * next)) AS cell",
            f"steps + int(next < {len(axes)}) AS steps",
            "next AS axis",
        )
    return cells.selectExpr(
        f"{grid_id}Y AS grid", "cell", "tinyint(steps) AS steps", "fingerprint"
    )


def manhattan_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Manhattan distance between the embeddings of unsigned fingerprints.

    This equals the Hamming distance between their unary-encoded popcounts.
    """

    def to_unary(bits: np.ndarray) -> np.ndarray:
        low = bits & LOW_BITS_MASK
        high = bits >> 1 & LOW_BITS_MASK
        return low | high | (low & high) << 1

    return np.bitwise_count(to_unary(left) ^ to_unary(right))


def _find_close_pairs(
    tiles: pa.RecordBatch, reaches: np.ndarray, max_distance: int
) -> Iterator[tuple]:
    """Yield fingerprint pairs verified by Hamming distance. Each tile must be complete and sorted by ``steps``."""
    grid, cell, low, high, part, steps, fingerprints = (
        tiles[name].to_numpy()
        for name in ("grid", "cell", "low", "high", "part", "steps", "fingerprint")
    )
    tile_keys = lengths_to_segment_ids(runs(grid, cell, low, high)[1]) * 2 * NUM_AXES
    rows = np.arange(len(tiles))
    candidate_counts = np.maximum(
        np.searchsorted(tile_keys + steps, tile_keys + reaches[grid] - steps, "right")
        - rows
        - 1,
        0,
    )
    bits = fingerprints.view(np.uint64)
    for chunk in slice_by_size(candidate_counts, MAX_PAIRS_IN_MEMORY):
        left = np.repeat(rows[chunk], candidate_counts[chunk])
        right = concat_ranges(rows[chunk] + 1, candidate_counts[chunk])
        in_range = manhattan_distance(bits[left], bits[right]) <= max_distance
        left, right = left[in_range], right[in_range]
        belongs_to_tile = (part[left] != part[right]) | (low[left] == high[left])
        is_match = belongs_to_tile & (
            np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        )
        yield fingerprints[left[is_match]], fingerprints[right[is_match]]


def _link_partition(
    batches: Iterator[pa.RecordBatch], **join
) -> Iterator[pa.RecordBatch]:
    def iter_complete_tiles() -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            last_tile_start = runs(
                *(rows[name].to_numpy() for name in ("grid", "cell", "low", "high"))
            )[0][-1]
            pending = [rows[last_tile_start:]]
            yield rows[:last_tile_start]
        yield from pending

    return contract_edges(
        pair
        for tiles in iter_complete_tiles()
        for pair in _find_close_pairs(tiles, **join)
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, radius: int = 1, tile_size: int = 2048
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values.

    The edges form the same connected components as linking all pairs within ``max_distance`` bits.
    """
    grids = plan_grids(max_distance, radius)
    cells = reduce(
        DataFrame.union,
        (
            _assign_grid_cells(fingerprints, grid_id, *grid)
            for grid_id, grid in enumerate(grids)
        ),
    )
    tile_cols = ["cell", "grid", "low", "high"]
    tiles = assign_tiles(cells, ["grid", "cell"], "fingerprint", tile_size).repartition(
        *tile_cols
    )
    find_edges = partial(
        _link_partition,
        reaches=np.array([radius for _, radius in grids]),
        max_distance=max_distance,
    )
    return tiles.sortWithinPartitions(*tile_cols, "steps", "fingerprint").mapInArrow(
        find_edges, EDGE_SCHEMA
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    radius: int | None = None,
    tile_size: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its ``text`` and its group's minimum id as ``component_id``.

    A group is a connected component of fingerprints linked by a Hamming distance of at most ``max_distance``. The
    result does not depend on ``tile_size`` or the grid ``radius``, which by default is chosen by fingerprint count.

    Null texts and texts without words share fingerprint zero. Duplicate rows are preserved. Rows with a null id are
    grouped normally; ``component_id`` is null only if every id in the group is null.
    """
    doc_fingerprints = checkpoint_and_clean_shuffles(
        docs.select("doc_id", simhash("text", shingle_size).alias("fingerprint")),
        "fingerprints",
    )
    fingerprint_stats = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    fingerprint_stats = checkpoint_and_clean_shuffles(fingerprint_stats, "copies")
    if radius is None:
        radius = 1 if fingerprint_stats.count() < WIDE_RADIUS_THRESHOLD else 2
    roots = connected_components(
        link_fingerprints(fingerprint_stats, max_distance, radius, tile_size)
    ).toDF("fingerprint", "root")
    with_roots = fingerprint_stats.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = checkpoint_and_clean_shuffles(
        with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id"), count("*").alias("n")
        ),
        "groups",
    )
    component_lookup = checkpoint_and_clean_shuffles(
        salted_join(with_roots, groups, ["root"], ["fingerprint"], weight="n"), "named"
    )
    doc_components = salted_join(
        doc_fingerprints, component_lookup, ["fingerprint"], ["doc_id"], weight="copies"
    )
    return doc_components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from ``find_near_duplicate_groups``.

    If several rows share that id, only one is kept. Rows with a null id are dropped.
    """
    representatives = find_near_duplicate_groups(
        docs, shingle_size, max_distance
    ).filter("doc_id = component_id")
    return docs.join(
        representatives, docs["doc_id"] == representatives["component_id"], "left_semi"
    ).dropDuplicates(["doc_id"])
