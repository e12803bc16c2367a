"""Bin-pack tokenised documents into training sequences and report the optimality gap.

Only piece lengths are shuffled for packing, into partitions of bounded size. Each partition is packed with best-fit
decreasing, and dual feasible functions give a lower bound on its sequence count. A partition that meets its bound is
final. The others are repacked in pairs, with a different pairing in each round.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
)
from tillcast.llm.bins import best_fit_decreasing, bin_count_lower_bound, repack
from tillcast.llm.frames import checkpoint_and_clean_shuffles
from tillcast.llm.tokens import TokenizerFile
from tillcast.llm.words import to_binary_array, iter_text_blocks

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
PLACEMENT_SCHEMA = "piece_id bigint, length bigint, sequence_id bigint, offset bigint, partition_id bigint, gap bigint"


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or tokenizer.open()
        for block in iter_text_blocks(batch["text"]):
            token_ids, counts = encoder.encode(batch["text"][block])
            token_ids = np.insert(token_ids, lengths_to_offsets(counts)[1:], end_id)
            n_full_pieces, remainder = np.divmod(counts.astype(np.int64), capacity)
            doc_idx = lengths_to_segment_ids(n_full_pieces + 1)
            piece_idx = concat_ranges(0, n_full_pieces + 1)
            ends = remainder[doc_idx] + 1 + piece_idx * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][block].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "token_ids": to_binary_array(
                        token_ids, token_ids.itemsize * lengths_to_offsets(lengths)
                    ),
                }
            )


def tokenize_and_split(
    docs: DataFrame, tokenizer: TokenizerFile, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split it if it exceeds ``capacity``, with the remainder first.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` (little-endian uint32). Null or empty text
    yields one piece containing only ``end_id``. All rows are processed, including duplicates and rows with a null id.
    """
    split_batches = partial(
        _tokenize_and_split_batches,
        tokenizer=tokenizer,
        end_id=end_id,
        capacity=capacity,
    )
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        split_batches, PIECE_SCHEMA
    )


def _build_placements(
    pieces: pa.Table, bins: np.ndarray, partition_id: int, capacity: int
) -> pa.Table:
    """Build the placement rows for one partition. Each sequence uses its first piece's globally unique id."""
    order = np.lexsort([-pieces["length"].to_numpy(), bins])
    piece_ids = pieces["piece_id"].to_numpy()[order]
    lengths = pieces["length"].to_numpy()[order]
    bin_starts, piece_counts = runs(bins[order])
    first_idx = np.repeat(bin_starts, piece_counts)
    offsets = lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "piece_id": piece_ids,
            "length": lengths,
            "sequence_id": piece_ids[first_idx],
            "offset": offsets - offsets[first_idx],
            "partition_id": np.full(len(piece_ids), partition_id),
            "gap": np.full(
                len(piece_ids),
                len(bin_starts) - bin_count_lower_bound(lengths, capacity),
            ),
        }
    )


def _assign_placements(
    lengths: DataFrame, n_partitions: int, capacity: int, max_repack_rounds: int
) -> DataFrame:
    def pack_partition(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("piece_id")
        sizes = pieces["length"].to_numpy()
        if not ((sizes >= 1) & (sizes <= capacity)).all():
            raise ValueError(f"every piece must have from 1 to {capacity} tokens")
        return _build_placements(
            pieces,
            best_fit_decreasing(sizes, capacity),
            pieces["partition_id"][0].as_py(),
            capacity,
        )

    def repack_partition_pair(pieces: pa.Table) -> pa.Table:
        partition_ids = np.unique(pieces["partition_id"])
        if len(partition_ids) == 1:
            return pieces
        pieces = pieces.sort_by("piece_id")
        prev_bins = np.unique(pieces["sequence_id"], return_inverse=True)[1]
        bins = repack(pieces["length"].to_numpy(), prev_bins, capacity)
        if bins.max() == prev_bins.max():
            return pieces
        splits = zip(partition_ids, (bins % 2 == 0, bins % 2 == 1))
        return pa.concat_tables(
            _build_placements(pieces.filter(mask), bins[mask], partition_id, capacity)
            for partition_id, mask in splits
        )

    partitioned = lengths.withColumn(
        "partition_id", pmod(xxhash64("piece_id"), lit(n_partitions))
    )
    placements = partitioned.groupBy("partition_id").applyInArrow(
        pack_partition, PLACEMENT_SCHEMA
    )
    for bit in range(min(max_repack_rounds, (n_partitions - 1).bit_length())):
        placements = checkpoint_and_clean_shuffles(placements, "places")
        paired = placements.filter("gap > 0").groupBy(
            col("partition_id").bitwiseOR(1 << bit)
        )
        placements = placements.filter("gap = 0").unionByName(
            paired.applyInArrow(repack_partition_pair, PLACEMENT_SCHEMA)
        )
    return placements


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    partition_size: int = 50_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Pack pieces by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` within that sequence.

    Also adds a unique ``piece_id``, the ``partition_id`` it was packed in, and that partition's optimality ``gap``:
    an upper bound on its excess sequences. A gap of zero proves the partition is packed optimally. Duplicate rows are
    separate pieces, ties are broken by ``piece_id``, and empty input produces no sequences.
    """
    pieces = checkpoint_and_clean_shuffles(
        pieces.withColumn("piece_id", monotonically_increasing_id()), "pieces"
    )
    n_partitions = max(1, ceil(pieces.count() / partition_size))
    lengths = pieces.selectExpr("piece_id", "bigint(length) AS length")
    placements = _assign_placements(
        lengths, n_partitions, capacity, max_repack_rounds
    ).drop("length")
    return pieces.drop(*placements.columns[1:]).join(
        placements.hint("shuffle_hash"), "piece_id"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``token_ids``, ``length``, and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (head, ids) -> concat(head, ids)) AS token_ids",
            "length",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
