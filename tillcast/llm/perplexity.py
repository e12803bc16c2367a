"""Score texts with a sharded language model that is too large for a single machine.

A text's log probability is a sum of word and word-pair weights. The bounded set of frequent entries is shipped with
each task to avoid shuffles and hot keys. Other entries are looked up in their shards, which return one partial sum
per text. Shards are replicated when the input is much larger than the training corpus.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from tillcast.llm.arrays import lengths_to_segment_ids
from tillcast.llm.frames import checkpoint_and_clean_shuffles, left_join_columns
from tillcast.llm.language_model import (
    LanguageModel,
    hash_pairs,
    count_text_bytes,
    hash_tokens,
)
from tillcast.llm.parcels import (
    MESSAGE_SCHEMA,
    ShardPartitioner,
    ShardInbox,
    Message,
    serialize_messages,
    run_superstep,
    map_shards,
    relay_messages,
)
from tillcast.llm.words import iter_text_blocks

# Additive smoothing for the unigram baseline, applied to every word including the unknown word.
BASELINE_PRIOR = 0.5
SUM_COLUMN_TYPES = {
    "repeats": int,
    "n_tokens": int,
    "n_known": int,
    "base_score": float,
    "score": float,
}
PARTIAL_SUMS_SCHEMA = "row bigint, repeats bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def _read_entries(delivery: ShardInbox, kind: str) -> list[np.ndarray]:
    return delivery.columns(kind, "key", "weight", "word_count")


def _lookup_entries(
    entries: list[np.ndarray], keys: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, dict]:
    """Return a mask of the keys found in ``entries`` and the per-text sums over those matches."""
    entry_keys, weights, counts = entries
    entry_idx = np.searchsorted(entry_keys, keys)
    found = entry_idx < len(entry_keys)
    found[found] = entry_keys[entry_idx[found]] == keys[found]
    entry_idx, text_idx = entry_idx[found], text_idx[found]
    word_counts = counts[entry_idx]
    terms = {
        "n_known": word_counts > 0,
        "base_score": np.log10(1 + word_counts / BASELINE_PRIOR),
        "score": weights[entry_idx],
    }
    return found, {
        name: np.bincount(text_idx, term, n_texts) for name, term in terms.items()
    }


def _build_lookup_requests(
    block: pa.RecordBatch,
    frequent: list[np.ndarray],
    cells: ShardPartitioner,
    copies: ShardPartitioner,
    asked: range,
) -> Iterator[Message]:
    """Emit partial sums for frequent keys and lookup requests for the rest, limited to the shards in ``asked``.

    A retried task targets the same replicas.
    """
    row_keys = block["row"].to_numpy().view(np.uint64)
    partition_id = TaskContext.get().partitionId()
    replica_offset = partition_id * cells.count % copies.count
    contexts, tokens, counts = hash_tokens(block["text"])
    keys = np.concatenate([tokens, hash_pairs(contexts, tokens)])
    text_idx = np.tile(lengths_to_segment_ids(counts), 2)
    shard_ids = cells.of(keys)
    selected = np.flatnonzero((shard_ids >= asked.start) & (shard_ids < asked.stop))
    selected = selected[np.argsort(keys[selected])]
    keys = keys[selected]
    text_idx = text_idx[selected]

    found, sums = _lookup_entries(frequent, keys, text_idx, len(row_keys))
    if asked.start == 0:
        sums |= {"repeats": np.ones_like(counts), "n_tokens": counts}
    target_shards = np.full(
        len(row_keys), replica_offset + asked[partition_id % len(asked)]
    )
    yield from copies.deal(
        "sums", target_shards, {"row": row_keys, **sums}, partition_id
    )
    keys, text_idx = keys[~found], text_idx[~found]
    yield from copies.deal(
        "question",
        replica_offset + cells.of(keys),
        {"key": keys, "row": row_keys[text_idx]},
        partition_id,
    )


def _emit_lookup_requests(
    batches: Iterator[pa.RecordBatch], **model
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            yield from serialize_messages(_build_lookup_requests(batch[block], **model))


def _merge_partial_sums(
    partial_sums: Iterable[dict[str, np.ndarray]],
) -> dict[str, np.ndarray]:
    """Aggregate partial sums by ``row``, sorted by that key. Missing columns are treated as zero."""
    partial_sums = list(partial_sums)
    row_keys = np.concatenate(
        [np.zeros(0, np.uint64), *(sums["row"] for sums in partial_sums)]
    )
    row_keys, row_idx = np.unique(row_keys, return_inverse=True)

    def sum_column(name: str) -> np.ndarray:
        terms = (
            sums[name] if name in sums else np.zeros(len(sums["row"]))
            for sums in partial_sums
        )
        return np.bincount(row_idx, np.concatenate([[], *terms])).astype(
            SUM_COLUMN_TYPES[name]
        )

    return {"row": row_keys} | {name: sum_column(name) for name in SUM_COLUMN_TYPES}


def _serve_lookup_requests(
    delivery: ShardInbox, cells: ShardPartitioner
) -> Iterator[Message]:
    entries = _read_entries(delivery, "rare")
    partial_sums = [message.columns for message in delivery.parcels("sums")]
    for message in delivery.parcels("question"):
        row_keys, text_idx = np.unique(message.columns["row"], return_inverse=True)
        partial_sums.append(
            {"row": row_keys}
            | _lookup_entries(entries, message.columns["key"], text_idx, len(row_keys))[
                1
            ]
        )
    sums = _merge_partial_sums(partial_sums)
    return cells.deal("sums", cells.of(sums["row"]), sums, delivery.cell)


def _aggregate_scores(delivery: ShardInbox) -> Iterator[pa.RecordBatch]:
    sums = _merge_partial_sums(message.columns for message in delivery.parcels("sums"))
    yield pa.record_batch(sums | {"row": sums["row"].view(np.int64)})


def score_texts(docs: DataFrame, model: LanguageModel, passes: int = 2) -> DataFrame:
    """Add ``score``, the model's log10 probability of the full ``text``, and the per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (a smoothed unigram baseline).
    Model shards are queried in ``passes`` groups, each of which rescans the texts; more passes reduce peak disk
    usage.

    Null or empty text is scored as a single end token. All rows are returned, including duplicates and rows with a
    null ``doc_id``.
    """
    frequent_table = model.entries["frequent"].toArrow()
    frequent = (
        _read_entries(ShardInbox(frequent_table), "frequent")
        if len(frequent_table)
        else [np.zeros(0, np.uint64)] * 3
    )
    row_key = xxhash64(docs["doc_id"], docs["text"])
    texts = docs.select(row_key.alias("row"), "text")
    shards = model.cells
    replication_factor = max(
        1,
        round(count_text_bytes(docs) / (shards.count * model.settings.bytes_per_cell)),
    )
    replicas = ShardPartitioner(shards.count * replication_factor, shards.fan_out)
    partial_sums = []
    for group in np.array_split(np.arange(shards.count), min(passes, shards.count)):
        shard_range = range(int(group[0]), int(group[-1]) + 1)
        requests = texts.mapInArrow(
            partial(
                _emit_lookup_requests,
                frequent=frequent,
                cells=shards,
                copies=replicas,
                asked=shard_range,
            ),
            MESSAGE_SCHEMA,
        )
        entries = model.entries["rare"].filter(
            col("cell").between(shard_range[0], shard_range[-1])
        )
        entries = entries.withColumn(
            "cell",
            expr(f"explode(sequence(cell, {replicas.count - 1}, {shards.count}))"),
        )
        responses = run_superstep(
            relay_messages(requests, replicas).unionByName(entries),
            replicas.count,
            partial(_serve_lookup_requests, cells=replicas),
        )
        partial_sums.append(
            checkpoint_and_clean_shuffles(
                map_shards(
                    relay_messages(responses, replicas),
                    replicas.count,
                    _aggregate_scores,
                    PARTIAL_SUMS_SCHEMA,
                ),
                "sums",
            )
        )

    baseline_unknown_prob = BASELINE_PRIOR / (
        model.n_tokens + BASELINE_PRIOR * (model.n_words + 1)
    )
    sums = (
        reduce(DataFrame.union, partial_sums)
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in SUM_COLUMN_TYPES))
    )
    scores = sums.selectExpr(
        "row",
        "bigint(n_tokens / repeats) AS n_tokens",
        "bigint(n_known / repeats) AS n_known",
        f"(base_score + n_tokens * {log10(baseline_unknown_prob)}D) / repeats AS base_score",
        f"(score + n_tokens * {log10(model.unknown_probability)}D) / repeats AS score",
    )
    scores = scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
    return left_join_columns(
        docs, scores, row_key == scores["row"], *scores.columns[1:]
    )
