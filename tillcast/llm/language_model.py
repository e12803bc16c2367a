"""Train a hierarchical Pitman-Yor bigram language model (Teh, 2006) on a full corpus.

The model is a Chinese restaurant franchise. Each context word has a restaurant whose customers are the tokens that
follow it. Each of its tables adds a customer to a shared parent restaurant with a uniform base distribution. A Gibbs
sweep resamples the parent and then all context restaurants, and predictions are averaged over the final sweeps.

Word pairs and words are hash-partitioned into shards, so even the most frequent context is spread across tasks. Pair
shards send per-word table counts to the word shards, which resample the parent and return the totals. All table
counts at one level are resampled in parallel using the previous sweep's totals. No n-grams are pruned.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.llm.arrays import GOLDEN_GAMMA, mix64, runs
from tillcast.llm.parcels import (
    MESSAGE_SCHEMA,
    ShardPartitioner,
    ShardInbox,
    Message,
    MessageCheckpoint,
    serialize_messages,
    run_superstep,
    relay_messages,
)
from tillcast.llm.seating import sample_table_counts
from tillcast.llm.words import Words, iter_text_blocks
from tillcast.sources import scratch

# End-of-text token, also used as the context of a text's first word.
END_TOKEN_HASH = GOLDEN_GAMMA
# N-grams with a count above n_tokens / MAX_FREQUENT_ENTRIES are looked up map-side. At most twice this many qualify.
MAX_FREQUENT_ENTRIES = 1 << 20


@dataclass(frozen=True)
class PitmanYorSettings:
    """Priors for the context and parent restaurants, and Gibbs sampling settings.

    ``bytes_per_cell`` (text bytes per shard) and ``fan_out`` (maximum shards a task sends to directly) do not affect
    the fitted model.
    """

    discount: float = 0.75
    strength: float = 2.0
    parent_discount: float = 0.7
    parent_strength: float = 100.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    bytes_per_cell: int = 10 << 20
    fan_out: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.parent_strength) <= 0
            or self.samples < 1
            or self.burn_in < 0
        ):
            raise ValueError("strengths and the number of samples must be positive")


@dataclass(frozen=True)
class FranchiseState:
    """Global totals for one sweep, shared by all shards, and the predictive terms derived from them."""

    settings: PitmanYorSettings
    sweep: int
    n_words: int
    parent_customers: int
    parent_tables: int

    def seeds(self, keys: np.ndarray) -> np.ndarray:
        """Return per-key random seeds that are independent of partitioning."""
        return keys + mix64(
            np.array([self.settings.seed << 16 | self.sweep], np.uint64)
        )

    def new_table_mass(self, tables: np.ndarray) -> np.ndarray:
        """Return the new-table weight of context restaurants with the given table counts."""
        return self.settings.strength + self.settings.discount * tables

    def parent_pull(self) -> float:
        """Return the parent's new-table weight per word. All unknown words share one vocabulary entry."""
        return (
            self.settings.parent_strength
            + self.settings.parent_discount * self.parent_tables
        ) / (self.n_words + 1)

    def parent_probability(
        self, customers: np.ndarray | int, tables: np.ndarray | int
    ) -> np.ndarray | float:
        """Return the parent's predictive probability for words with the given customer and table counts."""
        weight = customers - self.settings.parent_discount * tables + self.parent_pull()
        return weight / (self.settings.parent_strength + self.parent_customers)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context hashes, the token hashes and the token count of each text."""
    words = Words(texts, lower=True)
    tokens = np.insert(mix64(words.hashes()), words.bounds[1:], END_TOKEN_HASH)
    return np.roll(tokens, 1), tokens, words.counts + 1


def hash_pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(mix64(contexts) + words)


def _aggregate_pair_counts(
    contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the key, context, word and total count of each distinct pair, sorted by key."""
    keys = hash_pairs(contexts, words)
    order = np.argsort(keys)
    starts = runs(keys[order])[0]
    first_idx = order[starts]
    return (
        keys[first_idx],
        contexts[first_idx],
        words[first_idx],
        np.add.reduceat(counts[order], starts),
    )


def _count_pairs(
    batches: Iterator[pa.RecordBatch], cells: ShardPartitioner
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_text_blocks(batch["text"], 4 << 20):
            contexts, words, _ = hash_tokens(batch["text"][block])
            keys, *pairs = _aggregate_pair_counts(
                contexts, words, np.ones(len(words), np.int64)
            )
            counts = dict(zip(("context", "word", "count"), pairs))
            yield from serialize_messages(
                cells.deal(
                    "counts", cells.of(keys), counts, TaskContext.get().partitionId()
                )
            )


def _emit_table_counts(
    cells: ShardPartitioner,
    shard_id: int,
    sweep: int,
    pairs: list[np.ndarray],
    tables: np.ndarray,
) -> Iterator[Message]:
    """Emit a pair shard's table counts, and send their totals by context and by word to the word shards."""
    context_idx, word_idx, _, word_shards = pairs
    by_context, by_word = (
        np.bincount(idx, tables, len(word_shards)).astype(np.int64)
        for idx in (context_idx, word_idx)
    )
    yield Message(
        "seating", shard_id, {"tables": tables}, sweep=sweep, size=int(tables.sum())
    )
    yield from cells.deal(
        "report",
        word_shards,
        {"opened": by_context, "served": by_word},
        shard_id,
        sweep,
    )


def _init_pair_shard(
    delivery: ShardInbox, cells: ShardPartitioner
) -> Iterator[Message]:
    """Initialise a pair shard with one table per pair, and register its vocabulary with the word shards."""
    _, contexts, words, customers = _aggregate_pair_counts(
        *delivery.columns("counts", "context", "word", "count")
    )
    (contexts, context_idx), (words, word_idx) = (
        np.unique(keys, return_inverse=True) for keys in (contexts, words)
    )
    vocab, vocab_idx = np.unique(np.concatenate([contexts, words]), return_inverse=True)
    context_idx = vocab_idx[context_idx]
    word_idx = vocab_idx[len(contexts) + word_idx]
    word_shards = cells.of(vocab)
    counts = np.bincount(word_idx, customers, len(vocab)).astype(np.int64)
    pairs = {
        "context": context_idx,
        "word": word_idx,
        "customers": customers,
        "home": word_shards,
    }
    yield Message("pairs", delivery.cell, pairs, size=int(customers.sum()))
    repeated = customers > 1
    yield Message(
        "seeds",
        delivery.cell,
        {"key": hash_pairs(vocab[context_idx[repeated]], vocab[word_idx[repeated]])},
    )
    yield from cells.deal(
        "announcement", word_shards, {"key": vocab, "count": counts}, delivery.cell
    )
    yield from _emit_table_counts(
        cells, delivery.cell, 0, list(pairs.values()), np.ones_like(customers)
    )


def _init_word_shard(delivery: ShardInbox) -> Iterator[Message]:
    """Initialise a word shard, recording which pair shards use each word so that later messages can omit keys."""
    keys, counts, senders = delivery.columns("announcement", "key", "count", "sender")
    keys, word_idx = np.unique(keys, return_inverse=True)
    words = {
        "key": keys,
        "count": np.bincount(word_idx, counts).astype(np.int64),
        "place": word_idx,
        "asker": senders,
    }
    yield Message("words", delivery.cell, words, size=len(keys))


def _resample_parent(
    delivery: ShardInbox, cells: ShardPartitioner, franchise: FranchiseState
) -> Iterator[Message]:
    keys, word_idx, pair_shards = delivery.columns("words", "key", "place", "asker")
    partial_counts = delivery.columns(
        "report", "opened", "served", sweep=franchise.sweep
    )
    context_tables, customers = (
        np.bincount(word_idx, counts).astype(np.int64) for counts in partial_counts
    )
    new_table_weights = np.full(len(keys), franchise.parent_pull())
    tables = sample_table_counts(
        customers,
        new_table_weights,
        franchise.settings.parent_discount,
        franchise.seeds(keys),
    )
    totals = {"opened": context_tables, "served": customers, "tables": tables}
    yield Message(
        "parent", delivery.cell, totals, sweep=franchise.sweep, size=int(tables.sum())
    )
    responses = {name: values[word_idx] for name, values in totals.items()}
    yield from cells.deal(
        "answer", pair_shards, responses, delivery.cell, franchise.sweep
    )


def _get_predictive_terms(
    delivery: ShardInbox, kind: str, franchise: FranchiseState
) -> tuple[np.ndarray, np.ndarray]:
    """Return the new-table mass (as a context) and the parent probability of each word in a shard."""
    context_tables, customers, tables = delivery.columns(
        kind, "opened", "served", "tables", sweep=franchise.sweep
    )
    return franchise.new_table_mass(context_tables), franchise.parent_probability(
        customers, tables
    )


def _resample_contexts(
    delivery: ShardInbox, cells: ShardPartitioner, franchise: FranchiseState
) -> Iterator[Message]:
    context_idx, word_idx, customers, _ = pairs = delivery.columns(
        "pairs", "context", "word", "customers", "home"
    )
    mass, parent_prob = _get_predictive_terms(delivery, "answer", franchise)
    repeated = np.flatnonzero(customers > 1)
    tables = np.ones_like(customers)
    new_table_weights = mass[context_idx[repeated]] * parent_prob[word_idx[repeated]]
    seeds = franchise.seeds(*delivery.columns("seeds", "key"))
    tables[repeated] = sample_table_counts(
        customers[repeated], new_table_weights, franchise.settings.discount, seeds
    )
    return _emit_table_counts(cells, delivery.cell, franchise.sweep + 1, pairs, tables)


def _unknown_word_probability(samples: list[FranchiseState]) -> float:
    return float(np.mean([sample.parent_probability(0, 0) for sample in samples]))


def _average_samples(
    delivery: ShardInbox, samples: list[FranchiseState], frequent_count: int
) -> Iterator[Message]:
    """Average the predictions for a shard's words and pairs, and emit them as additive log10 weights.

    An unknown word in an unknown context has weight zero. A known word's weight combines its parent probability,
    relative to an unknown word, with its backoff weight for the next token. A known pair adds the remaining term.
    """
    settings = samples[0].settings
    keys, counts = delivery.columns("words", "key", "count")
    mass, parent_prob = np.mean(
        [_get_predictive_terms(delivery, "parent", sample) for sample in samples],
        axis=0,
    )
    word_weights = np.log10(
        parent_prob
        / _unknown_word_probability(samples)
        * mass
        / (settings.strength + counts)
    )

    context_idx, word_idx, customers = delivery.columns(
        "pairs", "context", "word", "customers"
    )
    vocab = delivery.columns("announcement", "key")[0].view(np.uint64)
    predicted = mean_mass = mean_parent_prob = 0
    for sample in samples:
        mass, parent_prob = _get_predictive_terms(delivery, "answer", sample)
        [tables] = delivery.columns("seating", "tables", sweep=sample.sweep)
        predicted += (
            customers
            - settings.discount * tables
            + mass[context_idx] * parent_prob[word_idx]
        ) / len(samples)
        mean_mass = mean_mass + mass / len(samples)
        mean_parent_prob = mean_parent_prob + parent_prob / len(samples)
    pair_weights = np.log10(
        predicted / (mean_mass[context_idx] * mean_parent_prob[word_idx])
    )

    keys = np.concatenate(
        [keys.view(np.uint64), hash_pairs(vocab[context_idx], vocab[word_idx])]
    )
    order = np.argsort(keys, kind="stable")
    entries = {
        "key": keys[order],
        "weight": np.concatenate([word_weights, pair_weights], dtype=np.float32)[order],
        "word_count": np.pad(counts, (0, len(customers)))[order],
    }
    is_frequent = np.concatenate([counts, customers])[order] > frequent_count
    for kind, mask in (("frequent", is_frequent), ("rare", ~is_frequent)):
        yield Message(
            kind,
            delivery.cell,
            {name: values[mask] for name, values in entries.items()},
            delivery.cell,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Sharded word and pair weights, with summary statistics of the training corpus."""

    entries: MessageCheckpoint
    cells: ShardPartitioner
    settings: PitmanYorSettings
    n_tokens: int
    n_words: int
    unknown_probability: float


def _run_gibbs_sampling(
    texts: DataFrame, cells: ShardPartitioner, settings: PitmanYorSettings, path: str
) -> LanguageModel:
    def run_step(
        step_fn: Callable[[ShardInbox], Iterator[Message]],
        *messages: DataFrame,
        path: str | None = None
    ) -> MessageCheckpoint:
        return MessageCheckpoint(
            run_superstep(
                reduce(DataFrame.unionByName, messages), cells.count, step_fn
            ),
            path,
        )

    counts = texts.mapInArrow(partial(_count_pairs, cells=cells), MESSAGE_SCHEMA)
    pairs = context_state = run_step(
        partial(_init_pair_shard, cells=cells), relay_messages(counts, cells)
    )
    words = run_step(_init_word_shard, relay_messages(pairs["announcement"], cells))
    n_tokens = pairs.sizes().get("pairs", 0)
    n_words = words.sizes().get("words", 0)

    samples = []
    sample_messages = []
    parent_tables = n_words
    last_sweep = settings.burn_in + settings.samples
    for sweep in range(last_sweep + 1):
        franchise = FranchiseState(
            settings,
            sweep,
            n_words,
            context_state.sizes().get("seating", 0),
            parent_tables,
        )
        resample = partial(_resample_parent, cells=cells, franchise=franchise)
        parent_state = run_step(
            resample, words["words"], relay_messages(context_state["report"], cells)
        )
        responses = relay_messages(parent_state["answer"], cells)
        parent_tables = parent_state.sizes().get("parent", 0)
        franchise = replace(franchise, parent_tables=parent_tables)
        prev_context_state = context_state
        if sweep < last_sweep:
            resample = partial(_resample_contexts, cells=cells, franchise=franchise)
            context_state = run_step(
                resample, pairs["pairs"], pairs["seeds"], responses
            )
        if sweep > settings.burn_in:
            samples.append(franchise)
            sample_messages += [
                prev_context_state["seating"],
                parent_state["parent"],
                responses,
            ]
        else:
            for checkpoint in {parent_state, prev_context_state} - {pairs}:
                checkpoint.discard()

    pair_vocab = pairs["announcement"].withColumns(
        {"cell": col("sender"), "sender": col("cell")}
    )
    average = partial(
        _average_samples,
        samples=samples,
        frequent_count=max(n_tokens // MAX_FREQUENT_ENTRIES, 1),
    )
    entries = run_step(
        average, pairs["pairs"], pair_vocab, words["words"], *sample_messages, path=path
    )
    return LanguageModel(
        entries, cells, settings, n_tokens, n_words, _unknown_word_probability(samples)
    )


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of ``text`` in bytes, plus one byte per row for the end token."""
    return docs.selectExpr("sum(coalesce(octet_length(text), 0) + 1)").first()[0] or 0


def fit_language_model(
    docs: DataFrame, settings: PitmanYorSettings = PitmanYorSettings()
) -> LanguageModel:
    """Fit a model on ``text``, tokenised as whitespace-separated, ASCII-lowercased words followed by an end token.

    Null or empty text yields only the end token, and rows are not deduplicated. For empty input, the vocabulary
    contains only the unknown word. The model is independent of row order and partitioning.
    """
    total_bytes = count_text_bytes(docs)
    min_shards = min(
        1 + (total_bytes >> 20), docs.sparkSession.sparkContext.defaultParallelism
    )
    partitioner = ShardPartitioner(
        max(ceil(total_bytes / settings.bytes_per_cell), min_shards), settings.fan_out
    )
    path = scratch.new_scratch_path(docs.sparkSession, "language-model")
    with scratch.scope(docs.sparkSession):
        return _run_gibbs_sampling(docs.select("text"), partitioner, settings, path)
