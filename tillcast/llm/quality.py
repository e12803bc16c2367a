"""A document quality classifier that uses attention pooling over passages.

Features are always computed on the executors. The network is trained on a bounded sample of labelled documents, and
its few thousand weights are then sent to the executors to score the corpus in one pass without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, lit, xxhash64

from tillcast.functions.columns import compute_once
from tillcast.llm.arrays import (
    lengths_to_offsets,
    make_list_array,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
    make_struct_array,
)
from tillcast.llm.attention import ForwardPass, Weights, train
from tillcast.llm.frames import checkpoint_and_clean_shuffles, with_struct_fields
from tillcast.llm.words import Words, iter_text_blocks

PASSAGE_WORDS = 64
# Each passage's feature vector holds three histograms and four scalar features for length and repetition.
BYTE_KINDS = 129
WORD_BUCKETS = 64
WORD_LENGTHS = 16
FEATURES = BYTE_KINDS + WORD_BUCKETS + WORD_LENGTHS + 4


def _passage_sizes(word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly and return the passage count per text and the word count per passage."""
    passage_counts = np.maximum(1, -(-word_counts // PASSAGE_WORDS))
    text_ids = lengths_to_segment_ids(passage_counts)
    base_sizes, remainders = np.divmod(word_counts, passage_counts)
    return passage_counts, base_sizes[text_ids] + (
        concat_ranges(0, passage_counts) < remainders[text_ids]
    )


def _mark_duplicates(hashes: np.ndarray, scope: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred within the same scope."""
    index_bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        mix64(hashes + scope.view(np.uint64)) << index_bits
        | np.arange(len(hashes), dtype=np.uint64)
    )
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[
        sorted_keys[runs(sorted_keys >> index_bits)[0]] & ((1 << index_bits) - 1)
    ] = False
    return is_duplicate


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage and the passage count per text. A text without words has one passage."""
    words = Words(texts)
    passage_counts, sizes = _passage_sizes(words.counts)
    passage_ids = lengths_to_segment_ids(sizes)
    n_passages = len(sizes)
    hashes = words.hashes()
    byte_starts = np.append(words.starts, 0)[lengths_to_offsets(sizes)[:-1]]
    byte_starts[lengths_to_offsets(passage_counts)[:-1]] = words.offsets[:-1]

    def histogram(row_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int) -> np.ndarray:
        counts = (
            np.bincount(row_ids * n_bins + bin_ids, minlength=n_passages * n_bins)
            .reshape(n_passages, n_bins)
            .astype(np.float32)
        )
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids[mask], minlength=n_passages) / np.maximum(
            sizes, 1
        )

    previous_hashes = np.roll(hashes, 1)
    previous_hashes[words.bounds[:-1][words.counts > 0]] = 0
    byte_bins = np.minimum(np.frombuffer(words.data, np.uint8), BYTE_KINDS - 1)
    features = [
        histogram(
            lengths_to_segment_ids(np.diff(byte_starts, append=len(words.data))),
            byte_bins,
            BYTE_KINDS,
        ),
        histogram(passage_ids, (hashes % WORD_BUCKETS).view(np.int64), WORD_BUCKETS),
        histogram(
            passage_ids,
            np.minimum(words.ends - words.starts, WORD_LENGTHS) - 1,
            WORD_LENGTHS,
        ),
        np.log1p(sizes) / np.log1p(PASSAGE_WORDS),
        word_fraction(hashes == previous_hashes),
        word_fraction(_mark_duplicates(hashes, passage_ids)),
        word_fraction(
            _mark_duplicates(mix64(previous_hashes) + hashes, words.owners())
        ),
    ]
    return (
        np.column_stack(
            [feature.astype(np.float32, copy=False) for feature in features]
        ),
        passage_counts,
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_passages: int = 60_000,
    steps: int = 1500,
    seed: int = 0,
) -> Weights:
    """Train the quality classifier on ``docs`` using ``labels`` (``doc_id``, ``label`` of 0 or 1).

    Whole documents are sampled in a seeded random order, up to ``max_documents`` documents and ``max_passages``
    passages in total. Null labels and ids are ignored, multiple labels for a document are averaged, and documents
    are deduplicated by ``doc_id``. If there are no labels, the model scores every text 0.5.
    """

    @arrow_udf("bigint")
    def count_passages(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _passage_sizes(Words(texts[block]).counts)[0]
                    for block in iter_text_blocks(texts)
                ]
            )
        )

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        feature_blocks = (
            extract_passage_features(texts[block]) for block in iter_text_blocks(texts)
        )
        return pa.concat_arrays(
            [
                make_list_array(counts * FEATURES, features.ravel())
                for features, counts in feature_blocks
            ]
        )

    sample_order = [xxhash64("doc_id", lit(seed)), "doc_id"]
    mean_labels = labels.groupBy("doc_id").agg(avg("label").alias("label")).dropna()
    sampled_labels = (
        mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = checkpoint_and_clean_shuffles(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text")), "sample"
    )
    passage_counts = texts.select(
        "doc_id", compute_once(passages=count_passages("text"))
    ).filter(f"passages <= {max_passages}")
    within_budget = passage_counts.withColumn(
        "so_far", F.sum("passages").over(Window.orderBy(*sample_order))
    ).filter(f"so_far <= {max_passages}")
    training_df = texts.join(broadcast(within_budget), "doc_id").select(
        "doc_id", "label", extract_features("text").alias("features")
    )
    sample = training_df.toArrow().sort_by("doc_id")
    doc_features = sample["features"].combine_chunks()
    features = doc_features.flatten().to_numpy().reshape(-1, FEATURES)
    return train(
        features,
        doc_features.value_lengths().to_numpy() // FEATURES,
        sample["label"].to_numpy(),
        steps,
        seed,
    )


def score_quality(docs: DataFrame, model: Weights) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 and per-passage ``attention`` weights for each ``text``.

    Scores depend only on the text, so identical texts get the same score. A null or empty text is one empty passage.
    """

    def score_block(texts: pa.Array) -> pa.Array:
        features, passage_counts = extract_passage_features(texts)
        output = ForwardPass(model, features.astype(float), passage_counts)
        return make_struct_array(
            score=output.scores,
            attention=make_list_array(passage_counts, output.attention),
        )

    @arrow_udf("score double, attention array<double>")
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_block(texts[block]) for block in iter_text_blocks(texts, 1 << 20)]
        )

    return with_struct_fields(docs, score_batch("text"), "score", "attention")
