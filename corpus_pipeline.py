"""Corpus pipeline: quality filtering, near-duplicate and substring deduplication, decontamination, sequence packing.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the Parquet tables
``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves the columns of ``docs``. Null and
empty texts, duplicate rows and empty input are handled by each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from tillcast.llm.decontamination import find_contamination
from tillcast.llm.packing import tokenize_and_split, pack_pieces
from tillcast.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    TOKENIZER_FILE,
    with_quality,
)
from tillcast.llm.simhash import drop_near_duplicates
from tillcast.llm.substrings import remove_repeated_passages
from tillcast.llm.tokens import TokenizerFile
from tillcast.sources import scratch
from tillcast.sources.tables import read_table


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except ``doc_id`` and ``text`` so that operator output columns cannot overwrite them."""
    aliases = (
        name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    )
    return docs.toDF(*aliases)


def _restore_column_names(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(_alias_passthrough_columns(docs).columns).toDF(
        *docs.columns
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no training labels, keep all documents."""
    return _restore_column_names(
        with_quality(spark, _alias_passthrough_columns(docs), sf_dir).filter(
            "predicted = 1"
        ),
        docs,
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id. Texts with no words form a single group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and update ``n_chars``. Drop documents that lose all their words."""
    aliased_df = _alias_passthrough_columns(docs)
    deduped_df = remove_repeated_passages(aliased_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if n_chars_col := dict(zip(docs.columns, aliased_df.columns)).get("n_chars"):
        deduped_df = deduped_df.withColumn(
            n_chars_col, expr(f"if(n_removed > 0, length(text), {n_chars_col})")
        )
    return _restore_column_names(deduped_df, docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% benchmark text, leaving the rest unchanged."""
    flagged_df = find_contamination(
        _alias_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_column_names(flagged_df.filter("NOT contaminated"), docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a training sequence."""
    pieces_df = tokenize_and_split(
        docs, TokenizerFile.load(TOKENIZER_FILE), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_pieces(pieces_df, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch.new_scratch_path(spark, name)
        with scratch.scope(spark):
            stage(spark, docs, sf_dir).write.options(**scratch.WRITE_OPTIONS).parquet(
                path
            )
        docs = spark.read.parquet(path)
    return docs
