"""Queries that run the corpus operators with production settings on full tables in a Parquet data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from tillcast.llm.decontamination import find_contamination
from tillcast.llm.embeddings import find_near_duplicate_vectors
from tillcast.llm.language_model import fit_language_model
from tillcast.llm.packing import tokenize_and_split, pack_pieces
from tillcast.llm.perplexity import score_texts
from tillcast.llm.quality import fit_quality_model, score_quality
from tillcast.llm.simhash import find_near_duplicate_groups
from tillcast.llm.substrings import remove_repeated_passages
from tillcast.llm.token_counts import count_tokens
from tillcast.llm.tokens import TokenizerFile
from tillcast.llm.urls import classify_urls
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024
TOKEN_LIMIT = 512
# Spark's default batch sizes suit short rows. With whole documents they use several hundred megabytes per task.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
URL_RULES = """
VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
       ('com', '/fr/', 'allow'), ('com', '/de/', 'block') AS rules (host, path, verdict)
"""


def configure_small_batches(spark: SparkSession) -> None:
    """Apply any ``SMALL_BATCH_CONF`` settings not already set. They are not restored, since evaluation is lazy."""
    for key, value in SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_small_batches(spark)
    return read_table(spark, data_dir, "documents")


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold of ``n_folds`` that is held out from training."""
    return expr(f"crc32(string(doc_id)) % {n_folds} <=> 1")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a model trained on 80% of the corpus."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", _is_held_out(5).alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return score_texts(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Pages that match no rule are allowed."""
    return classify_urls(read_table(spark, data_dir, "pages"), spark.sql(URL_RULES))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents and return word counts and a hash of the remaining words."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the representative kept for its group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a hash of the matched item ids."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its tokens."""
    docs = _read_documents(spark, data_dir)
    pieces = tokenize_and_split(
        docs, TokenizerFile.load(TOKENIZER_FILE), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    packed = pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "partition_id",
        "gap",
    )


def with_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's quality ``score`` and ``predicted`` label, training on two thirds of the labels."""
    configure_small_batches(spark)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(3))
        .selectExpr("doc_id", "quality AS label")
    )
    return score_quality(docs, fit_quality_model(docs, labels)).withColumn(
        "predicted", expr("int(score >= 0.5)")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it was held out from training."""
    scored = with_quality(spark, _read_documents(spark, data_dir), data_dir)
    return scored.select(
        "doc_id", _is_held_out(3).alias("held_out"), "score", "predicted"
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts. ``cache_dir`` defaults to an empty scratch directory."""
    docs = _read_documents(spark, data_dir)
    counts = count_tokens(
        docs,
        TokenizerFile.load(TOKENIZER_FILE),
        cache_dir or new_scratch_path(spark, "token-cache"),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
