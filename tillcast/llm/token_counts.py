"""Count tokens using a cache keyed by content digest, to avoid tokenizing the same text twice.

The cache is a Parquet table of (``digest``, ``n_tokens``) partitioned by tokenizer digest. Each run appends to its
own new directory. Entries are valid independently of each other, so concurrent or interrupted runs are safe.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, first, lit, sha2, unhex

from tillcast.llm.frames import SHUFFLE_CLEANUP_CONF, checkpoint_and_clean_shuffles
from tillcast.llm.tokens import TokenizerFile
from tillcast.llm.words import iter_text_blocks
from tillcast.operators.lookups import salted_join
from tillcast.session import setting
from tillcast.sources import files

CACHE_SCHEMA = "digest binary, n_tokens bigint"


def token_count(text_col: Column | str, tokenizer: TokenizerFile) -> Column:
    """Return a column with the number of tokens in each full text, or zero for null."""

    @arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or tokenizer.open()
            yield pa.array(
                np.concatenate(
                    [
                        encoder.encode(texts[block_slice])[1]
                        for block_slice in iter_text_blocks(texts)
                    ]
                ),
                pa.int64(),
            )

    return count(text_col)


def count_tokens(
    docs_df: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Return each row's ``doc_id``, the ``n_bytes`` and ``n_tokens`` of its ``text``, and a ``cached`` flag.

    Distinct texts missing from ``cache_dir`` for this tokenizer are encoded and added to the cache. Normalisation is
    limited to changes that cannot affect tokenization: text is read as UTF-8, and null is treated as empty. Duplicate
    rows and rows with a null id are preserved, and empty input leaves the cache unchanged.
    """
    spark = docs_df.sparkSession
    partition_dir = f"{cache_dir.rstrip('/')}/tokenizer={tokenizer.digest}"
    content_df = docs_df.select("doc_id", coalesce("text", lit("")).alias("content"))
    content_df = content_df.withColumn("digest", unhex(sha2("content", 256)))
    digests_df = checkpoint_and_clean_shuffles(
        content_df.selectExpr(
            "doc_id", "digest", "bigint(octet_length(content)) AS n_bytes"
        ),
        "digests",
    )

    reader = spark.read.schema(CACHE_SCHEMA).option("recursiveFileLookup", True)
    raw_cache_df = (
        reader.parquet(partition_dir)
        if files.exists(spark, partition_dir)
        else spark.createDataFrame([], CACHE_SCHEMA).limit(0)
    )
    cache_df = raw_cache_df.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    lookup_df = checkpoint_and_clean_shuffles(
        digests_df.groupBy("digest")
        .agg(F.count("*").alias("copies"))
        .join(cache_df, "digest", "left"),
        "wanted",
    )
    counts_df = lookup_df.filter("n_tokens IS NOT NULL").withColumn("cached", lit(True))

    misses_df = checkpoint_and_clean_shuffles(
        lookup_df.filter("n_tokens IS NULL").drop("n_tokens"), "misses"
    )
    if not misses_df.isEmpty():
        # Partial aggregation drops duplicates before the shuffle. With few misses, Spark also pushes the join below it.
        uncached_df = (
            content_df.groupBy("digest")
            .agg(first("content").alias("content"))
            .join(misses_df, "digest", "left_semi")
        )
        run_dir = f"{partition_dir}/run={uuid.uuid4().hex}"
        with setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
            uncached_df.select(
                "digest", token_count("content", tokenizer).alias("n_tokens")
            ).write.parquet(run_dir)
        counts_df = counts_df.unionByName(
            misses_df.join(reader.parquet(run_dir), "digest").withColumn(
                "cached", lit(False)
            )
        )
    result_df = salted_join(
        digests_df, counts_df, ["digest"], ["doc_id"], weight="copies"
    )
    return result_df.select("doc_id", "n_bytes", "n_tokens", "cached")
