"""Sales deduplication.

The first row per key is found with an aggregation rather than a window, so heavily duplicated keys are reduced
map-side, before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, struct, when, xxhash64

from tillcast.functions.text import trim_to_null
from tillcast.operators.lookups import join_sparse_lookup
from tillcast.schema import SALES_COLUMNS


def group_by_text(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group for string or struct aggregates, which force a sort-based aggregation. Adds a ``_hash`` column.

    Ids often share a prefix, so a leading hash key lets the sort compare numbers instead of strings.
    """
    return df.groupBy(xxhash64(*keys).alias("_hash"), *keys)


def find_repeats(df: DataFrame, keys: Sequence[str], sort_key: Column) -> DataFrame:
    """Add ``copies``, the row count per key, and set ``repeat_of`` on duplicates to the first row's ``sort_key``.

    Rows whose last key column is null are never duplicates. Only the keys are shuffled to find duplicates, so ``df``
    is scanned again.
    """
    # Count null keys too, so that the join can handle their skew if there are many.
    key_stats = group_by_text(df, keys).agg(
        F.min(sort_key).alias("repeat_of"), count("*").alias("copies")
    )
    joined = join_sparse_lookup(
        df, key_stats.filter("copies > 1").drop("_hash"), keys, weight="copies"
    )
    return joined.withColumns(
        {
            "repeat_of": when(
                isnotnull(keys[-1]) & (col("repeat_of") != sort_key), col("repeat_of")
            ),
            "copies": expr(f"coalesce(nvl2({keys[-1]}, copies, NULL), 1)"),
        }
    )


def drop_duplicates_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key and add the key's row count as ``copies``. ``order_by`` must have no ties."""
    return (
        find_repeats(df, keys, struct(*order_by))
        .filter("repeat_of IS NULL")
        .drop("repeat_of")
    )


def with_trimmed_ids(df: DataFrame) -> DataFrame:
    """Trim ``transaction_id`` and convert blank ids to null."""
    return df.withColumn("transaction_id", trim_to_null("transaction_id"))


def with_row_digest(df: DataFrame) -> DataFrame:
    """Trim the ids of string-typed rows. Rows without an id get a ``digest`` of all cells, including ``other_cells``."""
    columns_sql = ", ".join(
        name
        for name in df.columns
        if name in ("source_file", *SALES_COLUMNS, "other_cells")
    )
    return with_trimmed_ids(
        df.selectExpr(
            "*",
            f"nvl2(transaction_id, NULL, sha2(to_json(struct({columns_sql})), 256)) AS digest",
        )
    )


def with_sale_key(df: DataFrame) -> DataFrame:
    """Add ``sale``, the deduplication key within a file, to the output of ``with_row_digest``.

    Files with ``has_transaction_id`` use the id, so their rows without one are never duplicates. All other files use
    the row digest.
    """
    return df.withColumn("sale", expr("if(has_transaction_id, transaction_id, digest)"))


def dedup_by_id(lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first line per transaction id by ``order_by``, and all lines without an id. Rescans ``lines``."""
    return drop_duplicates_by_key(
        with_trimmed_ids(lines), ["transaction_id"], order_by
    ).drop("copies")


def dedup_with_counts(lines: DataFrame, position_column: str) -> DataFrame:
    """Return each sale's first line by file name and position, with its ``copies`` and ``files`` counts."""
    trimmed = with_trimmed_ids(lines).select(
        position_column, "source_file", "transaction_id"
    )
    per_file = (
        trimmed.dropna(subset="transaction_id")
        .groupBy("transaction_id", "source_file")
        .agg(F.min(position_column).alias(position_column), count("*").alias("n"))
    )
    per_id = group_by_text(per_file, ["transaction_id"]).agg(
        F.min(struct("source_file", position_column)).alias("first"),
        F.sum("n").alias("copies"),
        count("*").alias("files"),
    )
    without_id = trimmed.filter("transaction_id IS NULL").selectExpr(
        "*", "1L AS copies", "1L AS files"
    )
    return without_id.unionByName(
        per_id.select("first.*", "transaction_id", "copies", "files")
    )
