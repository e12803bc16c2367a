"""DataFrame utilities shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, max_by

from tillcast.functions.columns import compute_once
from tillcast.session import setting
from tillcast.sources.scratch import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_and_clean_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and delete its upstream shuffle files from the executors."""
    with setting(df.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, label)


def _other_columns(df: DataFrame, names: Sequence[str]) -> list[Column]:
    return [
        df["`" + name.replace("`", "``") + "`"]
        for name in df.columns
        if name.lower() not in names
    ]


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named fields of an expensive struct as columns, evaluating it once regardless of downstream use."""
    return df.select(
        *_other_columns(df, names),
        compute_once(**{name: struct[name] for name in names}),
    )


def left_join_columns(
    df: DataFrame, other: DataFrame, condition: Column, *names: str
) -> DataFrame:
    """Left-join the named columns of ``other``, replacing columns of the same name. No other names can collide."""
    joined_df = df.join(other.hint("shuffle_hash"), condition, "left")
    return joined_df.select(
        *_other_columns(df, names), *(other[name] for name in names)
    )


def assign_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    id_col: str,
    capacity: int,
    clique_col: str | None = None,
) -> DataFrame:
    """Assign rows to size-bounded tiles so that each pair within a bucket is compared in exactly one tile.

    Buckets larger than ``capacity`` are hash-partitioned on ``id_col`` into parts of about that size. Tile (``low``,
    ``high``) contains either two parts to compare against each other, or one part to compare with itself. ``part``
    identifies the part a row belongs to. A bucket within capacity is the single tile (0, 0).

    Rows with the same non-null ``clique_col`` value need no comparison. Pairs within an oversized bucket's largest
    clique are always skipped.
    """
    if clique_col:
        sizes = df.groupBy(*bucket_cols, clique_col).agg(
            count("*").alias("n"), count(clique_col).alias("tight")
        )
        sizes = sizes.groupBy(*bucket_cols).agg(
            F.sum("n"), F.max("tight"), max_by(clique_col, "tight")
        )
    else:
        sizes = df.groupBy(*bucket_cols).agg(count("*"), lit(0), expr("int(NULL)"))
        clique_col = "NULL"
    oversized_df = (
        sizes.toDF(*bucket_cols, "size", "tight", "largest")
        .filter(col("size") > capacity)
        .selectExpr(
            *bucket_cols,
            "largest",
            f"int(ceil((size - tight) / {capacity})) AS loose_parts",
            f"int(ceil(tight / {capacity})) AS clique_parts",
        )
    )
    joined_df = df.join(
        checkpoint_and_clean_shuffles(oversized_df.hint("rebalance"), "crowded"),
        list(bucket_cols),
        "left",
    )
    replicated_df = (
        joined_df.fillna({"loose_parts": 1, "clique_parts": 0})
        .filter("loose_parts > 0")
        .selectExpr(
            *df.columns,
            f"if({clique_col} = largest, loose_parts + pmod(hash({id_col}), clique_parts), "
            f"pmod(hash({id_col}), loose_parts)) AS part",
            f"explode(sequence(0, loose_parts + if({clique_col} = largest, 0, clique_parts) - 1)) AS other",
        )
    )
    return replicated_df.withColumns(
        {"low": least("part", "other"), "high": greatest("part", "other")}
    ).drop("other")
