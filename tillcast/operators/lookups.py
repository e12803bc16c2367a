"""Skew-aware joins of per-file, per-category or per-customer aggregates back to their source rows.

These lookup tables grow with the data, and a single key may account for a third of the rows. Each lookup is therefore
materialized and sized first. Small lookups are broadcast to avoid a shuffle. Large lookups use a salted shuffle join
that distributes each skewed key across as many tasks as it needs. For sparse lookups, a fixed-size Bloom filter keeps
most unmatched rows out of the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillcast.schema import POSITION_COLUMNS
from tillcast.sources.scratch import materialize, materialize_with_metrics

# Spark session config keys and their defaults.
BROADCAST_BYTES = ("spark.tillcast.broadcastBytes", str(64 * 1024 * 1024))
ROWS_PER_TASK = ("spark.tillcast.rowsPerTask", "1000000")

# Rows are counted per hash bucket of the join key. This covers every key and bounds the broadcast of skewed buckets.
KEY_SLOTS = 1 << 20
# Above this many keys, the Bloom filter's false positive rate exceeds 50% and no longer justifies a second scan.
MOST_FILTERED_KEYS = 40 * KEY_SLOTS


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def _slot(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(KEY_SLOTS)).alias("_slot")


def _align_key_types(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the lookup's join keys to their types in ``rows``, so that equal keys produce equal hashes."""
    return lookup.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches in ``lookup`` and definite non-matches.

    The Bloom filter has one 64-bit word per hash bucket, so the broadcast size is bounded by ``KEY_SLOTS``.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned({key_hash}, {shift}) & 63))"
        for shift in (52, 58)
    )
    bloom_filter = (
        _align_key_types(rows, lookup, keys)
        .groupBy(_slot(keys))
        .agg(expr(f"bit_or({bitmask}) AS _word"))
    )
    joined = rows.select("*", _slot(keys)).join(
        broadcast(materialize(bloom_filter, "key-filter")), "_slot", "left"
    )
    might_match = expr(f"(coalesce(_word, 0) & ({bitmask})) = ({bitmask})")
    return joined.filter(might_match).drop("_slot", "_word"), joined.filter(
        ~might_match
    ).drop("_slot", "_word")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Left-join ``lookup``, which has one row per key, salting skewed keys to distribute them across tasks.

    ``id_columns`` optionally names columns that uniquely identify a row. ``weight`` names a column of ``lookup`` with
    each key's precomputed row count, which avoids counting ``rows``.
    """
    rows_per_task = int(rows.sparkSession.conf.get(*ROWS_PER_TASK))
    lookup = _align_key_types(rows, lookup, keys)
    bucket = _slot(keys)
    count_source, row_count = (lookup, F.sum(weight)) if weight else (rows, count("*"))
    task_counts = count_source.groupBy(bucket).agg(
        ceil(row_count / rows_per_task).alias("_tasks")
    )
    skewed_buckets = materialize(
        task_counts.filter("_tasks > 1").repartition(1), "heavy-keys"
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = (
            df.select("*", bucket)
            .join(broadcast(skewed_buckets), "_slot", "left")
            .fillna({"_tasks": 1})
        )
        return joined.withColumn("_salt", salt).drop("_slot", "_tasks")

    # Salts must be deterministic: a retried task must send each row to the same partition, regardless of read order.
    if id_columns:
        seeded_rows = rows.withColumn("_salt", xxhash64(*id_columns))
    else:
        sorted_rows = rows.withColumn("_salt", xxhash64("*")).sortWithinPartitions(
            "_salt"
        )
        seeded_rows = sorted_rows.withColumn("_salt", monotonically_increasing_id())
    salted_rows = add_salt(seeded_rows, pmod("_salt", "_tasks"))
    replicated_lookup = add_salt(lookup, explode(expr("sequence(0, _tasks - 1)")))
    return null_safe_join(
        salted_rows, replicated_lookup.hint("merge"), [*keys, "_salt"], "left"
    ).drop("_salt")


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression that estimates a row's in-memory size in bytes, erring on the high side."""
    size_exprs = [str(16 * (len(schema) + 1))]
    for field in schema:
        field_path = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({field_path}), 0)")
        elif isinstance(field.dataType, StructType):
            size_exprs.append(_row_size_sql(field.dataType, f"{field_path}."))
        elif isinstance(field.dataType, (ArrayType, MapType)):
            size_exprs.append(f"4L * coalesce(octet_length(string({field_path})), 0)")
    return " + ".join(size_exprs)


class Lookup:
    """A materialized lookup table with one row per key. ``measured`` holds its size and any extra SQL aggregates."""

    def __init__(self, table: DataFrame, keys: Sequence[str], **metrics: str):
        size_sql = f"coalesce(sum({_row_size_sql(table.schema)}), 0)"
        self.keys = list(keys)
        self.table, self.measured = materialize_with_metrics(
            table, "lookup", size_in_bytes=size_sql, **metrics
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self.measured["size_in_bytes"] <= int(
            self.table.sparkSession.conf.get(*BROADCAST_BYTES)
        )

    def attach_to(
        self, rows: DataFrame, reused: bool = False, weight: str | None = None
    ) -> DataFrame:
        """Left-join the lookup to ``rows`` using null-safe key equality.

        If ``reused`` is set and the join needs a shuffle, the result is materialized so the shuffle runs only once.
        See ``salted_join`` for ``weight``.
        """
        if self.is_small:
            return null_safe_join(rows, broadcast(self.table), self.keys, "left")
        id_columns = [name for name in POSITION_COLUMNS if name in rows.columns]
        joined = salted_join(rows, self.table, self.keys, id_columns, weight)
        return materialize(joined, "joined") if reused else joined


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    reused: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Left-join ``lookup``, which has one row per key, to ``rows``. The lookup is materialized eagerly."""
    return Lookup(lookup, keys).attach_to(rows, reused, weight)


def join_sparse_lookup(
    rows: DataFrame, sparse_table: DataFrame, keys: Sequence[str], weight: str
) -> DataFrame:
    """Left-join a lookup that matches few rows. Equivalent to ``join_lookup`` with ``reused=True``.

    If the lookup is too large to broadcast, only possible matches are shuffled and materialized. The remaining rows
    are rescanned from the source, so ``rows`` should already be materialized.
    """
    lookup = Lookup(sparse_table, keys, n_keys="count(*)")
    if lookup.is_small or lookup.measured["n_keys"] > MOST_FILTERED_KEYS:
        return lookup.attach_to(rows, reused=True, weight=weight)
    candidates, unmatched = split_by_bloom_filter(rows, lookup.table, keys)
    return lookup.attach_to(candidates, reused=True, weight=weight).unionByName(
        unmatched, allowMissingColumns=True
    )
