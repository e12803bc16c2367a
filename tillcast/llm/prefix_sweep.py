"""Match keys to their prefixes with a sort-merge range join, using only DataFrame operations.

Each prefix defines an interval of keys, and any two such intervals are nested or disjoint. A sweep line scans keys
and interval endpoints in sorted order, tracking open intervals on a stack. The stack is implemented with window
functions: its height is a running sum, and its n-th slot is the last interval pushed at height n.

The sweep is parallelised in two ways. Large prefix sets are range-partitioned, with each interval replicated to every
range it overlaps. Ranges with many keys are salted into buckets (``lane``), each with a copy of the range's intervals.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    desc,
    explode,
    expr,
    get,
    last,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillcast.session import get_shuffle_partitions

# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key that starts with the prefix.
UPPER_BOUND_SENTINEL = b"\xff"
PUSH, LOOK, POP = 1, 0, -1
# Caps the list of range boundaries embedded in the query plan. Beyond this, more prefixes produce larger ranges.
MAX_RANGES = 4096


def _find_range_index(key: Column, boundaries: list[bytes]) -> Column:
    """Count the sorted boundaries that are less than or equal to ``key``, using binary search."""
    if not boundaries:
        return lit(0)
    strides = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    boundary_array = lit(boundaries)
    return aggregate(
        strides,
        lit(0),
        lambda idx, stride: when(
            get(boundary_array, idx + stride - 1) <= key, idx + stride
        ).otherwise(idx),
    )


def _build_interval_endpoints(
    prefixes: DataFrame, boundaries: list[bytes]
) -> DataFrame:
    intervals = prefixes.select("entry", col("prefix").cast("binary").alias("low"))
    intervals = intervals.withColumn("high", concat("low", lit(UPPER_BOUND_SENTINEL)))
    range_ids = sequence(
        _find_range_index(col("low"), boundaries),
        _find_range_index(col("high"), boundaries),
    )
    return intervals.withColumn("range", explode(range_ids)).selectExpr(
        "range", "entry", f"stack(2, low, {PUSH}, high, {POP}) AS (key, step)"
    )


def _allocate_range_partitions(keys: DataFrame, n_ranges: int) -> Column:
    """Return the number of shuffle partitions allocated to each range, proportional to its share of the keys."""
    counts = dict(keys.groupBy("range").count().collect()) if n_ranges > 1 else {}
    partitions_per_key = get_shuffle_partitions(keys.sparkSession) / max(
        sum(counts.values()), n_ranges
    )
    return get(
        lit([ceil(partitions_per_key * counts.get(idx, 1)) for idx in range(n_ranges)]),
        col("range"),
    )


def with_matching_prefixes(
    df: DataFrame, key: Column, salt: Column, prefixes: DataFrame, range_size: int
) -> DataFrame:
    """Add ``stack``: the ``entry`` of every ``prefix`` that the row's key starts with, shortest first.

    ``prefixes`` must be distinct and is scanned several times. ``salt`` is any hash that distinguishes rows with the
    same key. Rows with a null key get an empty stack.
    """
    n_ranges = min(MAX_RANGES, ceil(prefixes.count() / range_size))
    shuffled_prefixes = prefixes.select(col("prefix").cast("binary")).orderBy(
        xxhash64("prefix")
    )
    boundaries = (
        sorted(bytes(row[0]) for row in shuffled_prefixes.take(n_ranges - 1))
        if n_ranges > 1
        else []
    )

    def build_running_window(*partition_cols: str) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy("key", desc("step"))
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    endpoints = _build_interval_endpoints(prefixes, boundaries)
    max_height = (
        endpoints.select(
            F.sum("step").over(build_running_window("range")).alias("height")
        )
        .agg(F.max("height"))
        .first()[0]
        or 1
    )

    keys = df.withColumns({"key": key.cast("binary"), "step": lit(LOOK)})
    keys = keys.withColumn("range", _find_range_index(col("key"), boundaries))
    n_buckets = _allocate_range_partitions(keys, len(boundaries) + 1)
    events = keys.withColumn("lane", pmod(salt, n_buckets).cast("int")).unionByName(
        endpoints.withColumn("lane", explode(sequence(lit(0), n_buckets - 1))),
        allowMissingColumns=True,
    )
    sweep_window = build_running_window("range", "lane")
    slots = [
        last(
            expr(f"if(step = {PUSH} AND height = {height}, entry, NULL)"),
            ignorenulls=True,
        ).over(sweep_window)
        for height in range(1, max_height + 1)
    ]
    stacks = events.withColumn("height", F.sum("step").over(sweep_window)).withColumn(
        "slots", array(*slots)
    )
    return stacks.filter(col("step") == LOOK).selectExpr(
        *df.columns, "slice(slots, 1, int(height)) AS stack"
    )
