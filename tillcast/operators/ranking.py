"""Exact quantiles, ranks and row numbers without shuffling a whole group to a single task.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory, and a window sorts a whole group in
one task. Here values are counted first and then bucketed into narrow ranges. Only the bucket sizes are combined per
group; the values themselves are sorted within each bucket.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillcast.operators.lookups import null_safe_join
from tillcast.sources.scratch import materialize

# Each bucket has a relative width of about 0.14%, giving about two million buckets across all doubles.
RANGES_PER_DOUBLING = 512
_SMALLEST_EXPONENT = -1075


def count_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count the occurrences (``n``) of each ``value``, including null, per key and ``column_name``."""
    # Unlike with ``unpivot``, Spark reuses this step across the plan branches that read it.
    structs_sql = ", ".join(
        f"('{name}' AS column_name, {name} AS value)" for name in columns
    )
    unpivoted = df.selectExpr(*keys, f"inline(array({structs_sql}))")
    return unpivoted.groupBy(*keys, "column_name", "value").agg(count("*").alias("n"))


def _with_value_range(counts: DataFrame) -> DataFrame:
    # NaN sorts above all numbers, and zero has no logarithm.
    magnitude = f"floor((log2(nanvl(abs(value), double('inf'))) - {_SMALLEST_EXPONENT}) * {RANGES_PER_DOUBLING})"
    value_range = expr(f"coalesce(if(value < 0, -1, 1) * {magnitude}, 0)")
    return counts.filter("value IS NOT NULL").withColumn("value_range", value_range)


def _compute_range_sizes(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    cumulative_window = Window.partitionBy(*keys).orderBy("value_range")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bucketed.groupBy(*keys, "value_range")
        .agg(F.sum("n").alias("in_range"))
        .withColumns(
            {
                "before_range": F.sum("in_range").over(cumulative_window)
                - col("in_range"),
                "n_values": F.sum("in_range").over(group_window),
            }
        )
    )


def _with_smaller_counts(
    bucketed: DataFrame, bucket_sizes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    bucket_window = Window.partitionBy(*keys, "value_range").orderBy("value")
    running_count = F.sum("n").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = null_safe_join(bucketed, bucket_sizes, [*keys, "value_range"])
    return joined.select(
        *keys,
        "value",
        "n_values",
        (expr("before_range - n") + running_count).alias("n_smaller"),
    )


def count_smaller(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each distinct ``value``, count how many of its group's ``n_values`` are smaller (``n_smaller``)."""
    bucketed = _with_value_range(counts)
    return _with_smaller_counts(bucketed, _compute_range_sizes(bucketed, keys), keys)


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values`` and a linearly interpolated quantile for each named probability, per key of ``counts``.

    Null values are ignored, and a value's count may be split across several rows.
    """
    positions = {
        name: f"({probability}D * (n_values - 1))"
        for name, probability in probabilities.items()
    }
    contains_quantile = " OR ".join(
        f"(ceil({pos}) >= before_range AND floor({pos}) < before_range + in_range)"
        for pos in positions.values()
    )

    def interpolate(pos: str) -> Column:
        low, high = (
            f"max(value) FILTER (WHERE n_smaller <= {round_fn}({pos}))"
            for round_fn in ("floor", "ceil")
        )
        return expr(
            f"if({low} = {high}, {low}, (ceil({pos}) - {pos}) * {low} + ({pos} - floor({pos})) * {high})"
        )

    bucketed = _with_value_range(counts)
    candidates = _with_smaller_counts(
        bucketed, _compute_range_sizes(bucketed, keys).filter(contains_quantile), keys
    )
    return candidates.groupBy(*keys, "n_values").agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )


def quantile_columns(
    counts: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles from ``count_values`` output as ``<column>_<name>`` columns, one row per key."""
    return pivot_column_stats(
        exact_quantiles(counts, [*keys, "column_name"], probabilities),
        keys,
        columns,
        probabilities,
    )


def pivot_column_stats(
    stats: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    stat_names: Iterable[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot on ``column_name`` to get one row per key, with each statistic in a ``<column>_<name>`` column."""
    pivot_aggs = (
        expr(f"max({name}) FILTER (WHERE column_name = '{column}') AS {column}_{name}")
        for column in columns
        for name in stat_names
    )
    return stats.groupBy(*keys).agg(*pivot_aggs, *extra_aggs)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, which must have no ties.

    Rows are numbered within each sorted partition, then offset by the row counts of the preceding partitions.
    """
    id_columns = {
        "_part": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(id_columns),
        "sorted",
    )
    # Collects only one row per partition to the driver.
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(count("*"), F.max("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    running_count = 0
    for partition_id, row_count, max_id in partition_stats:
        running_count += row_count
        offsets[partition_id] = running_count - max_id
    return sorted_df.selectExpr(
        *df.columns,
        f"_serial + from_json('{offsets}', 'array<bigint>')[_part] AS {output_column}",
    )
