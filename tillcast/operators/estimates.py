"""Single-pass approximations of the cleaning statistics, using fixed-size sketches merged before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from tillcast.functions.text import trim
from tillcast.operators.groups import FILE_KEYS, FILE_CATEGORY_KEYS
from tillcast.operators.lookups import join_lookup
from tillcast.operators.repair import IQR_MULTIPLIER
from tillcast.operators.scopes import with_overall_scope
from tillcast.schema import MEASURE_COLUMNS

# Approximate quantiles have a relative rank error of at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2^14 registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14


def _approx_quantiles_by_column(
    lines: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the exact count (``n_values``) and approximate quantiles (``estimates``) per key and ``column_name``."""
    percentile_args = f"array({', '.join(f'{probability}D' for probability in probabilities)}), {QUANTILE_ACCURACY}"
    stats_sql = ", ".join(
        f"('{name}' AS column_name, count({name}) AS n_values, approx_percentile({name}, {percentile_args}) AS estimates)"
        for name in MEASURE_COLUMNS
    )
    return (
        lines.groupBy(*keys)
        .agg(expr(f"array({stats_sql}) AS figures"))
        .select(*keys, inline("figures"))
    )


def approx_fences(lines: DataFrame) -> DataFrame:
    """Estimate the quartiles, median and IQR capping bounds per file, category and column."""
    stats = _approx_quantiles_by_column(
        lines, FILE_CATEGORY_KEYS, [0.25, 0.5, 0.75]
    ).filter("n_values > 0")
    quartiles = stats.selectExpr(
        "*", "estimates[0] AS q1", "estimates[1] AS median", "estimates[2] AS q3"
    )
    return quartiles.drop("estimates").withColumns(
        {
            "lower_bound": expr(
                f"if(q3 > q1, q1 - {IQR_MULTIPLIER}D * (q3 - q1), NULL)"
            ),
            "upper_bound": expr(
                f"if(q3 > q1, q3 + {IQR_MULTIPLIER}D * (q3 - q1), NULL)"
            ),
        }
    )


def approx_fill_values(lines: DataFrame, position_column: str) -> DataFrame:
    """Estimate a fill value for each missing quantity or price: its file and category median, else its file median."""
    join_keys = [*FILE_CATEGORY_KEYS, "column_name"]
    file_medians = _approx_quantiles_by_column(lines, FILE_KEYS, [0.5]).filter(
        "n_values > 0"
    )
    file_medians = file_medians.withColumnsRenamed(
        {"n_values": "file_values", "estimates": "file_estimates"}
    )
    fill_values = (
        _approx_quantiles_by_column(lines, FILE_CATEGORY_KEYS, [0.5])
        .join(file_medians, [*FILE_KEYS, "column_name"])
        .selectExpr(
            *join_keys,
            "if(n_values > 0, 'category', 'file') AS basis",
            "if(n_values > 0, n_values, file_values) AS n_values",
            "coalesce(estimates, file_estimates)[0] AS fill_value",
        )
    )
    unpivoted = lines.unpivot(
        [position_column, *FILE_CATEGORY_KEYS],
        list(MEASURE_COLUMNS),
        "column_name",
        "value",
    )
    imputed = join_lookup(
        unpivoted.filter("value IS NULL"), fill_values, join_keys
    ).dropna(subset="basis")
    return imputed.select(
        position_column, "column_name", "basis", "n_values", "fill_value"
    )


def _hll_sketch(column: Column) -> Column:
    """Aggregate a column into a HyperLogLog sketch, ignoring nulls and empty strings."""
    return hll_sketch_agg(column, SKETCH_BITS)


def approx_distinct_counts(lines: DataFrame) -> DataFrame:
    """Estimate the number of distinct customers, transaction ids and categories, per file and overall."""
    sketch_inputs = {
        "customers": concat(lit("#"), "customer_id"),
        "transaction_ids": trim("transaction_id"),
        "categories": trim("category"),
    }
    sketches = lines.groupBy("source_file").agg(
        count("*").alias("n_lines"),
        *(_hll_sketch(column).alias(name) for name, column in sketch_inputs.items()),
    )
    return (
        with_overall_scope(sketches, "source_file", "file")
        .groupBy("scope", "source_file")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
