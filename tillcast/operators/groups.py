"""Skew-aware operations that add per-file or per-group statistics to each row.

Most files fit in one task. Their rows are shuffled once, and all statistics are then computed with window functions.
Larger files stay distributed, and their statistics are derived from value counts and joined back. Rules are written
once against the ``Groups`` interface, and ``FileLookup.run`` chooses the strategy for each file.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from tillcast.operators.dedup import find_repeats
from tillcast.operators.lookups import (
    ROWS_PER_TASK,
    Lookup,
    join_lookup,
    null_safe_join,
)
from tillcast.operators.ranking import count_values, exact_quantiles, pivot_column_stats
from tillcast.session import get_shuffle_partitions
from tillcast.sources.scratch import materialize

FILE_KEYS = ("source_file",)
FILE_CATEGORY_KEYS = ("source_file", "category")
QUARTILES = {"q1": 0.25, "q3": 0.75}

# Up to this many rows, a single task is faster than launching extra passes, regardless of skew.
SPLIT_THRESHOLD_ROWS = 100_000
# A file with less than 1/MAX_LARGE_FILES of all rows is never treated as large, which caps the number of large files.
MAX_LARGE_FILES = 100_000


class Groups(ABC):
    """Operations on rows grouped by ``keys``. The first key is always ``source_file``."""

    @abstractmethod
    def gather(self, df: DataFrame) -> DataFrame:
        """Prepare a DataFrame that is expensive to compute for reuse across the other operations."""

    @abstractmethod
    def aggregate(
        self, df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add the named aggregates of each row's group."""

    @abstractmethod
    def quantiles(
        self,
        df: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        probabilities: Mapping[str, float],
    ) -> DataFrame:
        """Add each group's exact, linearly interpolated quantiles as ``<column>_<label>``.

        ``probabilities`` maps each label to its quantile probability.
        """

    @abstractmethod
    def fills(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_fill``, the file and category median with the file median as fallback, and the ``QUARTILES``
        per file and category after imputing nulls with that value."""

    @abstractmethod
    def find_repeats(
        self, df: DataFrame, keys: Sequence[str], position_column: str
    ) -> DataFrame:
        """Add ``copies``, the row count per group, and set ``repeat_of`` on duplicates to the first row's position.

        Rows whose last key column is null are never duplicates.
        """


class SmallGroups(Groups):
    """Window-based implementation for files that fit in one task."""

    def gather(self, df: DataFrame) -> DataFrame:
        return df.repartition(*FILE_KEYS)

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        group_window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: expr.over(group_window) for name, expr in aggregates.items()}
        )

    def quantiles(
        self,
        df: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        probabilities: Mapping[str, float],
    ) -> DataFrame:
        return self._quantiles(
            df, keys, {name: name for name in columns}, probabilities
        )

    def _quantiles(
        self,
        df: DataFrame,
        keys: Sequence[str],
        column_exprs: Mapping[str, str],
        probabilities: Mapping[str, float],
    ) -> DataFrame:
        probabilities_sql = ", ".join(
            f"{probability}D" for probability in probabilities.values()
        )
        aggregates = {
            f"_of_{name}": F.expr(f"percentile({sql}, array({probabilities_sql}))")
            for name, sql in column_exprs.items()
        }
        quantile_exprs = (
            f"_of_{name}[{index}] AS {name}_{label}"
            for name in column_exprs
            for index, label in enumerate(probabilities)
        )
        return (
            self.aggregate(df, keys, aggregates)
            .selectExpr("*", *quantile_exprs)
            .drop(*aggregates)
        )

    def fills(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        medians = self.quantiles(df, FILE_KEYS, columns, {"file_median": 0.5})
        medians = self.quantiles(
            medians, FILE_CATEGORY_KEYS, columns, {"median": 0.5}
        ).selectExpr(
            *df.columns,
            *(
                f"coalesce({name}_median, {name}_file_median) AS {name}_fill"
                for name in columns
            ),
        )
        imputed_exprs = {name: f"coalesce({name}, {name}_fill)" for name in columns}
        return self._quantiles(medians, FILE_CATEGORY_KEYS, imputed_exprs, QUARTILES)

    def find_repeats(
        self, df: DataFrame, keys: Sequence[str], position_column: str
    ) -> DataFrame:
        return self.aggregate(
            df, keys, {"repeat_of": F.min(position_column), "copies": count(keys[-1])}
        ).withColumns(
            {
                "repeat_of": F.expr(
                    f"if(copies > 1 AND repeat_of < {position_column}, repeat_of, NULL)"
                ),
                "copies": F.expr("greatest(copies, 1)"),
            }
        )


class LargeGroups(Groups):
    """Aggregate-and-join implementation for files of any size. A group never has to fit in one partition.

    Set ``few_files`` only if a table with one row per file is small enough to broadcast.
    """

    def __init__(self, few_files: bool = False):
        self._few_files = few_files

    def gather(self, df: DataFrame) -> DataFrame:
        return materialize(df, "large-files")

    def aggregate(
        self, df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        stats = df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        if self._few_files and tuple(keys) == FILE_KEYS:
            return null_safe_join(
                df, broadcast(materialize(stats, "file-figures")), keys, "left"
            )
        return join_lookup(df, stats, keys, reused=True)

    def _attach_figures(
        self,
        df: DataFrame,
        value_counts: DataFrame,
        stats: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
    ) -> DataFrame:
        """Join per-column statistics back to ``df``, reusing their value counts to identify skewed groups."""
        stat_names = [
            name
            for name in stats.columns
            if name not in (*keys, "column_name", "n_values")
        ]
        row_counts = value_counts.filter(col("column_name") == columns[0]).select(
            *keys, "n"
        )
        stats_and_counts = stats.unionByName(row_counts, allowMissingColumns=True)
        lookup = pivot_column_stats(
            stats_and_counts, keys, columns, stat_names, F.sum("n").alias("_rows")
        )
        return join_lookup(df, lookup, keys, reused=True, weight="_rows").drop("_rows")

    def quantiles(
        self,
        df: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        probabilities: Mapping[str, float],
    ) -> DataFrame:
        value_counts = materialize(count_values(df, keys, columns), "value-counts")
        return self._attach_figures(
            df,
            value_counts,
            exact_quantiles(value_counts, [*keys, "column_name"], probabilities),
            keys,
            columns,
        )

    def fills(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        file_keys = [*FILE_KEYS, "column_name"]
        category_keys = [*FILE_CATEGORY_KEYS, "column_name"]
        value_counts = materialize(
            count_values(df, FILE_CATEGORY_KEYS, columns), "value-counts"
        )
        scoped_counts = value_counts.selectExpr(
            "*", "explode(array(true, false)) AS whole_file"
        )
        scoped_counts = scoped_counts.withColumn(
            "category", F.expr("if(whole_file, NULL, category)")
        )
        medians = materialize(
            exact_quantiles(
                scoped_counts, [*category_keys, "whole_file"], {"median": 0.5}
            ),
            "medians",
        )
        null_counts = null_safe_join(
            value_counts.filter("value IS NULL"),
            medians.filter("NOT whole_file"),
            category_keys,
            "left",
        )
        null_counts = null_safe_join(
            null_counts,
            medians.filter("whole_file").selectExpr(
                *file_keys, "median AS file_median"
            ),
            file_keys,
        )
        fill_values = materialize(
            null_counts.selectExpr(
                *category_keys, "coalesce(median, file_median) AS value", "n"
            ),
            "fills",
        )
        stats = exact_quantiles(
            value_counts.unionByName(fill_values), category_keys, QUARTILES
        ).unionByName(
            fill_values.selectExpr(*category_keys, "value AS fill"),
            allowMissingColumns=True,
        )
        return self._attach_figures(
            df, value_counts, stats, FILE_CATEGORY_KEYS, columns
        )

    def find_repeats(
        self, df: DataFrame, keys: Sequence[str], position_column: str
    ) -> DataFrame:
        return find_repeats(df, keys, col(position_column))


Rule = Callable[[DataFrame, Groups], DataFrame]


class FileLookup(Lookup):
    """A lookup with one row per ``source_file``, containing at least the file's row count, ``rows_in``."""

    def __init__(self, table: DataFrame, **metrics: str):
        size_metrics = {
            "all_rows": "coalesce(sum(rows_in), 0)",
            "most_rows": "coalesce(max(rows_in), 0)",
        }
        super().__init__(table, FILE_KEYS, **size_metrics, **metrics)

    def attach_to(
        self, df: DataFrame, reused: bool = False, weight: str = "rows_in"
    ) -> DataFrame:
        return super().attach_to(df, reused, weight)

    def run(self, rule: Rule, df: DataFrame) -> DataFrame:
        """Join this lookup to ``df`` and apply a rule that processes each file independently.

        A file is large if it exceeds the average partition size or the per-task row limit. Few files qualify, so their
        lookup rows are broadcast. The remaining files are joined in the same shuffle that partitions them by file.
        """
        spark = df.sparkSession
        join_keys = list(FILE_KEYS)
        rows_per_partition = self.measured["all_rows"] // get_shuffle_partitions(spark)
        threshold = min(
            max(rows_per_partition, SPLIT_THRESHOLD_ROWS),
            int(spark.conf.get(*ROWS_PER_TASK)),
        )
        threshold = max(threshold, self.measured["all_rows"] // MAX_LARGE_FILES)
        all_files = broadcast(self.table) if self.is_small else self.table.hint("merge")
        if self.measured["most_rows"] <= threshold:
            return rule(df.join(all_files, join_keys), SmallGroups())
        large_files = broadcast(self.table.filter(f"rows_in > {threshold}"))
        # Spark pushes these two joins down below the expensive operations in ``df``.
        small_file_rows, large_file_rows = (
            df.join(large_files, join_keys, how) for how in ("left_anti", "left_semi")
        )
        small_file_result = rule(
            small_file_rows.join(all_files, join_keys), SmallGroups()
        )
        return small_file_result.unionByName(
            rule(
                large_file_rows.join(large_files, join_keys),
                LargeGroups(few_files=True),
            )
        )
