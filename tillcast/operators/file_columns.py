"""File metadata derived from the sales columns present in each file.

Several rules distinguish a missing column from a missing value. The metadata they need is derived from the
``delivered`` array, which is read from the file's header or, for rows already loaded into a single table, inferred
from their values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, size

from tillcast.functions.columns import all_matching_conditions, first_matching_condition
from tillcast.operators.groups import FILE_KEYS, FileLookup
from tillcast.schema import IMPUTED_LABEL_COLUMNS, PRICE_COLUMNS, REQUIRED_COLUMNS

# Columns whose presence in a file changes how its rows are processed.
TRACKED_COLUMNS = ("transaction_id", "total_spent", *IMPUTED_LABEL_COLUMNS)


def _has_any_column(*columns: str) -> Column:
    return expr(" OR ".join(f"array_contains(delivered, '{name}')" for name in columns))


def missing_requirements() -> Column:
    """Return an array of the required forecast inputs missing from the file; empty if the file is usable."""
    missing_conditions = {name: ~_has_any_column(name) for name in REQUIRED_COLUMNS}
    return all_matching_conditions(
        missing_conditions
        | {"revenue_input": ~_has_any_column("total_spent", *PRICE_COLUMNS)}
    )


def file_metadata_columns() -> dict[str, Column]:
    """Return expressions for a file's ``refused`` flag, highest-priority price column and ``has_<column>`` flags."""
    return {
        "refused": size(missing_requirements()) > 0,
        "price_source": first_matching_condition(
            {name: _has_any_column(name) for name in PRICE_COLUMNS}
        ),
    } | {f"has_{name}": _has_any_column(name) for name in TRACKED_COLUMNS}


def describe_files(df: DataFrame, columns: Sequence[str] = ()) -> FileLookup:
    """Return each file's row count and its ``file_metadata_columns``, inferred from non-null values in ``columns``."""
    grouped = df.groupBy(*FILE_KEYS)
    if not columns:
        return FileLookup(grouped.agg(count("*").alias("rows_in")))
    present_columns_sql = ", ".join(
        f"if(count({name}) > 0, '{name}', '')" for name in columns
    )
    file_stats = grouped.agg(
        count("*").alias("rows_in"), expr(f"array({present_columns_sql}) AS delivered")
    )
    return FileLookup(file_stats.withColumns(file_metadata_columns()).drop("delivered"))


def with_file_metadata(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Join the file metadata from ``describe_files`` to each row."""
    return describe_files(df, columns).attach_to(df)
