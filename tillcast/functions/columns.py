"""Helpers for resolving, selecting and computing columns."""

from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def first_matching_condition(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none match."""
    return coalesce(
        *(when(condition, name) for name, condition in conditions.items()),
        lit(otherwise),
    )


def all_matching_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as an array, in the given order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def select_column_by_name(selector_col: str, candidate_cols: Iterable[str]) -> Column:
    """For each row, return the value of the candidate column named in ``selector_col``."""
    when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in candidate_cols)
    return expr(f"CASE {selector_col} {when_clauses} END")


def compute_once(**columns: Column) -> Column:
    """Wrap expensive columns for a ``select`` so Spark does not re-evaluate them in every downstream filter."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def make_distinct_text_udf(
    func: Callable[[str], object], return_type: pa.DataType
) -> Callable[[ColumnOrName], Column]:
    """Build an Arrow UDF that calls ``func`` once per distinct string in each batch. Nulls are preserved."""

    @arrow_udf(from_arrow_type(return_type))
    def map_distinct_values(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        return pa.array(
            [func(text) for text in encoded.dictionary.to_pylist()], return_type
        ).take(encoded.indices)

    return map_distinct_values
