"""Mapping of sales file headers to canonical columns.

All files are processed in one query plan, as ``(file_name, header)`` rows, regardless of the number of layouts.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    from_json,
    isnotnull,
    lit,
    posexplode_outer,
    row_number,
    try_element_at,
    when,
)

from tillcast.functions.columns import (
    ColumnOrName,
    compute_once,
    first_matching_condition,
)
from tillcast.functions.names import find_closest_spelling, normal_name
from tillcast.operators.lookups import join_lookup
from tillcast.schema import SALES_COLUMNS, require_columns
from tillcast.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Minimum similarity for accepting a fuzzy header match.
MIN_SIMILARITY = 0.82


@dataclass(frozen=True)
class Aliases:
    """Manually maintained header aliases, normalised. The list does not grow with sales and is sent to every task."""

    columns: dict[str, str]
    canonical_names: frozenset[str]
    contested: dict[str, list[str]]
    min_similarity: float = MIN_SIMILARITY

    @classmethod
    def load(cls, table: DataFrame, min_similarity: float = MIN_SIMILARITY) -> Aliases:
        """Load a table of ``alias_id``, ``alias_name`` and ``canonical_name``, keeping the highest id per alias."""
        require_columns(
            table, ("alias_id", "alias_name", "canonical_name"), "the alias list"
        )
        normalised = table.select(
            col("alias_id").cast("bigint"), normal_name("alias_name"), "canonical_name"
        )
        rows = normalised.collect()
        columns_by_alias = defaultdict(list)
        for _, alias, column in sorted(rows):
            columns_by_alias[alias].append(column)
        conflicts = {
            alias: columns
            for alias, columns in columns_by_alias.items()
            if len(set(columns)) > 1
        }
        for alias, columns in conflicts.items():
            log.warning(
                "alias '%s' is claimed by %s; using %s",
                alias,
                " and ".join(columns),
                columns[-1],
            )
        canonical_names = frozenset(row.canonical_name for row in rows)
        return cls(
            {alias: candidates[-1] for alias, candidates in columns_by_alias.items()},
            canonical_names,
            conflicts,
            min_similarity,
        )

    def column_for(self, alias: ColumnOrName) -> Column:
        """Return the canonical column name for a normalised alias, or null if the alias is unknown."""
        return try_element_at(
            from_json(lit(json.dumps(self.columns)), "map<string,string>"), alias
        )


def _explode_header_cells(files: DataFrame, aliases: Aliases) -> DataFrame:
    """Explode headers to one row per cell. ``listed_as`` holds the exact match type, or null for unknown names.

    A file without a header gets one row with a null ``position``.
    """
    cells = files.select(
        "file_name", posexplode_outer("header").alias("index", "header_name")
    )
    exact_match_type = first_matching_condition(
        {
            "none": expr("normal_name = ''"),
            "canonical": col("normal_name").isin(*sorted(aliases.canonical_names)),
            "alias": isnotnull(aliases.column_for("normal_name")),
        }
    )
    normalised_name = compute_once(normal_name=normal_name("header_name"))
    normalised_cells = cells.select(
        "file_name", expr("index + 1 AS position"), "header_name", normalised_name
    )
    return normalised_cells.withColumn("listed_as", exact_match_type)


def _with_closest_alias(
    headers: DataFrame, name: Column, aliases: Aliases
) -> DataFrame:
    return headers.withColumn(
        "closest", find_closest_spelling(name, list(aliases.columns))
    ).select(
        *headers.columns,
        expr("closest.spelling AS best_alias"),
        aliases.column_for("closest.spelling").alias("canonical_name"),
        "closest.similarity",
        expr(
            f"coalesce(closest.similarity >= {aliases.min_similarity}D, false) AS accepted"
        ),
    )


def suggest_aliases(files: DataFrame, aliases: Aliases) -> DataFrame:
    """Return each unknown header name with the number of files using it and its closest alias."""
    unknown_headers = _explode_header_cells(files, aliases).filter("listed_as IS NULL")
    header_counts = unknown_headers.groupBy("normal_name").agg(
        count_distinct("file_name").alias("files")
    )
    return _with_closest_alias(header_counts, col("normal_name"), aliases)


def map_headers(files: DataFrame, aliases: Aliases) -> DataFrame:
    """Map each header cell by canonical name, alias or fuzzy match, and select one cell per file and column.

    If several cells in a file match the same column, the canonical name takes precedence, then the leftmost cell. Only
    selected cells are ``renamed``; the others keep their header as ``output_name``. Files without a header are included
    with a null ``position``.
    """
    unknown_name = expr("if(listed_as IS NULL, normal_name, NULL)")
    matched = _with_closest_alias(
        _explode_header_cells(files, aliases), unknown_name, aliases
    ).withColumns(
        {
            "match_kind": expr("coalesce(listed_as, if(accepted, 'fuzzy', 'none'))"),
            "canonical_name": when(expr("listed_as = 'canonical'"), col("normal_name"))
            .when(expr("listed_as = 'alias'"), aliases.column_for("normal_name"))
            .when(col("accepted"), col("canonical_name")),
        }
    )
    priority_window = Window.partitionBy("file_name", "canonical_name").orderBy(
        expr("match_kind != 'canonical'"), "position"
    )
    resolved = matched.withColumn(
        "renamed",
        isnotnull("canonical_name") & (row_number().over(priority_window) == 1),
    )
    return resolved.select(
        "file_name",
        "position",
        "header_name",
        "normal_name",
        "match_kind",
        "canonical_name",
        "renamed",
        expr("if(renamed, canonical_name, header_name) AS output_name"),
    )


def standardize_columns(df: DataFrame, aliases: Aliases) -> DataFrame:
    """Rename the columns of an existing DataFrame using the rules of ``map_headers``."""
    files = df.sparkSession.sql("SELECT 'table' AS file_name").withColumn(
        "header", lit(df.columns)
    )
    output_names = dict(
        map_headers(files, aliases).select("position", "output_name").collect()
    )
    return df.toDF(*(output_names[position] for position in sorted(output_names)))


def build_file_layouts(mapping: DataFrame) -> DataFrame:
    """Return each file's column count (``width``), mapped columns (``delivered``) and cell indexes.

    ``sales_cells`` holds the index of each sales column, in canonical order; ``other_cells`` holds the unmapped indexes.
    """
    sales_indexes_sql = ", ".join(
        f"try_element_at(indexes, '{name}')" for name in SALES_COLUMNS
    )
    per_file = mapping.groupBy("file_name").agg(
        expr("int(count(position)) AS width"),
        expr(
            "map_from_entries(collect_list((canonical_name, position - 1)) FILTER (WHERE renamed)) AS indexes"
        ),
        expr(
            "sort_array(collect_list(position - 1) FILTER (WHERE NOT renamed)) AS other_cells"
        ),
    )
    return per_file.selectExpr(
        "file_name",
        "width",
        "map_keys(indexes) AS delivered",
        f"array({sales_indexes_sql}) AS sales_cells",
        "other_cells",
    )


def materialize_and_log_mapping(mapping: DataFrame) -> DataFrame:
    """Materialize a mapping, log the renamed and unmatched header counts, and warn about duplicate matches."""
    is_duplicate_match = "canonical_name IS NOT NULL AND NOT renamed"
    materialized, metrics = materialize_with_metrics(
        mapping,
        "header-mapping",
        renamed="count_if(renamed)",
        unmatched="count_if(position IS NOT NULL AND canonical_name IS NULL)",
        lost=f"count_if({is_duplicate_match})",
        example=f"min(if({is_duplicate_match}, concat(header_name, ' in ', file_name), NULL))",
    )
    log.info(
        "%(renamed)d headers renamed to sales columns, %(unmatched)d unmatched and left as they are",
        metrics,
    )
    if metrics["lost"]:
        log.warning(
            "%(lost)d headers match the same column as another and keep their name, such as %(example)s",
            metrics,
        )
    return materialized


def column_availability(mapping: DataFrame) -> DataFrame:
    """Report, per file and sales column, whether it is present, its source header, and how many files contain it."""
    header_map = expr(
        "map_from_entries(collect_list((canonical_name, header_name)) FILTER (WHERE renamed)) AS winners"
    )
    per_file = materialize(
        mapping.groupBy("file_name").agg(header_map), "renamed-headers"
    )
    file_column_pairs = per_file.selectExpr(
        "*", f"explode(array{SALES_COLUMNS}) AS column_name"
    )
    file_column_pairs = file_column_pairs.withColumn(
        "header_name", try_element_at("winners", "column_name")
    )
    per_column = file_column_pairs.groupBy("column_name").agg(
        count("header_name").alias("files_with_column")
    )
    return join_lookup(file_column_pairs, per_column, ["column_name"]).selectExpr(
        "file_name",
        "column_name",
        "header_name IS NOT NULL AS available",
        "header_name",
        "files_with_column",
    )
