"""Reject invalid sales lines and repair the rest using per-file, per-category statistics.

Statistics are never pooled across files, because price semantics differ between point-of-sale systems.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    rint,
    struct,
)

from tillcast.functions.columns import select_column_by_name, first_matching_condition
from tillcast.functions.numbers import FLOAT_TOLERANCE, clip, round_half_even
from tillcast.functions.text import is_blank, trim
from tillcast.operators.groups import FILE_CATEGORY_KEYS, QUARTILES, Groups
from tillcast.operators.parsing import nullify_non_finite
from tillcast.schema import (
    AMOUNT_COLUMNS,
    IMPUTED_LABEL_COLUMNS,
    MEASURE_COLUMNS,
    PRICE_COLUMNS,
)

UNKNOWN = "Unknown"
# Outliers are capped at this many interquartile ranges (IQR) below Q1 or above Q3.
IQR_MULTIPLIER = 1.5
CHANGE_SCHEMA = (
    "struct<column_name: string, rule: string, old_value: double, new_value: double>"
)


def nullify_non_finite_numbers(lines: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts and discounts in parsed lines with null."""
    return nullify_non_finite(lines, (*AMOUNT_COLUMNS, "discount_applied"))


def rejection_reason() -> Column:
    """Return a line's rejection reason, or null if it is valid. Expects finite numbers; null numbers are allowed."""
    return first_matching_condition(
        {
            "missing_category": is_blank("category"),
            "missing_date": isnull("transaction_date"),
            "impossible_price": least(*PRICE_COLUMNS) <= 0,
            "impossible_quantity": expr("quantity <= 0"),
        }
    )


def get_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines, with categories trimmed."""
    return lines.filter(isnull(rejection_reason())).withColumn(
        "category", trim("category")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``get_valid_lines`` filters out, with a ``reason`` column."""
    return lines.withColumn("reason", rejection_reason()).dropna(subset="reason")


def rejection_counts(rejected_lines: DataFrame) -> DataFrame:
    """Count the output of ``get_rejected_lines`` by file and reason."""
    return rejected_lines.groupBy("source_file", "reason").agg(
        count("*").alias("lines")
    )


def mark_rejected(lines: DataFrame) -> DataFrame:
    """Set ``reason`` on rejected lines that do not already have one.

    Rejected lines are retained for counting, but their category and amounts are nulled to exclude them from statistics.
    """
    marked = lines.withColumn("reason", coalesce("reason", rejection_reason()))
    return marked.withColumns(
        {
            name: expr(f"nvl2(reason, NULL, {name})")
            for name in ("category", *AMOUNT_COLUMNS)
        }
    )


def with_change_log(lines: DataFrame) -> DataFrame:
    """Add an empty ``changes`` array, in which subsequent repairs log the numeric values they modify."""
    return lines.withColumn("changes", array().cast(f"array<{CHANGE_SCHEMA}>"))


def count_capped_values(changes: DataFrame) -> DataFrame:
    """Count the capped values in the change log by file and column."""
    return (
        changes.filter("rule = 'capped'")
        .groupBy("source_file", "column_name")
        .agg(count("*").alias("n_capped"))
    )


def _apply_and_log_changes(
    lines: DataFrame, rule: str, updates: Mapping[str, Column]
) -> DataFrame:
    if "changes" not in lines.columns:
        return lines.withColumns(updates)
    entries = array(
        *(
            struct(lit(name), lit(rule), name, value).cast(CHANGE_SCHEMA)
            for name, value in updates.items()
        )
    )

    def is_change(entry: Column) -> Column:
        exceeds_tolerance = F.abs(
            entry.new_value - entry.old_value
        ) > FLOAT_TOLERANCE * greatest(lit(1.0), F.abs(entry.old_value))
        return coalesce(exceeds_tolerance, isnotnull(entry.new_value))

    return lines.withColumns(
        {**updates, "changes": concat("changes", F.filter(entries, is_change))}
    )


def fill_unknown_labels(lines: DataFrame) -> DataFrame:
    """Fill and flag missing labels, but only in columns present in the source file (``has_<column>``)."""
    flagged = lines.withColumns(
        {
            f"{name}_was_imputed": col(f"has_{name}") & is_blank(name)
            for name in IMPUTED_LABEL_COLUMNS
        }
    )
    return flagged.withColumns(
        {
            name: expr(f"if({name}_was_imputed, '{UNKNOWN}', {name})")
            for name in IMPUTED_LABEL_COLUMNS
        }
    )


def _fill_missing_measures(lines: DataFrame, groups: Groups) -> DataFrame:
    flagged = groups.fills(lines, MEASURE_COLUMNS).selectExpr(
        "*",
        *(
            f"{name} IS NULL AND {name}_fill IS NOT NULL AS {name}_was_imputed"
            for name in MEASURE_COLUMNS
        ),
    )
    filled = _apply_and_log_changes(
        flagged,
        "imputed",
        {name: coalesce(name, f"{name}_fill") for name in MEASURE_COLUMNS},
    )
    return filled.drop(*(f"{name}_fill" for name in MEASURE_COLUMNS))


def _drop_quartiles(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    return lines.drop(
        *(f"{name}_{quartile}" for name in columns for quartile in QUARTILES)
    )


def impute_medians(lines: DataFrame, groups: Groups) -> DataFrame:
    """Impute and flag missing quantities and prices with the file-category median, falling back to the file median."""
    return _drop_quartiles(_fill_missing_measures(lines, groups), MEASURE_COLUMNS)


def _clip_to_fences_sql(name: str) -> str:
    """Build SQL that clips a column to its IQR fences, unless ``<name>_q1`` and ``<name>_q3`` are equal."""
    iqr = f"({name}_q3 - {name}_q1)"
    clipped = f"least(greatest({name}, {name}_q1 - {IQR_MULTIPLIER}D * {iqr}), {name}_q3 + {IQR_MULTIPLIER}D * {iqr})"
    return f"if({name} IS NOT NULL AND {iqr} > {FLOAT_TOLERANCE}D, {clipped}, {name})"


def clip_to_fences(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clip values to the IQR fences given by their precomputed quartile columns, then drop the quartile columns."""
    return _drop_quartiles(
        _apply_and_log_changes(
            lines, "capped", {name: expr(_clip_to_fences_sql(name)) for name in columns}
        ),
        columns,
    )


def _cap_measures(lines: DataFrame) -> DataFrame:
    return _apply_and_log_changes(
        clip_to_fences(lines, MEASURE_COLUMNS),
        "rounded",
        {"quantity": rint("quantity")},
    )


def cap_outliers(lines: DataFrame, groups: Groups) -> DataFrame:
    """Cap outlier quantities and prices at the IQR fences of their file and category, instead of dropping the sale.

    Quantities are then rounded to whole numbers using half-even rounding.
    """
    return _cap_measures(
        groups.quantiles(lines, FILE_CATEGORY_KEYS, MEASURE_COLUMNS, QUARTILES)
    )


def impute_and_cap(lines: DataFrame, groups: Groups) -> DataFrame:
    """Combine ``impute_medians`` and ``cap_outliers``, in that order, computing the statistics only once."""
    return _cap_measures(_fill_missing_measures(lines, groups))


def outlier_report(lines: DataFrame, groups: Groups) -> DataFrame:
    """Report quartiles, outlier counts and the number of values that would change, per file, category and column."""

    def build_stats_sql(name: str) -> str:
        capped = _clip_to_fences_sql(name)
        repaired = f"rint({capped})" if name == "quantity" else capped
        return f"""(
            '{name}' AS column_name, count({name}) AS n_values, max({name}_q1) AS q1, max({name}_q3) AS q3,
            count_if({capped} - {name} > {FLOAT_TOLERANCE}D) AS n_low, count_if({name} - {capped} > {FLOAT_TOLERANCE}D) AS n_high,
            count_if({name}_q3 - {name}_q1 > {FLOAT_TOLERANCE}D AND abs({repaired} - {name}) > {FLOAT_TOLERANCE}D) AS n_changed)"""

    with_quartiles = groups.quantiles(
        lines, FILE_CATEGORY_KEYS, MEASURE_COLUMNS, QUARTILES
    )
    group_stats = with_quartiles.groupBy(*FILE_CATEGORY_KEYS).agg(
        expr(f"array({', '.join(map(build_stats_sql, MEASURE_COLUMNS))}) AS figures")
    )
    return group_stats.select(*FILE_CATEGORY_KEYS, inline("figures")).filter(
        "n_values > 0"
    )


def recompute_totals(lines: DataFrame) -> DataFrame:
    """Recompute and flag totals from the file's ``price_source``, the quantity and the discount, where possible."""
    discount = clip(coalesce("discount_applied", lit(0.0)), 0.0, 1.0)
    total = (
        select_column_by_name("price_source", PRICE_COLUMNS)
        * col("quantity")
        * (1.0 - discount)
    )
    flagged = lines.withColumn("total_spent_was_imputed", isnotnull(total))
    return _apply_and_log_changes(
        flagged, "rebuilt", {"total_spent": coalesce(total, "total_spent")}
    )


def cap_totals(lines: DataFrame) -> DataFrame:
    """Cap totals using their precomputed quartile columns, then round to cents using half-even rounding."""
    capped = clip_to_fences(lines, ["total_spent"])
    return _apply_and_log_changes(
        capped, "rounded", {"total_spent": round_half_even("total_spent", 2)}
    )


def rebuild_totals(lines: DataFrame, groups: Groups) -> DataFrame:
    """Recompute totals, since stored ones may be stale, then cap and round them."""
    return cap_totals(
        groups.quantiles(
            recompute_totals(lines), FILE_CATEGORY_KEYS, ["total_spent"], QUARTILES
        )
    )
