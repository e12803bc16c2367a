"""Data cleaning, cross-file rules and profiling on ``ledger_lines``, the typed but uncleaned sales lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillcast.operators import customers, estimates, past_only, repair
from tillcast.operators.dedup import dedup_with_counts
from tillcast.operators.file_columns import describe_files, with_file_metadata
from tillcast.operators.groups import Rule
from tillcast.operators.missing import column_verdicts
from tillcast.operators.refits import RefitCalendar
from tillcast.plans.cleaning import combine_files, with_all_sales_columns
from tillcast.schema import (
    ADDRESS_COLUMNS,
    ADDRESS_FLAGS,
    IMPUTED_LABEL_COLUMNS,
    GENDER_FLAGS,
    MEASURE_COLUMNS,
    PRICE_COLUMNS,
    SALES_COLUMNS,
    imputed_flags,
)
from tillcast.settings import DEFAULT_SETTINGS
from tillcast.sources.shards import export_shards, read_shards
from tillcast.sources.store import scratch_store
from tillcast.sources.tables import read_table


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed sales lines from ``data_dir``."""
    return read_table(spark, data_dir, "ledger_lines")


def _load_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.get_valid_lines(
        repair.nullify_non_finite_numbers(load_lines(spark, data_dir))
    )


def _apply_rule_per_file(
    spark: SparkSession, data_dir: str, rule: Rule, judged_by: Sequence[str] = ()
) -> DataFrame:
    """Apply ``rule`` to the valid lines.

    Whether a file populates the ``judged_by`` columns is determined from all its lines, including rejected ones.
    """
    lines = repair.nullify_non_finite_numbers(load_lines(spark, data_dir))
    return describe_files(lines, judged_by).run(rule, repair.get_valid_lines(lines))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return them with reasons. Also publish valid lines and per-file rejection counts."""
    lines = repair.nullify_non_finite_numbers(load_lines(spark, data_dir))
    rejected = repair.get_rejected_lines(lines)
    with scratch_store(spark, "quarantine").draft() as draft:
        draft.write_all(
            {
                "kept_lines": repair.get_valid_lines(lines),
                "rejected_lines": rejected,
                "rejection_counts": repair.rejection_counts(rejected),
            }
        )
        return (
            draft.commit()
            .read("rejected_lines")
            .select("line_id", "source_file", "reason")
        )


def fill_unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing payment method, store, gender, channel and brand with ``Unknown``, and flag imputed values."""
    imputed = repair.fill_unknown_labels(
        with_file_metadata(load_lines(spark, data_dir), IMPUTED_LABEL_COLUMNS)
    )
    return imputed.select(
        "line_id", *IMPUTED_LABEL_COLUMNS, *imputed_flags(IMPUTED_LABEL_COLUMNS)
    )


def impute_category_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing quantities and prices with the median per file and category, and flag imputed values."""
    imputed = _apply_rule_per_file(spark, data_dir, repair.impute_medians)
    return imputed.select("line_id", *MEASURE_COLUMNS, *imputed_flags(MEASURE_COLUMNS))


def winsorize_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap quantities and prices at the IQR fences of their file and category."""
    return _apply_rule_per_file(spark, data_dir, repair.cap_outliers).select(
        "line_id", *MEASURE_COLUMNS
    )


def outlier_bounds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quartiles and the number of values outside the IQR fences per file, category and column."""
    return _apply_rule_per_file(spark, data_dir, repair.outlier_report)


def rebuild_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each line total from price, quantity and discount, then cap and round it."""
    recomputed = _apply_rule_per_file(
        spark, data_dir, repair.rebuild_totals, judged_by=PRICE_COLUMNS
    )
    return recomputed.select("line_id", "total_spent", "total_spent_was_imputed")


def past_only_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and cap quantity and selling price using only statistics from the current training window."""
    calendar = RefitCalendar.of(DEFAULT_SETTINGS)
    columns = ["quantity", "selling_price"]
    lines_with_fit_dates = past_only.with_fit_dates(
        _load_valid_lines(spark, data_dir), calendar
    )
    return past_only.impute_and_cap(lines_with_fit_dates, columns, calendar).select(
        "line_id", "fit_date", *columns
    )


def dedup_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by transaction ID, keeping the line from the first file by name, and add copy and file counts."""
    return dedup_with_counts(load_lines(spark, data_dir), "line_id")


def resolve_gender_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve conflicting genders by dropping the customer's lines or assigning their most frequent gender."""
    resolved = customers.resolve_genders(load_lines(spark, data_dir))
    return resolved.select("line_id", "customer_id", "gender", *GENDER_FLAGS)


def resolve_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the address from the latest sale on all lines of customers with more than two addresses."""
    resolved = customers.resolve_addresses(load_lines(spark, data_dir), "line_id")
    return resolved.select("line_id", "customer_id", *ADDRESS_COLUMNS, *ADDRESS_FLAGS)


def customer_conflict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize gender and address conflicts and the action taken."""
    return customers.conflict_summary(
        customers.customer_profiles(load_lines(spark, data_dir), "line_id")
    )


def sparse_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sales columns are too sparse to keep."""
    return column_verdicts(load_lines(spark, data_dir)).drop("n_missing")


def combine_cleaned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cross-file rules and publish the lines. Sparse columns are dropped on write and returned as null."""
    lines = load_lines(spark, data_dir)
    nan_free = lines.withColumns(
        {
            name: expr(f"nanvl({name}, NULL)")
            for name, dtype in lines.dtypes
            if dtype == "double"
        }
    )
    combined = combine_files(
        nan_free.select("line_id", "source_file", *SALES_COLUMNS), "line_id"
    )
    with scratch_store(spark, "combined").draft() as draft:
        draft.write_all(
            {"sales": combined.sales, "column_report": combined.column_report}
        )
        return with_all_sales_columns(
            draft.commit().read("sales"), "line_id", "source_file"
        )


def sharded_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lines in date order as CSV shards within the spreadsheet row limit, and read them back."""
    sales = load_lines(spark, data_dir).select("line_id", *SALES_COLUMNS)
    return read_shards(
        export_shards(sales, scratch_store(spark, "shards"), ["line_id"])
    ).select(
        "line_id",
        "shard",
        "row_in_shard",
        "transaction_date",
        "category",
        "product_name",
        "total_spent",
    )


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and capping bounds per file, category and column."""
    return estimates.approx_fences(_load_valid_lines(spark, data_dir))


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate median to impute for each missing quantity and price."""
    return estimates.approx_fill_values(_load_valid_lines(spark, data_dir), "line_id")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of customers, transaction IDs and categories, per file and overall."""
    return estimates.approx_distinct_counts(load_lines(spark, data_dir))
