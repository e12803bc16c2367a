"""Per-file cleaning queries over ``till_rows``, a table of raw string rows with canonical sales column names."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.numbers import percent
from tillcast.operators import parsing, repair
from tillcast.operators.anomalies import with_z_scores
from tillcast.operators.dedup import dedup_by_id
from tillcast.operators.demand import build_daily_series, compute_imputed_shares
from tillcast.operators.file_columns import describe_files
from tillcast.operators.groups import LargeGroups
from tillcast.operators.missing import missing_counts
from tillcast.plans.cleaning import append_to_audit_log
from tillcast.plans.file_cleaning import FileCleaningResult, dedup_within_files
from tillcast.schema import (
    AMOUNT_COLUMNS,
    DATE_PART_COLUMNS,
    LABEL_COLUMNS,
    MEASURE_COLUMNS,
    imputed_flags,
)
from tillcast.sources.scratch import materialize
from tillcast.sources.store import scratch_store
from tillcast.sources.tables import read_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "till_rows")


def _load_deduplicated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = _rows(spark, data_dir)
    return describe_files(raw_df, ["transaction_id"]).run(dedup_within_files, raw_df)


def dedup_within_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales within each file and return the retained rows with their occurrence counts."""
    return _load_deduplicated_rows(spark, data_dir).select(
        "row_id", "source_file", "transaction_id", "copies"
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of missing values per file and column, after deduplication and before any repair."""
    return missing_counts(_load_deduplicated_rows(spark, data_dir)).select(
        "source_file",
        "column_name",
        "n_rows",
        "n_missing",
        percent("n_missing", "n_rows").alias("missing_pct"),
    )


def normalize_text_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case the label columns, replacing placeholders with null."""
    return parsing.normalize_labels(_rows(spark, data_dir)).select(
        "row_id", *LABEL_COLUMNS
    )


def normalize_gender_country_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize gender, country and sales channel to their canonical values."""
    normalized_df = parsing.normalize_labels(_rows(spark, data_dir))
    return parsing.normalize_vocabulary(normalized_df).select(
        "row_id", "gender", "country", "channel"
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse prices, quantity and total as numbers, and count the unparseable values in each row."""
    return parsing.parse_amounts(_rows(spark, data_dir)).select(
        "row_id", *AMOUNT_COLUMNS, "unparsed"
    )


def normalize_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize discounts to rates from 0 to 1, and include the scale detected for each file."""
    scaled_df = parsing.scale_discounts(
        parsing.read_discounts(_rows(spark, data_dir)), LargeGroups()
    )
    return scaled_df.select(
        "row_id", "source_file", "discount_scale", "discount_applied"
    )


def parse_transaction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transaction dates as timestamps and add the date part columns."""
    parsed_df = parsing.add_date_parts(parsing.parse_dates(_rows(spark, data_dir)))
    return parsed_df.select("row_id", "transaction_date", *DATE_PART_COLUMNS)


def clean_each_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all per-file cleaning rules in order and return the typed, repaired and flagged sales lines."""
    return FileCleaningResult.of_table(_rows(spark, data_dir)).lines()


def cleaning_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each rule's per-file removal and imputation counts to an audit log, then read them back."""
    counts_df = FileCleaningResult.of_table(_rows(spark, data_dir)).counts()
    with scratch_store(spark, "audit").draft() as audit:
        append_to_audit_log(audit, {"file_counts": counts_df})
        return (
            audit.commit()
            .read("file_counts")
            .filter(f"run_no = {audit.version}")
            .select(*counts_df.columns)
        )


def cleaning_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a price, quantity or total, and publish capped-value counts per file and column."""
    changes_df = FileCleaningResult.of_table(
        repair.with_change_log(_rows(spark, data_dir))
    ).changes()
    with scratch_store(spark, "changes").draft() as draft:
        draft.write("change_log", changes_df)
        draft.write(
            "capped_counts", repair.count_capped_values(draft.read("change_log"))
        )
        return draft.commit().read("change_log")


def _load_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the demand columns of the cleaned lines, deduplicated by transaction ID across all files."""
    order_columns = ["source_file", "row_id"]
    cleaned_df = clean_each_file(spark, data_dir).select(
        *order_columns,
        "transaction_id",
        "category",
        "transaction_date",
        "quantity",
        "total_spent",
        *imputed_flags(MEASURE_COLUMNS),
    )
    return dedup_by_id(materialize(cleaned_df, "cleaned-lines"), order_columns)


def raw_rows_to_demand_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw rows and return the days with anomalous demand."""
    return (
        with_z_scores(build_daily_series(_load_distinct_sales(spark, data_dir)))
        .filter("z_score_flag")
        .selectExpr(
            "date",
            "category",
            "units_sold AS units",
            "revenue",
            "n_transactions",
            "z_score",
            "anomaly_type",
        )
    )


def imputed_demand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed share of each day's demand, to distinguish real alerts from cleaning artifacts."""
    return compute_imputed_shares(_load_distinct_sales(spark, data_dir))
