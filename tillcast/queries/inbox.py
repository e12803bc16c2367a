"""Reports on incoming files, built from the ``inbox_files``, ``inbox_records`` and ``header_aliases`` tables."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tillcast.errors import InputError
from tillcast.operators import headers, records
from tillcast.operators.headers import Aliases
from tillcast.operators.records import Inbox
from tillcast.plans.backtest import leakage_free_scorecard
from tillcast.plans.cleaning import GAP_REPORT, RECORD_FATES, run_cleaning
from tillcast.plans.workspace import Workspace
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.store import Snapshot, scratch_store
from tillcast.sources.tables import read_table


def load_inbox(spark: SparkSession, data_dir: str) -> Inbox:
    """Load the inbox file and record tables from ``data_dir``."""
    return Inbox(
        read_table(spark, data_dir, "inbox_files"),
        read_table(spark, data_dir, "inbox_records"),
    )


def load_aliases(spark: SparkSession, data_dir: str) -> Aliases:
    """Load the header aliases from ``data_dir``, logging any that map to multiple columns."""
    return Aliases.load(read_table(spark, data_dir, "header_aliases"))


def source_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate source files as forecast inputs and report their status and read order."""
    return records.validate_files(
        load_inbox(spark, data_dir), load_aliases(spark, data_dir)
    )


def csv_record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's parse status and cells. Write malformed records and their raw text to a separate table."""
    scanned_df = records.scan_records(load_inbox(spark, data_dir))
    with scratch_store(spark, "record-scan").draft() as draft:
        draft.write("malformed_records", records.get_malformed_records(scanned_df))
        draft.commit()
    return scanned_df.drop("csv_text")


def header_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each file's headers map to the canonical sales columns."""
    mapping_df = headers.map_headers(
        read_table(spark, data_dir, "inbox_files"), load_aliases(spark, data_dir)
    )
    return mapping_df.dropna(subset="position")


def header_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching alias for each unrecognized header."""
    return headers.suggest_aliases(
        read_table(spark, data_dir, "inbox_files"), load_aliases(spark, data_dir)
    )


def column_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sales columns each sales file contains, along with their source headers."""
    sales_files_df = read_table(spark, data_dir, "inbox_files").filter(
        records.is_sales_file("file_name")
    )
    return headers.column_availability(
        headers.map_headers(sales_files_df, load_aliases(spark, data_dir))
    )


def leakage_free_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's errors, cleaning the raw files with training-window statistics only to avoid leakage."""
    return leakage_free_scorecard(
        load_inbox(spark, data_dir), load_aliases(spark, data_dir)
    )


def _run_cleaning_audit(spark: SparkSession, data_dir: str) -> Snapshot:
    """Run the cleaning job and return its audit snapshot, which is written even if it fails with no usable files."""
    inbox = load_inbox(spark, data_dir)
    aliases = load_aliases(spark, data_dir)
    output_path = new_scratch_path(spark, "output")
    with suppress(InputError):
        run_cleaning(spark, inbox, output_path, aliases)
    return Workspace(spark, output_path).audit.current()


def trace_inbox_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaning outcome of every record, so that no sale is silently dropped."""
    return (
        _run_cleaning_audit(spark, data_dir).read(RECORD_FATES).drop("repeat_of_file")
    )


def cleaning_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values per accepted file and column, before and after cleaning."""
    return _run_cleaning_audit(spark, data_dir).read(GAP_REPORT)
