"""Clean each sales file independently, using a single query plan for all files.

Rule order matters: duplicates are excluded first, then invalid rows, and only the remaining rows are used to compute
medians and IQR fences. Excluded rows are marked with a reason rather than dropped, so that every row can be audited.
Files of typical size require only a single shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, inline, lit, struct

from tillcast.operators import repair
from tillcast.operators.dedup import with_row_digest, with_sale_key
from tillcast.operators.file_columns import describe_files
from tillcast.operators.groups import Groups
from tillcast.operators.parsing import add_date_parts, parse_rows, scale_discounts
from tillcast.operators.records import (
    ROW_TO_RECORD_COLUMNS,
    MappedInbox,
    get_malformed_records,
    standardize,
)
from tillcast.schema import (
    AMOUNT_COLUMNS,
    DATE_PART_COLUMNS,
    IMPUTED_LABEL_COLUMNS,
    MEASURE_COLUMNS,
    SALES_COLUMNS,
    imputed_flags,
)
from tillcast.sources.scratch import materialize

FLAG_COLUMNS = imputed_flags([*IMPUTED_LABEL_COLUMNS, *MEASURE_COLUMNS, "total_spent"])
_RULE_INPUT_COLUMNS = (
    "row_id",
    "source_file",
    "sale",
    "category",
    "transaction_date",
    *AMOUNT_COLUMNS,
    "discount_applied",
    "discount_number",
    "price_source",
    "reason",
    "changes",
)
_RESULT_COLUMNS = (
    "row_id",
    "source_file",
    *SALES_COLUMNS,
    *FLAG_COLUMNS,
    "reason",
    "repeat_of",
    "changes",
    "csv_text",
    "empty_cells",
)


def _imputed_count_sql(*columns: str) -> str:
    return " + ".join(
        f"count_if(reason IS NULL AND {flag})" for flag in imputed_flags(columns)
    )


# Per-file aggregate expressions, keyed by their name in the audit log.
REMOVED_COUNTS = {
    "duplicates_removed": "count_if(reason = 'repeat_in_file')",
    "missing_critical_removed": "count_if(reason IN ('missing_category', 'missing_date'))",
    "impossible_removed": "count_if(reason IN ('impossible_price', 'impossible_quantity'))",
}
FILLED_COUNTS = {
    "labels_filled": _imputed_count_sql(*IMPUTED_LABEL_COLUMNS),
    "numbers_imputed": _imputed_count_sql(*MEASURE_COLUMNS),
    "totals_rebuilt": _imputed_count_sql("total_spent"),
}


def dedup_within_files(rows: DataFrame, groups: Groups) -> DataFrame:
    """Deduplicate sales within each file, keeping the lowest ``row_id`` and counting its ``copies``."""
    keyed = with_sale_key(with_row_digest(rows))
    return groups.find_repeats(keyed, ["source_file", "sale"], "row_id").filter(
        "repeat_of IS NULL"
    )


def _parse_with_digest(rows: DataFrame) -> DataFrame:
    return parse_rows(with_row_digest(rows))


def _apply_rules(rows: DataFrame, groups: Groups) -> DataFrame:
    """Apply the per-file cleaning rules to parsed rows. Rows that already have a ``reason`` are kept but ignored."""
    keyed = with_sale_key(rows.filter("NOT refused")).withColumn(
        "sale", expr("nvl2(reason, NULL, sale)")
    )
    labels_filled = repair.fill_unknown_labels(keyed)
    # Pack the columns that no later rule reads into one struct, so each window copies them as a single field.
    rule_columns = [
        name for name in labels_filled.columns if name in _RULE_INPUT_COLUMNS
    ]
    passthrough_columns = [
        name
        for name in labels_filled.columns
        if name in _RESULT_COLUMNS and name not in _RULE_INPUT_COLUMNS
    ]
    partitioned = groups.gather(
        labels_filled.select(
            *rule_columns, struct(*passthrough_columns).alias("finished")
        )
    )
    duplicates_marked = groups.find_repeats(
        partitioned, ["source_file", "sale"], "row_id"
    ).withColumns(
        {
            "reason": expr("nvl2(repeat_of, 'repeat_in_file', reason)"),
            "discount_number": expr("nvl2(repeat_of, NULL, discount_number)"),
        }
    )
    capped = repair.impute_and_cap(
        repair.mark_rejected(scale_discounts(duplicates_marked, groups)), groups
    )
    repaired = repair.rebuild_totals(capped, groups).select("*", "finished.*")
    available_columns = repaired.columns
    return repaired.select(
        *(name for name in _RESULT_COLUMNS if name in available_columns)
    )


@dataclass(frozen=True)
class FileCleaningResult:
    """The result of applying the per-file cleaning rules.

    ``rows`` contains every row of the accepted files. Excluded rows have a ``reason``, and duplicates reference the
    original row in ``repeat_of``. ``refused`` lists the ``source_file`` and ``rows_in`` of each rejected file.
    """

    rows: DataFrame
    refused: DataFrame

    @classmethod
    def of_table(cls, rows: DataFrame) -> FileCleaningResult:
        """Clean rows that already use the sales column names. A file has a column if any of its rows populates it."""
        files = describe_files(rows, SALES_COLUMNS)
        parsed = _parse_with_digest(rows.selectExpr("*", "string(NULL) AS reason"))
        return cls(files.run(_apply_rules, parsed), files.table.filter("refused"))

    @classmethod
    def of_intake(cls, mapped_inbox: MappedInbox) -> FileCleaningResult:
        """Clean an inbox's records. A file has a column if a header maps to it, even if the column is empty."""

        def clean(records: DataFrame, groups: Groups) -> DataFrame:
            return _apply_rules(_parse_with_digest(standardize(records)), groups)

        return cls(
            mapped_inbox.files.run(clean, mapped_inbox.records),
            mapped_inbox.files.table.filter("refused"),
        )

    def stored(self) -> FileCleaningResult:
        """Materialize ``rows`` to avoid recomputation when the result is read more than once."""
        return replace(self, rows=materialize(self.rows, "cleaned-rows"))

    def lines(self) -> DataFrame:
        """Return the cleaned sales lines, with a flag for every imputed or recomputed value."""
        valid_lines = add_date_parts(self.rows.filter("reason IS NULL"))
        return valid_lines.select(
            "row_id", "source_file", *SALES_COLUMNS, *DATE_PART_COLUMNS, *FLAG_COLUMNS
        )

    def malformed(self) -> DataFrame:
        """Return the records that could not be parsed into fields, with their raw text. Requires inbox input."""
        return get_malformed_records(
            self.rows.withColumnsRenamed(ROW_TO_RECORD_COLUMNS | {"reason": "status"})
        )

    def changes(self) -> DataFrame:
        """Return each numeric change with its old and new value. Requires input prepared by ``with_change_log``."""
        return self.rows.filter("reason IS NULL").select(
            "row_id", "source_file", inline("changes")
        )

    def counts(self) -> DataFrame:
        """Count the rows removed and the values filled by each rule, per file."""
        count_exprs = (
            REMOVED_COUNTS | {"rows_out": "count_if(reason IS NULL)"} | FILLED_COUNTS
        )
        accepted_counts = self.rows.groupBy("source_file").agg(
            lit(False).alias("refused"),
            count("*").alias("rows_in"),
            *(expr(sql).alias(name) for name, sql in count_exprs.items()),
        )
        zero_counts = (f"0L AS {name}" for name in count_exprs)
        return accepted_counts.unionByName(
            self.refused.selectExpr("source_file", "refused", "rows_in", *zero_counts)
        )


def build_exclusion_reports(
    mapped_inbox: MappedInbox, cleaning_result: FileCleaningResult
) -> dict[str, DataFrame]:
    """Build the audit tables, keyed by name, to publish with a job's output so that no data is dropped silently."""
    rejected_files = mapped_inbox.files.table.filter("gate = 'refused'")
    return {
        "header_mapping": mapped_inbox.mapping.dropna(subset="position"),
        "refused_files": rejected_files.selectExpr(
            "source_file AS file_name", "missing", "rows_in AS records"
        ),
        "malformed_records": cleaning_result.malformed(),
    }
