"""Parse raw records from files with different layouts into the canonical schema."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr, is_valid_utf8, when
from pyspark.sql.pandas.types import from_arrow_type

from tillcast.aliases import default_aliases
from tillcast.functions.columns import (
    ColumnOrName,
    compute_once,
    first_matching_condition,
)
from tillcast.functions.csv_batches import ParsedCells, sizes_to_offsets
from tillcast.functions.csv_text import (
    is_badly_quoted,
    matches,
    nullify_missing_tokens,
    split_cells,
)
from tillcast.functions.text import WHITE_SPACE, is_blank
from tillcast.operators.file_columns import file_metadata_columns, missing_requirements
from tillcast.operators.groups import FileLookup
from tillcast.operators.headers import (
    Aliases,
    build_file_layouts,
    map_headers,
    materialize_and_log_mapping,
)
from tillcast.operators.lookups import join_lookup
from tillcast.operators.ranking import with_global_row_number
from tillcast.schema import SALES_COLUMNS
from tillcast.sources.scratch import materialize

# Sales files are CSV files and Excel workbooks, excluding spreadsheet lock files and previously cleaned output.
SALES_FILE_PATTERN = re.compile(
    r"(?is)(?!~\$|retail_sales_cleaned).*\.(?:csv|xlsx)", re.ASCII
)
MALFORMED_STATUSES = ("bad_encoding", "bad_quotes", "too_many_cells")

# Cleaning rules key rows by (source_file, row_id); the inbox keys them by (file_name, record_id).
RECORD_TO_ROW_COLUMNS = {"file_name": "source_file", "record_id": "row_id"}
ROW_TO_RECORD_COLUMNS = {
    row_name: record_name for record_name, row_name in RECORD_TO_ROW_COLUMNS.items()
}

_PARSED_RECORD_TYPE = pa.struct(
    {
        "too_many": pa.bool_(),
        **dict.fromkeys(SALES_COLUMNS, pa.string()),
        "other_cells": pa.list_(pa.string()),
        "empty_cells": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class Inbox:
    """Input files represented as two DataFrames.

    ``files`` has ``file_name`` and ``header``, the header cells in order. ``records`` has ``file_name``,
    ``csv_text`` and ``record_id``, which orders records within a file. Records with no entry in ``files`` are ignored.
    """

    files: DataFrame
    records: DataFrame


def is_sales_file(file_name: ColumnOrName) -> Column:
    """Check whether the file name matches ``SALES_FILE_PATTERN`` and should be ingested."""
    return matches(file_name, SALES_FILE_PATTERN.pattern)


def _malformed_reason() -> Column:
    """Return the reason a record cannot be parsed into cells, or null if it can."""
    return first_matching_condition(
        {
            "blank": is_blank("csv_text"),
            "bad_encoding": ~is_valid_utf8("csv_text"),
            "bad_quotes": is_badly_quoted("csv_text"),
        }
    )


def _with_status_and_cells(records: DataFrame) -> DataFrame:
    """Add ``status`` and ``cells``. Requires a ``width`` column with the header's cell count."""
    return records.select(
        "*", compute_once(fault=_malformed_reason(), cells=split_cells("csv_text"))
    ).withColumns(
        {
            "status": expr(
                "coalesce(fault, if(size(cells) > width, 'too_many_cells', 'ok'))"
            ),
            "cells": nullify_missing_tokens("cells"),
        }
    )


def scan_records(inbox: Inbox) -> DataFrame:
    """Return the records of listed files with raw text and ``status``. ``ok`` records get one cell per header cell."""
    widths = inbox.files.selectExpr(
        "file_name", "coalesce(array_size(header), 0) AS width"
    )
    scanned = _with_status_and_cells(
        join_lookup(inbox.records, widths, ["file_name"]).dropna(subset="width")
    )
    return scanned.selectExpr(
        "record_id",
        "file_name",
        "status",
        "csv_text",
        "if(status = 'ok', concat(cells, array_repeat(string(NULL), width - size(cells))), NULL) AS cells",
    )


def get_malformed_records(scanned: DataFrame) -> DataFrame:
    """Return records with invalid UTF-8, bad quoting or too many cells, including their text for repair."""
    malformed = scanned.where(f"status IN {MALFORMED_STATUSES}")
    return malformed.selectExpr(
        "record_id", "file_name", "status", "make_valid_utf8(csv_text) AS csv_text"
    )


def _with_record_counts(files: DataFrame, inbox: Inbox) -> DataFrame:
    record_counts = inbox.records.groupBy("file_name").agg(count("*").alias("rows_in"))
    return files.join(record_counts, "file_name", "left").fillna({"rows_in": 0})


def validate_files(inbox: Inbox, aliases: Aliases) -> DataFrame:
    """Return each file's status (skipped, refused or accepted), missing requirements, read order and record count."""
    layouts = _with_record_counts(
        build_file_layouts(map_headers(inbox.files, aliases)), inbox
    )
    file_statuses = layouts.withColumn(
        "missing", when(is_sales_file("file_name"), missing_requirements())
    ).selectExpr(
        "file_name",
        "CASE WHEN missing IS NULL THEN 'skipped' WHEN size(missing) > 0 THEN 'refused' ELSE 'accepted' END AS status",
        "missing",
        "rows_in AS records",
    )
    accepted_first = [expr("status != 'accepted'"), col("file_name")]
    return with_global_row_number(
        materialize(file_statuses, "file-verdicts"), accepted_first, "place"
    ).selectExpr(
        "file_name",
        "status",
        "missing",
        "if(status = 'accepted', place, NULL) AS read_order",
        "records",
    )


def _parse_record_batch(
    texts: pa.Array, widths: pa.Array, sales_cells: pa.Array, other_cells: pa.Array
) -> pa.Array:
    """Parse a batch of records into ``_PARSED_RECORD_TYPE`` structs, using each record's file layout."""
    row_indices = np.arange(len(texts))
    widths = widths.to_numpy()
    cells = ParsedCells(texts, widths)
    sales_indices = dict(
        zip(
            SALES_COLUMNS,
            sales_cells.flatten()
            .fill_null(-1)
            .to_numpy()
            .reshape(-1, len(SALES_COLUMNS))
            .T,
        )
    )
    sales_values = {
        name: cells.at(row_indices, indices) for name, indices in sales_indices.items()
    }
    other_counts = other_cells.value_lengths().to_numpy()
    other_values = cells.at(
        row_indices.repeat(other_counts), other_cells.flatten().fill_null(-1).to_numpy()
    )

    row_offsets = sizes_to_offsets(widths)
    cell_row_indices = row_indices.repeat(widths)
    cell_column_indices = (
        np.arange(len(cell_row_indices)) - row_offsets[cell_row_indices]
    )
    is_empty = cells.are_missing(cell_row_indices, cell_column_indices)
    blank_id_rows = pc.indices_nonzero(
        pc.equal(pc.utf8_trim(sales_values["transaction_id"], WHITE_SPACE), "")
    ).to_numpy()
    is_empty[
        row_offsets[blank_id_rows] + sales_indices["transaction_id"][blank_id_rows]
    ] = True
    return pa.StructArray.from_arrays(
        [
            pa.array(cells.too_many),
            *sales_values.values(),
            pa.ListArray.from_arrays(sizes_to_offsets(other_counts), other_values),
            pa.ListArray.from_arrays(
                sizes_to_offsets(is_empty)[row_offsets],
                pa.array(cell_column_indices[is_empty] + 1, pa.int32()),
            ),
        ],
        _PARSED_RECORD_TYPE.names,
    )


def standardize(records: DataFrame) -> DataFrame:
    """Parse records joined with their file layout into string sales columns, with the rest in ``other_cells``.

    Blank or malformed records have no cells; they keep their ``csv_text`` and report their status in ``reason``.
    ``empty_cells`` lists the 1-based header positions where a record has no value.
    """
    parse_udf = arrow_udf(_parse_record_batch, from_arrow_type(_PARSED_RECORD_TYPE))
    cells = parse_udf(
        expr("nvl2(fault, NULL, csv_text)"), "width", "sales_cells", "other_cells"
    )
    parsed = (
        records.where("NOT refused")
        .withColumn("fault", _malformed_reason())
        .select("*", compute_once(cells=cells))
    )
    return parsed.selectExpr(
        *(name for name in records.columns if name not in ("csv_text", "other_cells")),
        "coalesce(fault, if(cells.too_many, 'too_many_cells', NULL)) AS reason",
        "if(fault IS NOT NULL OR cells.too_many, csv_text, NULL) AS csv_text",
        *(f"cells.{name}" for name in (*SALES_COLUMNS, "other_cells", "empty_cells")),
    )


class MappedInbox:
    """An inbox with its headers mapped. ``files`` holds each listed file's layout, metadata and status (``gate``)."""

    def __init__(self, inbox: Inbox, aliases: Aliases | None = None):
        aliases = aliases or Aliases.load(default_aliases(inbox.files.sparkSession))
        should_read = is_sales_file("file_name")
        self.mapping = materialize_and_log_mapping(
            map_headers(
                inbox.files.withColumn("header", when(should_read, col("header"))),
                aliases,
            )
        )
        layouts = _with_record_counts(build_file_layouts(self.mapping), inbox)
        file_metadata = layouts.withColumns(
            file_metadata_columns() | {"missing": missing_requirements()}
        ).drop("delivered")
        status = first_matching_condition(
            {"skipped": ~should_read, "refused": col("refused")}, "accepted"
        )
        self.files = FileLookup(
            file_metadata.withColumn("gate", status).withColumnsRenamed(
                RECORD_TO_ROW_COLUMNS
            ),
            accepted="count_if(NOT refused)",
        )
        self.records = inbox.records.withColumnsRenamed(RECORD_TO_ROW_COLUMNS)

    @property
    def accepted_files(self) -> int:
        """The number of files accepted as forecast input."""
        return self.files.measured["accepted"]

    def rows(self, with_traits: bool = False) -> DataFrame:
        """Return well-formed records from accepted files as string sales columns, with the rest in ``other_cells``.

        ``with_traits`` adds the file metadata columns that the cleaning rules require.
        """
        valid_rows = (
            standardize(self.files.attach_to(self.records))
            .where("reason IS NULL")
            .withColumnsRenamed(ROW_TO_RECORD_COLUMNS)
        )
        return valid_rows.select(
            "record_id",
            "file_name",
            *SALES_COLUMNS,
            "other_cells",
            *(file_metadata_columns() if with_traits else ()),
        )
