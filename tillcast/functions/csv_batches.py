"""Vectorized ``csv_text`` parsing for Arrow batches inside a Spark task.

Spark interprets higher-order array functions once per element, and needs several sorts to access adjacent lines.
Here, only lines that contain a quote are parsed individually.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.functions.csv_text import (
    CELL_PATTERN,
    CLOSING_LINE_PATTERN,
    MIDDLE_LINE_PATTERN,
    MISSING_TOKENS,
    OPENING_LINE_PATTERN,
)

_CELL_REGEX = re.compile(f"({CELL_PATTERN}),")
_OPENING, _MIDDLE, _CLOSING = (
    re.compile(pattern.encode())
    for pattern in (OPENING_LINE_PATTERN, MIDDLE_LINE_PATTERN, CLOSING_LINE_PATTERN)
)
_QUOTE_BYTE = ord('"')


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def find_record_starts(lines: list[bytes]) -> np.ndarray:
    """Return the indexes of a file's lines that start a record. An unclosed quote invalidates only its own line."""
    is_start = np.ones(len(lines), bool)
    in_quotes = False
    open_index = 0
    for index, line in enumerate(lines):
        if _QUOTE_BYTE not in line:
            continue
        content = line.rstrip(b"\r\n")
        opens_quote = bool(_OPENING.fullmatch(content))
        if not in_quotes:
            in_quotes, open_index = opens_quote, index
        elif not _MIDDLE.fullmatch(content):
            closes_record = bool(_CLOSING.fullmatch(content))
            is_start[open_index + 1 : index + 1] = not closes_record
            in_quotes = opens_quote and not closes_record
            open_index = index
    return np.flatnonzero(is_start)


def _parse_cells(record: str) -> list[str]:
    return [
        cell[1:-1].replace('""', '"') if cell[:1] == '"' else cell
        for cell in _CELL_REGEX.findall(record + ",")
    ]


class ParsedCells:
    """Unquoted, untrimmed cells of correctly quoted records. Null records and those flagged ``too_many`` have none."""

    def __init__(self, records: pa.Array, column_counts: np.ndarray):
        records = records.fill_null("")
        has_quote = pc.match_substring(records, '"').to_numpy(zero_copy_only=False)
        plain_rows = pc.split_pattern(records.filter(~has_quote), ",")
        parsed_rows = pa.array(
            [_parse_cells(record) for record in records.filter(has_quote).to_pylist()],
            plain_rows.type,
        )
        all_rows = pa.concat_arrays([plain_rows, parsed_rows])
        positions = (
            np.where(
                has_quote, len(plain_rows) + np.cumsum(has_quote), np.cumsum(~has_quote)
            )
            - 1
        )
        offsets = all_rows.offsets.to_numpy()
        counts = np.diff(offsets)[positions]
        self.too_many = counts > column_counts
        self._values, self._starts, self._counts = (
            all_rows.values,
            offsets[positions],
            np.where(self.too_many, 0, counts),
        )
        self._is_token = pc.is_in(all_rows.values, pa.array(MISSING_TOKENS)).to_numpy(
            zero_copy_only=False
        )

    def _locate(
        self, rows: np.ndarray, col_indexes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        in_bounds = (col_indexes >= 0) & (col_indexes < self._counts[rows])
        positions = np.where(in_bounds, self._starts[rows] + col_indexes, 0)
        return positions, ~in_bounds | self._is_token[positions]

    def are_missing(self, rows: np.ndarray, col_indexes: np.ndarray) -> np.ndarray:
        """Return whether the cell at each (row, column) pair is absent or holds a missing-value token."""
        return self._locate(rows, col_indexes)[1]

    def at(self, rows: np.ndarray, col_indexes: np.ndarray) -> pa.Array:
        """Return the cell at each (row, column) pair, or null if it is missing."""
        positions, is_missing = self._locate(rows, col_indexes)
        return self._values.take(pa.array(positions, mask=is_missing))
