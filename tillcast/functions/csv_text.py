"""Column expressions for parsing CSV text.

Spark's CSV reader needs one schema for all files and silently repairs malformed quoting. Each sales file has its own
header, and malformed records must be quarantined, so records are validated and split here. All patterns use
possessive quantifiers, so they run in linear time and constant stack space regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    rlike,
    split,
    startswith,
    substring,
    transform,
    when,
)

from tillcast.functions.columns import ColumnOrName

# Tokens that represent missing values in spreadsheet and DataFrame exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
CELL_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^,]*+)'
_UNCLOSED_RECORD_PATTERN = f'(?:{CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}'

RECORD_PATTERN = f"{CELL_PATTERN}(?:,{CELL_PATTERN})*+"
# A line that starts a record and ends inside a quoted cell.
OPENING_LINE_PATTERN = _UNCLOSED_RECORD_PATTERN
# A line that both starts and ends inside a quoted cell.
MIDDLE_LINE_PATTERN = f'{_QUOTED_CONTENT_PATTERN}(?:",{_UNCLOSED_RECORD_PATTERN})?'
# A line that starts inside a quoted cell and completes the record.
CLOSING_LINE_PATTERN = f'{_QUOTED_CONTENT_PATTERN}"(?:,{CELL_PATTERN})*+'


def has_quote(text: ColumnOrName) -> Column:
    """Return true if the text contains a double quote. Text without one can skip regex parsing."""
    return contains(text, lit('"'))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return true if the entire string matches the pattern."""
    return rlike(text, lit(rf"\A{pattern}\z"))


def strip_line_ending(line: str) -> Column:
    """Remove a trailing LF, CRLF or CR. Operates on bytes because the line may not be valid UTF-8."""
    eol_length = rf"CASE WHEN endswith({line}, '\r\n') THEN 2 ELSE int(endswith({line}, '\n') OR endswith({line}, '\r')) END"
    return expr(
        f"string(substring(binary({line}), 1, octet_length({line}) - {eol_length}))"
    )


def is_badly_quoted(record: ColumnOrName) -> Column:
    """Return true if a quoted cell is unclosed, or a character other than a comma follows its closing quote."""
    return has_quote(record) & ~matches(record, RECORD_PATTERN)


def _unquote(cell: Column) -> Column:
    content = substring(cell, 2, length(cell) - 2)
    return when(
        startswith(cell, lit('"')), replace(content, lit('""'), lit('"'))
    ).otherwise(cell)


def split_cells(record: ColumnOrName) -> Column:
    """Split a correctly quoted record into unquoted, untrimmed cells."""
    quoted_cells = regexp_extract_all(
        concat(record, lit(",")), lit(f"({CELL_PATTERN}),"), 1
    )
    return when(has_quote(record), transform(quoted_cells, _unquote)).otherwise(
        split(record, ",")
    )


def nullify_missing_tokens(cells: ColumnOrName) -> Column:
    """Replace each missing-value token in the array with null."""
    return transform(cells, lambda cell: when(~cell.isin(*MISSING_TOKENS), cell))
