"""Mixed-format date parsing and calendar attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_format,
    date_sub,
    dayofmonth,
    find_in_set,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    to_date,
    weekday,
    when,
    year,
)

from tillcast.functions.columns import ColumnOrName, as_column

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Year range of a nanosecond timestamp, so that every sales date can round-trip through pandas.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_YEAR = "(?<year>[0-9]{4})"
_SHORT_YEAR = "(?<year>[0-9]{2})"
_MONTH = "(?<month>0?[1-9]|1[0-2])"
_MONTH_NAME = (
    "(?<month>(?i:" + "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES) + "))"
)
_DAY = "(?<day>[0-9]{1,2})"
_TIME = "(?<time>(?:[ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?)"
_ISO = "${year}-${month}-${day}${time}"

# Numeric date patterns and their ISO replacements, in priority order. Month-first applies only if day-first fails.
NUMERIC_DATE_PATTERNS = (
    (f"{_YEAR}[-/.]{_MONTH}[-/.]{_DAY}{_TIME}", _ISO),
    (f"{_DAY}[-/.]{_MONTH}[-/.]{_YEAR}{_TIME}", _ISO),
    (f"{_DAY}[-/.]{_MONTH}[-/.]{_SHORT_YEAR}{_TIME}", "20" + _ISO),
    (f"{_MONTH}[-/.]{_DAY}[-/.]{_YEAR}{_TIME}", _ISO),
    (f"{_MONTH}[-/.]{_DAY}[-/.]{_SHORT_YEAR}{_TIME}", "20" + _ISO),
    (_YEAR + "(?<month>[0-9]{2})(?<day>[0-9]{2})", "${year}-${month}-${day}"),
    (_YEAR, "${year}-1-1"),
)
MONTH_NAME_DATE_PATTERNS = (
    f"{_DAY} {_MONTH_NAME} {_YEAR}{_TIME}",
    f"{_MONTH_NAME} {_DAY}, {_YEAR}{_TIME}",
)


def _replace_if_matches(text: ColumnOrName, pattern: str, replacement: str) -> Column:
    anchored_pattern = lit(rf"\A{pattern}\z")
    return when(
        rlike(text, anchored_pattern),
        regexp_replace(text, anchored_pattern, lit(replacement)),
    )


def parse_date(trimmed: ColumnOrName) -> Column:
    """Parse trimmed text as ``timestamp_ntz``, preferring day-first. Invalid or unrecognized dates become null."""
    numeric_dates = [
        _replace_if_matches(trimmed, pattern, replacement)
        for pattern, replacement in NUMERIC_DATE_PATTERNS
    ]
    date_template = coalesce(
        *(
            _replace_if_matches(trimmed, pattern, "${year}-#-${day}${time}")
            for pattern in MONTH_NAME_DATE_PATTERNS
        )
    )
    month_name = lower(regexp_extract(trimmed, "[A-Za-z]{3}", 0))
    month = find_in_set(month_name, lit(",".join(name[:3] for name in MONTH_NAMES)))
    return coalesce(
        *numeric_dates, replace(date_template, lit("#"), month.cast("string"))
    ).try_cast("timestamp_ntz")


def plausible_date(moment: ColumnOrName) -> Column:
    """Return the timestamp, or null if its year is outside the supported range."""
    return when(year(moment).between(FIRST_YEAR, LAST_YEAR), as_column(moment))


def date_parts(moment: ColumnOrName) -> dict[str, Column]:
    """Return the transaction year, month, day and weekday name, keyed by output column name."""
    return {
        "transaction_year": year(moment),
        "transaction_month": F.month(moment),
        "transaction_day": dayofmonth(moment),
        "transaction_day_name": date_format(to_date(moment), "EEEE"),
    }


def is_weekend(date_col: ColumnOrName) -> Column:
    """Return true if the date is a Saturday or Sunday."""
    return weekday(date_col) >= 5


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Monday of the week containing the date."""
    return date_sub(date_col, weekday(date_col))
