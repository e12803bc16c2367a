"""Numeric parsing, clipping and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, lit, regexp_substr, replace, when

from tillcast.functions.columns import ColumnOrName, as_column
from tillcast.functions.text import trim

# A signed decimal number without an exponent.
NUMBER_PATTERN = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"

# Standard promotion rate, used when a discount is given only as a yes/no flag.
PROMOTION_RATE = 0.1
YES_WORDS = ("true", "yes", "y", "t")
NO_WORDS = ("false", "no", "n", "f")

# Differences beyond this many decimal places are floating-point noise.
EXACT_DECIMALS = 9
FLOAT_TOLERANCE = 1e-9


def is_finite(value: ColumnOrName) -> Column:
    """Return false for +/-infinity and NaN, which Spark orders above infinity. Nulls are preserved."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def parse_amount(text: ColumnOrName) -> Column:
    """Extract the first number from text such as ``$1,234.50`` or ``10 pcs``. Double overflow yields infinity."""
    return regexp_substr(replace(text, lit(",")), lit(NUMBER_PATTERN)).cast("double")


def parse_discount_flag(text: ColumnOrName) -> Column:
    """Convert a yes/no flag to a discount rate. Any other text becomes null."""
    flag = F.lower(trim(text))
    return when(flag.isin(*YES_WORDS), PROMOTION_RATE).when(flag.isin(*NO_WORDS), 0.0)


def clip(value: ColumnOrName, lower: Column | float, upper: Column | float) -> Column:
    """Clip a value to the given bounds. Null values are preserved and null bounds are ignored."""
    value = as_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round half to even, first removing floating-point noise that would affect tie-breaking."""
    return bround(bround(value, EXACT_DECIMALS), decimals)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return when(denominator > 0, 100.0 * as_column(numerator) / denominator)
