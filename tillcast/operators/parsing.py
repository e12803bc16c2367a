"""Parse string columns into typed columns.

Each step computes its expensive expression in one projection and uses it in the next, so Spark evaluates it only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, isnull, transform, when

from tillcast.functions import dates, numbers, text
from tillcast.operators.groups import FILE_KEYS, Groups
from tillcast.schema import AMOUNT_COLUMNS, LABEL_COLUMNS


def normalize_labels(rows: DataFrame) -> DataFrame:
    """Trim and title-case labels, and replace placeholders such as ``NONE`` with null.

    Country placeholders are kept because they may be valid codes, and country codes are upper-cased.
    """
    return rows.withColumns(
        text.trim_and_title_case(LABEL_COLUMNS)
        | {"country": text.normalize_country("country")}
    )


def normalize_vocabulary(rows: DataFrame) -> DataFrame:
    """Map the already normalized gender and channel labels to their canonical values."""
    return rows.withColumns(
        {
            "gender": text.normalize_gender("gender"),
            "channel": text.normalize_channel("channel"),
        }
    )


def nullify_non_finite(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return rows.withColumns({name: numbers.finite(name) for name in columns})


def parse_amounts(rows: DataFrame) -> DataFrame:
    """Parse prices, quantity and total as numbers. ``unparsed`` counts the non-null values that failed to parse."""
    raw_amounts = array(*AMOUNT_COLUMNS)
    parsed = rows.withColumn(
        "amounts",
        transform(transform(raw_amounts, numbers.parse_amount), numbers.finite),
    )
    failure_count_sql = " + ".join(
        f"int({name} IS NOT NULL AND amounts[{i}] IS NULL)"
        for i, name in enumerate(AMOUNT_COLUMNS)
    )
    amounts = {name: expr(f"amounts[{i}]") for i, name in enumerate(AMOUNT_COLUMNS)}
    return parsed.withColumns(amounts | {"unparsed": expr(failure_count_sql)}).drop(
        "amounts"
    )


def parse_dates(rows: DataFrame) -> DataFrame:
    """Parse ``transaction_date`` as a timestamp without time zone."""
    for step in (text.trim, dates.parse_date, dates.plausible_date):
        rows = rows.withColumn("transaction_date", step("transaction_date"))
    return rows


def add_date_parts(rows: DataFrame) -> DataFrame:
    """Add the year, month, day and weekday name of each sale."""
    return rows.withColumns(dates.date_parts("transaction_date"))


def read_discounts(rows: DataFrame) -> DataFrame:
    """Parse numeric discounts into an unscaled ``discount_number``, and yes/no values into a rate."""
    parsed = rows.withColumn(
        "discount_number", numbers.parse_amount("discount_applied")
    )
    flag_rate = when(
        isnull("discount_number"), numbers.parse_discount_flag("discount_applied")
    )
    return nullify_non_finite(parsed, ["discount_number"]).withColumn(
        "discount_applied", flag_rate
    )


def discount_scale_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that ``discount_scale`` depends on."""
    return {
        "greatest": F.max("discount_number"),
        "only_flags": expr("bool_and(discount_number IN (0, 1))"),
    }


def discount_scale() -> Column:
    """Infer a single discount scale per file, so that 0.9 and 15 are not interpreted as 90% and 15%."""
    return expr(
        "CASE WHEN greatest IS NULL THEN 'none' WHEN only_flags THEN 'flag' WHEN greatest > 1 THEN 'percent' "
        "ELSE 'rate' END AS discount_scale"
    )


def apply_discount_scale(rows: DataFrame) -> DataFrame:
    """Convert ``discount_number`` to a rate between 0 and 1 using the row's ``discount_scale``."""
    scaled = expr(
        f"CASE discount_scale WHEN 'flag' THEN discount_number * {numbers.PROMOTION_RATE}D "
        "WHEN 'percent' THEN discount_number / 100 ELSE discount_number END"
    )
    rate = numbers.clip(coalesce(scaled, "discount_applied"), 0.0, 1.0)
    return rows.withColumn("discount_applied", rate).drop("discount_number")


def scale_discounts(rows: DataFrame, groups: Groups) -> DataFrame:
    """Infer each file's discount scale and apply it to the output of ``read_discounts``."""
    with_stats = groups.aggregate(rows, FILE_KEYS, discount_scale_aggregates())
    return apply_discount_scale(with_stats.select(*rows.columns, discount_scale()))


def parse_rows(rows: DataFrame) -> DataFrame:
    """Apply all row-level parsing rules. Discounts still need to be scaled per file."""
    # The steps are independent. This order keeps generated methods within the JVM's compilation size limit.
    for step in (
        parse_amounts,
        parse_dates,
        normalize_labels,
        normalize_vocabulary,
        read_discounts,
    ):
        rows = step(rows)
    return rows.drop("unparsed")
