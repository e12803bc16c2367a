"""Point-in-time cleaning that prevents data leakage in backtests.

Standard cleaning computes medians and outlier fences over whole files, so a later sale can affect an earlier one.
Here each line is cleaned with statistics from the training window of the models that forecast its date.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, datediff, rint, to_date, unix_date

from tillcast.operators import repair
from tillcast.operators.groups import QUARTILES
from tillcast.operators.lookups import join_lookup
from tillcast.operators.parsing import (
    apply_discount_scale,
    discount_scale_aggregates,
    discount_scale,
)
from tillcast.operators.ranking import count_values, quantile_columns
from tillcast.operators.refits import RefitCalendar
from tillcast.schema import MEASURE_COLUMNS


def with_fit_dates(lines: DataFrame, calendar: RefitCalendar) -> DataFrame:
    """Add each valid line's ``date``, its ``day_index`` within the category, and its serving model's ``fit_date``."""
    dated_lines = lines.withColumn("date", to_date("transaction_date"))
    date_ranges = dated_lines.groupBy("category").agg(
        F.min("date").alias("first_date"),
        F.expr("datediff(max(date), min(date)) AS last_index"),
    )
    indexed = join_lookup(dated_lines, date_ranges, ["category"]).withColumn(
        "day_index", datediff("date", "first_date")
    )
    return indexed.withColumn("fit_date", calendar.serving_fit_date())


def _with_window_quantiles(
    lines: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    calendar: RefitCalendar,
) -> DataFrame:
    """Add each line's training window quantiles. Days used by the same fits are pre-aggregated before the explode."""
    counts = count_values(
        calendar.with_fits_trained(lines),
        ["category", "first_fit", "last_fit"],
        columns,
    )
    counts_by_fit = counts.withColumn("fit_date", calendar.each_fit_trained()).drop(
        "first_fit", "last_fit"
    )
    return join_lookup(
        lines,
        quantile_columns(counts_by_fit, calendar.fit_keys, columns, probabilities),
        calendar.fit_keys,
    )


def impute_and_cap(
    lines: DataFrame, columns: Sequence[str], calendar: RefitCalendar
) -> DataFrame:
    """Impute nulls and cap outliers in ``with_fit_dates`` output using the training window's raw values, if any."""
    with_quantiles = _with_window_quantiles(
        lines, columns, QUARTILES | {"median": 0.5}, calendar
    )
    imputed_columns = {name: coalesce(name, f"{name}_median") for name in columns}
    return (
        repair.clip_to_fences(with_quantiles, columns)
        .withColumns(imputed_columns)
        .select(*lines.columns)
    )


def scale_discounts(lines: DataFrame, history_days: int) -> DataFrame:
    """Scale each discount based on its file's values in the trailing ``history_days``, including the line's date."""
    keys = ["source_file", "date"]
    daily_stats = lines.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in discount_scale_aggregates().items())
    )
    trailing_window = (
        Window.partitionBy("source_file")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - history_days, 0)
    )
    rolling_stats = daily_stats.withColumns(
        {
            "greatest": F.max("greatest").over(trailing_window),
            "only_flags": bool_and("only_flags").over(trailing_window),
        }
    )
    return apply_discount_scale(
        join_lookup(lines, rolling_stats.select(*keys, discount_scale()), keys)
    )


def repair_lines(lines: DataFrame, calendar: RefitCalendar) -> DataFrame:
    """Scale discounts, impute medians, cap outliers and recompute totals for valid, parsed lines."""
    scaled = scale_discounts(with_fit_dates(lines, calendar), calendar.history_days)
    capped = impute_and_cap(scaled, MEASURE_COLUMNS, calendar).withColumn(
        "quantity", rint("quantity")
    )
    with_totals = repair.recompute_totals(capped)
    return repair.cap_totals(
        _with_window_quantiles(with_totals, ["total_spent"], QUARTILES, calendar)
    )
