"""Aggregation of sales lines into a gap-free daily demand series per category.

Lines are aggregated by category and day first, so downstream windows and models see at most one row per category and
calendar day, regardless of how many lines the category has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    weekday,
)
from pyspark.sql.window import WindowSpec

from tillcast.errors import InputError
from tillcast.functions.columns import select_column_by_name, first_matching_condition
from tillcast.functions.dates import is_weekend
from tillcast.functions.numbers import finite, percent
from tillcast.functions.text import trim
from tillcast.operators.file_columns import with_file_metadata
from tillcast.operators.parsing import nullify_non_finite
from tillcast.schema import (
    AMOUNT_COLUMNS,
    MEASURE_COLUMNS,
    PRICE_COLUMNS,
    REQUIRED_COLUMNS,
    imputed_flags,
    require_columns,
)
from tillcast.session import get_shuffle_partitions
from tillcast.settings import WARM_UP_DAYS
from tillcast.sources.scratch import materialize

# Daily aggregates. All are additive, so partial totals for the same day can be merged.
TOTAL_COLUMNS = ("units_sold", "revenue", "n_transactions", "price_sum", "price_count")
DEMAND_COLUMNS = (
    "date",
    "category",
    "units_sold",
    "revenue",
    "avg_price",
    "n_transactions",
)

_EFFECTIVE_PRICE = "if(quantity > 0, revenue / quantity, NULL)"


def category_day_window() -> WindowSpec:
    """Return a window partitioned by category and ordered by date."""
    return Window.partitionBy("category").orderBy("date")


def _with_sales_columns(
    lines: DataFrame, revenue: Column, unit_price: Column
) -> DataFrame:
    sales = lines.withColumns(
        {
            "date": expr("try_cast(transaction_date AS date)"),
            "category": trim("category"),
            "quantity": finite("quantity"),
            "revenue": finite(revenue),
        }
    )
    return sales.withColumn("unit_price", finite(unit_price))


def to_sales(lines: DataFrame) -> DataFrame:
    """Add each line's ``date``, ``revenue`` and ``unit_price``, deriving the last two if the table lacks them."""
    require_columns(lines, REQUIRED_COLUMNS, "the sales table")
    amount_columns = [name for name in AMOUNT_COLUMNS if name in lines.columns]
    price_column = next(
        (name for name in PRICE_COLUMNS if name in amount_columns), None
    )
    if price_column is None and "total_spent" not in amount_columns:
        raise InputError(
            f"the sales table needs total_spent or one of {', '.join(PRICE_COLUMNS)}"
        )
    revenue_sql = (
        "total_spent"
        if "total_spent" in amount_columns
        else f"{price_column} * quantity"
    )
    typed_lines = lines.withColumns(
        {name: expr(f"try_cast({name} AS double)") for name in amount_columns}
    )
    return _with_sales_columns(
        typed_lines, expr(revenue_sql), expr(price_column or _EFFECTIVE_PRICE)
    )


def to_sales_per_file(lines: DataFrame) -> DataFrame:
    """Like ``to_sales``, but choose source columns per file and record them in ``price_source`` and ``revenue_source``."""
    with_metadata = with_file_metadata(
        nullify_non_finite(lines, AMOUNT_COLUMNS), ("total_spent", *PRICE_COLUMNS)
    ).withColumns(
        {
            "revenue_source": expr("if(has_total_spent, 'total_spent', 'price')"),
            "price": select_column_by_name("price_source", PRICE_COLUMNS),
        }
    )
    revenue = expr("if(has_total_spent, total_spent, price * quantity)")
    return _with_sales_columns(
        with_metadata, revenue, expr(f"nvl2(price_source, price, {_EFFECTIVE_PRICE})")
    )


def exclusion_reason() -> Column:
    """Return the reason a sale is excluded from the series, or null. Missing revenue must not be treated as zero."""
    return first_matching_condition(
        {
            "no_key": expr("date IS NULL OR coalesce(category, '') = ''"),
            "bad_quantity": expr("quantity IS NULL OR quantity < 0"),
            "bad_revenue": isnull("revenue"),
        }
    )


def filter_usable_sales(sales: DataFrame) -> DataFrame:
    """Keep the sales that have no exclusion reason."""
    return sales.filter(isnull(exclusion_reason()))


def summarize_exclusions(sales: DataFrame) -> DataFrame:
    """Count each file's used lines, excluded lines by reason, and units excluded for missing revenue."""
    return (
        sales.withColumn("loss", exclusion_reason())
        .groupBy("source_file")
        .agg(
            count("*").alias("lines_in"),
            *(
                expr(f"count_if(loss = '{reason}') AS {reason}")
                for reason in ("no_key", "bad_quantity", "bad_revenue")
            ),
            expr("count_if(loss IS NULL) AS used"),
            expr("sum(if(loss = 'bad_revenue', quantity, 0)) AS units_lost"),
        )
    )


def sum_by_day(
    sales: DataFrame, keys: Sequence[str] = (), extra_aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` and any ``extra_aggregates`` by ``keys``, date and category, for days with sales."""
    return sales.groupBy(*keys, "date", "category").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
        count("*").alias("n_transactions"),
        expr("coalesce(sum(unit_price), 0) AS price_sum"),
        count("unit_price").alias("price_count"),
        *extra_aggregates,
    )


def daily_totals(lines: DataFrame) -> DataFrame:
    """Aggregate usable lines into ``TOTAL_COLUMNS`` per category and day. Supports streaming DataFrames."""
    # Implied by ``filter_usable_sales``, but only predicates this simple can be pushed down to a Parquet scan.
    pushdown_filter = "transaction_date IS NOT NULL AND category IS NOT NULL AND try_cast(quantity AS double) >= 0"
    return sum_by_day(
        filter_usable_sales(
            to_sales(
                require_columns(lines, REQUIRED_COLUMNS, "the sales table").filter(
                    pushdown_filter
                )
            )
        )
    )


def with_avg_price(totals: DataFrame) -> DataFrame:
    """Add the day's mean unit price, falling back to revenue per unit, then to 0 if no units were sold."""
    return totals.withColumn(
        "avg_price",
        expr(
            "coalesce(try_divide(price_sum, price_count), try_divide(revenue, units_sold), 0)"
        ),
    )


def fill_gaps(totals: DataFrame) -> DataFrame:
    """Zero-fill missing days between each category's first and last date, without extending that range."""
    days_to_next = coalesce(
        datediff(lead("date").over(category_day_window()), "date"), lit(1)
    )
    days = totals.withColumn("days", days_to_next).withColumn(
        "offset", explode(expr("sequence(0, days - 1)"))
    )
    return days.selectExpr(
        "date_add(date, offset) AS date",
        "category",
        *(f"if(offset = 0, {name}, 0) AS {name}" for name in TOTAL_COLUMNS),
    )


def with_calendar(days: DataFrame) -> DataFrame:
    """Add weekday columns, a zero-based ``day_index`` and the category's ``last_index`` to a gap-free series."""
    unbounded_window = category_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return days.withColumns(
        {
            "day_of_week": weekday("date"),
            "is_weekend": is_weekend("date").cast("int"),
            "day_index": row_number().over(category_day_window()) - 1,
            "last_index": count("*").over(unbounded_window).cast("int") - 1,
        }
    )


def build_series_from_totals(totals: DataFrame) -> DataFrame:
    """Build the daily series used by all models. Repartitions by category to keep parallelism even on small data."""
    repartitioned = totals.repartition(
        get_shuffle_partitions(totals.sparkSession), "category"
    )
    return with_calendar(
        with_avg_price(fill_gaps(repartitioned)).select(*DEMAND_COLUMNS)
    )


def build_daily_series(lines: DataFrame) -> DataFrame:
    """Build the daily series from sales lines."""
    return build_series_from_totals(daily_totals(lines))


def materialize_daily_series(lines: DataFrame) -> DataFrame:
    """Like ``build_daily_series``, but scan the lines once, eagerly, for plans that reuse the series."""
    return build_series_from_totals(materialize(daily_totals(lines), "daily-totals"))


def compute_imputed_shares(lines: DataFrame) -> DataFrame:
    """Compute the share of imputed demand in cleaned lines, per category and day."""
    is_imputed = " OR ".join(imputed_flags(MEASURE_COLUMNS))
    days = (
        filter_usable_sales(to_sales(lines))
        .groupBy("date", "category")
        .agg(
            count("*").alias("n_transactions"),
            expr(f"count_if({is_imputed}) AS imputed_lines"),
            F.sum("quantity").alias("units_sold"),
            expr("sum(if(quantity_was_imputed, quantity, 0)) AS imputed_units"),
        )
    )
    return days.withColumn("imputed_units_pct", percent("imputed_units", "units_sold"))


def summarize_active_periods(totals: DataFrame) -> DataFrame:
    """Return each category's date range, number of days with sales, and longest gap without sales."""
    gaps = totals.withColumn(
        "gap", datediff("date", lag("date").over(category_day_window())) - 1
    )
    periods = gaps.groupBy("category").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        expr("datediff(max(date), min(date)) + 1 AS total_days"),
        expr("int(count(*)) AS sales_days"),
        expr("coalesce(max(gap), 0) AS longest_gap"),
    )
    return periods.withColumn("past_warm_up", col("total_days") > WARM_UP_DAYS)
