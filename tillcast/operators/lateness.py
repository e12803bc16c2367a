"""Late-arriving sales, whose date the models have already processed.

A delivery consists of all lines that arrive on one calendar day. A sale is late if an earlier delivery contained a
sale in the same category with the same or a later date. Watermarks are computed per category and delivery, not per line.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, to_date

from tillcast.functions.columns import first_matching_condition
from tillcast.operators.anomalies import with_z_scores
from tillcast.operators.demand import (
    TOTAL_COLUMNS,
    to_sales,
    build_series_from_totals,
    sum_by_day,
    filter_usable_sales,
)
from tillcast.operators.lookups import join_lookup
from tillcast.sources.scratch import materialize

DELIVERY_KEYS = ["category", "delivered_on"]
IS_LATE = "coalesce(date <= last_date, false)"


def get_delivered_sales(lines: DataFrame) -> DataFrame:
    """Return the usable sales with their arrival date as ``delivered_on``."""
    return filter_usable_sales(to_sales(lines)).withColumn(
        "delivered_on", to_date("arrived_at")
    )


def compute_delivery_watermarks(sales: DataFrame) -> DataFrame:
    """Return the max sales ``date`` per category and delivery, and the max over prior deliveries as ``last_date``."""
    prior_window = (
        Window.partitionBy("category")
        .orderBy("delivered_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_dates = sales.groupBy(*DELIVERY_KEYS).agg(F.max("date").alias("date"))
    return max_dates.withColumn("last_date", F.max("date").over(prior_window))


def with_last_date(sales: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add ``last_date``, the category's watermark at the time each sale arrived."""
    return join_lookup(sales, watermarks.drop("date"), DELIVERY_KEYS)


def find_restatements(lines: DataFrame) -> DataFrame:
    """Find the days whose units or z-score alert change when late-arriving sales are included."""
    delivery_totals = materialize(
        sum_by_day(get_delivered_sales(lines), ["delivered_on"]), "deliveries"
    )
    watermarked = with_last_date(
        delivery_totals, compute_delivery_watermarks(delivery_totals)
    )

    def score_days(df: DataFrame, suffix: str) -> DataFrame:
        totals = df.groupBy("date", "category").agg(
            *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
        )
        scored = with_z_scores(build_series_from_totals(totals))
        return scored.selectExpr(
            "date",
            "category",
            f"units_sold AS units_{suffix}",
            f"z_score_flag AS flag_{suffix}",
        )

    join_keys = ["date", "category"]
    increased_days = (
        watermarked.filter(f"{IS_LATE} AND units_sold > 0")
        .select(*join_keys, lit(True).alias("grown"))
        .distinct()
    )
    comparison = score_days(delivery_totals, "after").join(
        score_days(watermarked.filter(f"NOT {IS_LATE}"), "before"), join_keys, "left"
    )
    change_conditions = {
        "new_day": isnull("flag_before"),
        "alert_raised": expr("flag_after AND NOT flag_before"),
        "alert_withdrawn": expr("flag_before AND NOT flag_after"),
        "units_only": col("grown"),
    }
    changed = (
        comparison.join(increased_days, join_keys, "left")
        .withColumn("change", first_matching_condition(change_conditions))
        .dropna(subset="change")
    )
    return changed.select(
        *join_keys, "units_before", "units_after", "flag_before", "flag_after", "change"
    )
