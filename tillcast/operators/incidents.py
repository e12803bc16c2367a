"""Incident detection on daily sales: anomaly episodes, stockouts and store-level alert attribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    unix_date,
    zeroifnull,
)

from tillcast.functions.text import trim_to_null
from tillcast.operators.anomalies import with_z_scores
from tillcast.operators.demand import (
    TOTAL_COLUMNS,
    category_day_window,
    build_series_from_totals,
    sum_by_day,
)
from tillcast.operators.lookups import join_lookup
from tillcast.operators.parsing import nullify_non_finite
from tillcast.operators.repair import UNKNOWN
from tillcast.schema import shop_key_columns
from tillcast.sources.scratch import materialize

# Baseline length in trading days before a sales gap. A category is steady if it sold on at least half of them.
BASELINE_DAYS = 28
MIN_STEADY_DAYS = 14
# Minimum expected sales lines for a gap to be reported. At this level, the chance of zero sales is below 1%.
MIN_MISSED_LINES = 5


def find_anomaly_episodes(facts: DataFrame) -> DataFrame:
    """Group each category's consecutive anomalous days into episodes, with peak z-score and total forecast error.

    Rows with a null date or category are dropped, and duplicate rows for a day are averaged.
    """
    series_keys = [*shop_key_columns(facts), "category"]
    flagged = facts.filter("any_anomaly").dropna(subset=["date", "category"])
    alerts = nullify_non_finite(
        flagged, ["actual_units", "production_forecast", "z_score"]
    )
    daily_alerts = alerts.groupBy(*series_keys, "date").agg(
        avg("actual_units").alias("units"),
        expr("avg(actual_units - production_forecast) AS gap"),
        expr("max(abs(z_score)) AS z"),
    )
    episode_key = date_sub(
        "date", row_number().over(Window.partitionBy(*series_keys).orderBy("date"))
    )
    episodes = (
        daily_alerts.withColumn("run", episode_key)
        .groupBy(*series_keys, "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("days"),
            F.sum("units").alias("actual_units"),
            F.sum("gap").alias("forecast_error"),
            F.max("z").alias("peak_abs_z_score"),
        )
    )
    return episodes.drop("run")


def find_stockout_periods(daily_totals: DataFrame) -> DataFrame:
    """Find consecutive trading days with no sales in a steadily selling category, and estimate the lost units.

    ``daily_totals`` has one row per category and day with sales. Days with no sales in any category are treated as
    closed and excluded. A period that reaches the final day is ``still_open``. Z-scores miss most stockouts, because
    zero is rarely far enough below the mean.
    """
    daily_totals = materialize(daily_totals, "daily-totals")
    # An unpartitioned window is safe here: the calendar has one row per day, regardless of sales volume.
    date_window = Window.orderBy("date")
    calendar = (
        daily_totals.select("date")
        .distinct()
        .withColumns(
            {
                "opening": row_number().over(date_window),
                "next_date": lead("date").over(date_window),
                "previous_date": lag("date").over(date_window),
            }
        )
        .selectExpr(
            "*",
            "max(date) OVER () AS final_date",
            "max(opening) OVER () AS final_opening",
        )
    )

    baseline_window = (
        Window.partitionBy("category")
        .orderBy("opening")
        .rangeBetween(1 - BASELINE_DAYS, 0)
    )
    next_sale_index = lead("opening").over(category_day_window())
    gaps = join_lookup(daily_totals, calendar, ["date"]).select(
        "category",
        col("next_date").alias("first_date"),
        coalesce(lead("previous_date").over(category_day_window()), "final_date").alias(
            "last_date"
        ),
        (coalesce(next_sale_index - 1, "final_opening") - col("opening")).alias("days"),
        isnull(next_sale_index).alias("still_open"),
        count("*").over(baseline_window).alias("selling_days"),
        F.sum("n_transactions").over(baseline_window).alias("lines_before"),
        F.sum("units_sold").over(baseline_window).alias("units_before"),
    )
    is_stockout = f"selling_days >= {MIN_STEADY_DAYS} AND days * lines_before >= {MIN_MISSED_LINES * BASELINE_DAYS}"
    return gaps.filter(is_stockout).selectExpr(
        "category",
        "first_date",
        "last_date",
        "days",
        "still_open",
        f"days * lines_before / {BASELINE_DAYS} AS missed_lines",
        f"days * units_before / {BASELINE_DAYS} AS missed_units",
    )


def split_alerts_by_store(sales: DataFrame) -> DataFrame:
    """Attribute each z-score alert in the usable ``sales`` to the stores that had sold its category by that day.

    ``usual_units`` is a store's prior units divided by the category's prior days, and ``share_pct`` is its share of
    the alert's excess. Alerts are joined to stores as one array per category, bounded by the number of calendar days.
    """
    store_sales = sales.withColumn(
        "store", coalesce(trim_to_null("location"), lit(UNKNOWN))
    )
    store_totals = materialize(sum_by_day(store_sales, ["store"]), "store-days")
    series = build_series_from_totals(
        store_totals.groupBy("date", "category").agg(
            *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
        )
    )
    prior_mean = avg("units_sold").over(
        category_day_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = with_z_scores(
        series.withColumn("excess", col("units_sold") - prior_mean)
    ).filter("z_score_flag")
    alerts = flagged.groupBy("category").agg(
        expr("collect_list((date, anomaly_type, day_index, excess)) AS alerts")
    )

    first_sale_dates = store_totals.groupBy("category", "store").agg(
        F.min("date").alias("opened")
    )
    store_alerts = join_lookup(first_sale_dates, alerts, ["category"]).selectExpr(
        "category", "store", "inline(filter(alerts, alert -> alert.date >= opened))"
    )
    store_window = Window.partitionBy("category", "store").orderBy(unix_date("date"))
    with_units = store_alerts.unionByName(
        store_totals, allowMissingColumns=True
    ).withColumns(
        {
            "units": zeroifnull(
                F.sum("units_sold").over(store_window.rangeBetween(0, 0))
            ),
            "earlier": zeroifnull(
                F.sum("units_sold").over(
                    store_window.rangeBetween(Window.unboundedPreceding, -1)
                )
            ),
        }
    )
    return with_units.dropna(subset="anomaly_type").selectExpr(
        "date",
        "category",
        "store",
        "anomaly_type",
        "units",
        "earlier / day_index AS usual_units",
        "units - usual_units AS excess_units",
        "100 * excess_units / excess AS share_pct",
    )
