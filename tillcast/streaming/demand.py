"""Incrementally update daily demand and the dashboard tables from a stream of sales lines.

Jobs that accept arbitrarily late data keep no streaming state: each batch's totals are merged into the stored table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    datediff,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    sqrt,
    struct,
    to_date,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tillcast.functions.numbers import percent, round_half_even
from tillcast.operators import demand, star
from tillcast.operators.anomalies import with_z_score_flags
from tillcast.operators.forecasts import with_baseline, with_production_forecast
from tillcast.plans.incremental import DAILY_DEMAND, upsert_days
from tillcast.session import run_concurrently
from tillcast.settings import SEASON_DAYS
from tillcast.sources import scratch
from tillcast.sources.store import Draft, Snapshot, Store, list_month_partitions
from tillcast.streaming.runner import append_to_table, publish_batches

CLOSED_DAYS = "closed_days"
GRACE_DAYS = 2
SECONDS_PER_DAY = 86_400
# Each fact row stores its series' running statistics through its own date, so processing can resume from any day.
RUNNING_STATS_SCHEMA = "struct<days: bigint, units: double, m2: double, revenue: double, errors: double, alerts: bigint>"


def to_event_time(date_column: str) -> Column:
    """Convert a date to an event time at midnight UTC, regardless of the session time zone."""
    return expr(
        f"timestamp_seconds(unix_date(date({date_column})) * {SECONDS_PER_DAY}L)"
    )


def _sum_daily_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*star.KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in demand.TOTAL_COLUMNS)
    )


def _merge_daily_demand(draft: Draft, new: DataFrame) -> None:
    months = list_month_partitions(new, "date")
    combined = new.unionByName(
        draft.read_or_empty(DAILY_DEMAND, new, months).select(*new.columns)
    )
    draft.write_months(
        DAILY_DEMAND, demand.with_avg_price(_sum_daily_totals(combined)), "date", months
    )


def keep_daily_demand(lines: DataFrame, store: Store) -> DataFrame:
    """Update and return ``daily_demand``, accepting arbitrarily late lines and rewriting only the affected months."""
    snapshot = publish_batches(
        lines, store, _merge_daily_demand, condense=demand.daily_totals
    )
    return snapshot.read(DAILY_DEMAND).select(*demand.DEMAND_COLUMNS)


def aggregate_closed_days(lines: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Return a stream of final daily totals, emitting each once arrival time passes the end of its grace period.

    Windows are based on sale time but must be closed by arrival time. Spark uses the minimum of two watermarks: one
    over both sale and arrival times, the other over arrival times only. A future-dated sale therefore cannot close a
    window early.
    """
    is_accepted = isnull(demand.exclusion_reason()) & (
        datediff(to_date("arrived_at"), "date") <= grace_days
    )
    arrival_time = to_event_time("arrived_at").alias("moment")
    sale = struct("category", "quantity", "revenue")
    event_array = array(
        struct(arrival_time, lit(None).alias("sale")),
        when(
            is_accepted,
            struct(to_event_time("date").alias("moment"), sale.alias("sale")),
        ),
    )
    delay = f"{grace_days} days"
    events = (
        demand.to_sales(lines)
        .select(inline(array_compact(event_array)))
        .withWatermark("moment", delay)
    )
    arrivals = lines.select(arrival_time).withWatermark("moment", delay)
    totals = (
        events.unionByName(arrivals, allowMissingColumns=True)
        .groupBy(F.window("moment", "1 day"), "sale.category")
        .agg(
            F.sum("sale.quantity").alias("units_sold"),
            F.sum("sale.revenue").alias("revenue"),
            F.count("sale").alias("n_transactions"),
        )
    )
    date_expr = (
        f"date_from_unix_date(unix_seconds(window.start) div {SECONDS_PER_DAY}) AS date"
    )
    return totals.filter("n_transactions > 0").selectExpr(
        date_expr, "category", "units_sold", "revenue", "n_transactions"
    )


def append_closed_days(
    lines: DataFrame, store: Store, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Append each day's final totals to ``closed_days`` exactly once, and return that table."""
    return append_to_table(aggregate_closed_days(lines, grace_days), store, CLOSED_DAYS)


def _compute_incremental_facts(totals: DataFrame, start_dates: DataFrame) -> DataFrame:
    """Compute the facts that need no fitted model, from each category's ``start`` date onward.

    ``totals`` must include a one-week lookback. ``before`` holds the running statistics (``so_far``) of the day before
    ``start``, or null.
    """
    series = with_production_forecast(
        with_baseline(demand.build_series_from_totals(totals))
    ).join(start_dates, "category")
    series = series.filter("date >= start").withColumns(
        {
            "before": expr(
                f"coalesce(before, CAST((0, 0, 0, 0, 0, 0) AS {RUNNING_STATS_SCHEMA}))"
            ),
            "error": expr("units_sold - production_forecast"),
        }
    )
    preceding, cumulative = (
        demand.category_day_window().rowsBetween(Window.unboundedPreceding, end)
        for end in (-1, 0)
    )

    def running_sum(field: str, value: Column | str, window: Window) -> Column:
        return col("before")[field] + coalesce(F.sum(value).over(window), lit(0))

    def running_m2(window: Window) -> Column:
        """Combine the sums of squared deviations (M2) of the stored days and the window, following Chan et al."""
        count = F.count("*").over(window)
        stored_count = col("before.days")
        mean_delta = avg("units_sold").over(window) - try_divide(
            "before.units", stored_count
        )
        m2_within = var_pop("units_sold").over(window) * count
        m2_between = try_divide(
            mean_delta**2 * stored_count * count, stored_count + count
        )
        return col("before.m2") + zeroifnull(m2_within) + zeroifnull(m2_between)

    past_days = running_sum("days", lit(1), preceding)
    scored = with_z_score_flags(
        series.withColumns(
            {
                "day_index": past_days,
                "past_mean": try_divide(
                    running_sum("units", "units_sold", preceding), past_days
                ),
                "past_stddev": sqrt(try_divide(running_m2(preceding), past_days - 1)),
            }
        )
    )
    running_stats = struct(
        col("day_index") + 1,
        running_sum("units", "units_sold", cumulative),
        running_m2(cumulative),
        running_sum("revenue", "revenue", cumulative),
        running_sum("errors", F.abs("error"), cumulative),
        running_sum("alerts", expr("int(z_score_flag)"), cumulative),
    )
    return scored.withColumn(
        "so_far", running_stats.cast(RUNNING_STATS_SCHEMA)
    ).selectExpr(
        *star.KEY_COLUMNS,
        "units_sold AS actual_units",
        "revenue",
        "n_transactions",
        "production_forecast",
        "production_model",
        "error AS forecast_error_production",
        "z_score_flag AS any_anomaly",
        "so_far",
    )


def _compute_kpis(facts: DataFrame) -> DataFrame:
    """Compute the same KPIs as ``star.build_kpis``, using only each series' latest running statistics."""
    latest = facts.groupBy("category").agg(
        F.max("date").alias("last_date"), max_by("so_far", "date").alias("so_far")
    )
    return (
        latest.select("*", "so_far.*")
        .selectExpr(
            "category",
            "last_date",
            "units AS total_units",
            "revenue AS total_revenue",
            "units / days AS avg_daily_units",
            "alerts AS anomaly_days",
            "days AS total_days",
            "double(NULL) AS avg_prophet_mae",
            f"if(days > {SEASON_DAYS}, errors / (days - {SEASON_DAYS}), NULL) AS avg_production_mae",
        )
        .withColumn(
            "anomaly_rate_pct",
            round_half_even(percent("anomaly_days", "total_days"), 1),
        )
    )


def _restate_facts(draft: Draft, new: DataFrame) -> None:
    """Merge a batch's daily totals and recompute each category from its earliest changed date.

    Month partitions before the lookback period are not read.
    """
    start_dates = new.groupBy("category").agg(F.min("date").alias("start"))
    if star.FACTS in draft:
        start_dates = start_dates.join(
            draft.read(star.KPIS), "category", "left"
        ).selectExpr("category", "least(start, last_date + 1) AS start", "last_date")
        start_dates = scratch.materialize(start_dates, "starts")
        required_dates = start_dates.selectExpr(
            f"explode(sequence(start - {SEASON_DAYS}, last_date)) AS date"
        )
        existing = draft.read(
            star.FACTS, list_month_partitions(required_dates, "date")
        ).join(start_dates, "category")
        recent = existing.filter(f"date >= start - {SEASON_DAYS}").withColumnRenamed(
            "actual_units", "units_sold"
        )
        new = _sum_daily_totals(new.unionByName(recent, allowMissingColumns=True))
        start_dates = start_dates.join(
            existing.filter("date = start - 1").selectExpr(
                "category", "so_far AS before"
            ),
            "category",
            "left",
        )
    else:
        start_dates = start_dates.withColumn(
            "before", lit(None).cast(RUNNING_STATS_SCHEMA)
        )
    facts = scratch.materialize(_compute_incremental_facts(new, start_dates), "facts")

    def write_summaries() -> None:
        kpis = _compute_kpis(facts)
        draft.write(
            star.KPIS,
            kpis.unionByName(
                draft.read_or_empty(star.KPIS, kpis).join(kpis, "category", "left_anti")
            ),
        )
        bounds = draft.read(star.KPIS).selectExpr(
            "explode(array(last_date - int(total_days) + 1, last_date)) AS date"
        )
        draft.write(star.DATES, star.build_date_dimension(bounds))

    run_concurrently(
        draft.store.spark,
        lambda: upsert_days(draft, star.FACTS, facts),
        write_summaries,
    )


def keep_star_schema(lines: DataFrame, store: Store) -> Snapshot:
    """Update the fact, KPI and date tables atomically. A late line restates its day and all dependent values."""
    return publish_batches(lines, store, _restate_facts, condense=demand.daily_totals)
