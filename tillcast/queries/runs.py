"""End-to-end jobs on ``ledger_lines``. Each runs in an empty scratch directory and reports its published output."""

from contextlib import suppress
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from tillcast.errors import InputError
from tillcast.models.online import WEIGHT_NAMES
from tillcast.operators import demand, star
from tillcast.plans import forecasting, incremental
from tillcast.plans.rebuild import Rebuild
from tillcast.plans.refresh import RefreshJob
from tillcast.plans.safeguards import STALE_LOCK_TIMEOUT, StagePolicy
from tillcast.plans.workspace import Workspace
from tillcast.queries.ledger import load_lines
from tillcast.sources import scratch
from tillcast.sources.store import scratch_store
from tillcast.sources.tables import resolve_table_path

# The input tables are static and cannot arrive late, so retries need no delay.
RETRY_AT_ONCE = StagePolicy(wait_seconds=0)
STATUS_SCHEMA = pa.schema(
    {
        "run_date": pa.date32(),
        "mode": pa.string(),
        "status": pa.string(),
        "fact_rows": pa.int64(),
        "category_count": pa.int64(),
        "min_data_date": pa.date32(),
        "max_data_date": pa.date32(),
        "anomaly_rows": pa.int64(),
    }
)
KPI_SCHEMA = (
    "category string, total_units double, total_revenue double, total_days bigint, avg_daily_units double, "
    "avg_production_mae double"
)


def build_status_row(spark: SparkSession, status: dict) -> DataFrame:
    """Convert a refresh status record to a single-row DataFrame. Metrics are null for a failed run."""
    return spark.createDataFrame(
        pa.Table.from_pylist([status | status.get("metrics", {})], STATUS_SCHEMA)
    )


def _rebuild_from_ledger(spark: SparkSession, data_dir: str) -> Rebuild:
    workspace = Workspace(spark, scratch.new_scratch_path(spark, "refresh"))
    return Rebuild(
        workspace, sales=[resolve_table_path(spark, data_dir, "ledger_lines")]
    )


def forecast_and_flag_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job and join its daily forecast, anomaly flag and model log tables."""
    snapshot = _rebuild_from_ledger(spark, data_dir).forecast()
    join_keys = list(star.KEY_COLUMNS)
    flags = snapshot.read(forecasting.ANOMALY_FLAGS).drop("actual_units")
    joined = (
        snapshot.read(forecasting.DAILY_FORECAST)
        .join(flags, join_keys)
        .join(snapshot.read(forecasting.MODEL_LOG), join_keys)
    )
    return joined.select(
        *join_keys,
        "actual_units",
        "revenue",
        "n_transactions",
        "online_model_forecast",
        "prophet_forecast",
        *star.FLAG_COLUMNS,
        "day_index",
        "history_size",
        "refit_triggered",
    )


def refresh_without_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the existing sales table, and return the run's status."""
    status = RefreshJob(
        _rebuild_from_ledger(spark, data_dir), skip_clean=True, policy=RETRY_AT_ONCE
    ).run()
    return build_status_row(spark, status).drop("run_date")


def refresh_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate yesterday's refresh crashing between table writes, then refresh again and return the published KPIs."""
    rebuild = _rebuild_from_ledger(spark, data_dir)
    stale_lock_time = datetime.now(UTC) - STALE_LOCK_TIMEOUT - timedelta(minutes=1)
    RefreshJob(rebuild, skip_clean=True, clock=lambda: stale_lock_time).begin()
    # Simulate a node failure: the draft is neither committed nor discarded, and the lock is never released.
    with suppress(InputError):
        rebuild.forecast()
        rebuild.workspace.published.draft().write(
            star.FACTS, star.build_fact_table(*rebuild.forecasts_and_flags()), "csv"
        )

    empty_kpis = spark.createDataFrame([], KPI_SCHEMA)
    RefreshJob(rebuild, skip_clean=True, policy=RETRY_AT_ONCE).run()
    return (
        rebuild.workspace.published.current()
        .read_or_empty(star.KPIS, empty_kpis)
        .select(*empty_kpis.columns)
    )


def category_model_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the online model state for each category and read it back."""
    series = demand.build_daily_series(load_lines(spark, data_dir))
    snapshot = incremental.continue_forecasts(
        series, scratch_store(spark, "models"), refit=False
    )
    return snapshot.read(incremental.MODEL_STATE).select(
        "category",
        "last_date",
        "n_days",
        "mean_units",
        "m2",
        *WEIGHT_NAMES,
        "last_refit_date",
        "recent_units",
    )


def resume_forecast_from_state(
    spark: SparkSession, data_dir: str, cut: date = date(2024, 12, 31)
) -> DataFrame:
    """Train on the days through ``cut``, then resume from the saved state and return the second run's scored days."""
    series = demand.materialize_daily_series(load_lines(spark, data_dir))
    store = scratch_store(spark, "models")
    incremental.continue_forecasts(
        series.filter(col("date") <= cut), store, refit=False
    )
    snapshot = incremental.continue_forecasts(
        series.filter(col("date") > cut), store, refit=False
    )
    return (
        snapshot.read(incremental.SCORED_DAYS)
        .filter(f"run_no = {snapshot.version}")
        .selectExpr(
            "date",
            "category",
            "units_sold AS units",
            "day_index",
            "online_model_forecast",
            "seasonal_naive_forecast",
            "z_score",
            "z_score_flag",
            "refit_triggered",
        )
    )


def merge_new_sales_into_daily(
    spark: SparkSession, data_dir: str, cut: date = date(2025, 1, 1)
) -> DataFrame:
    """Store daily demand for lines that arrived before ``cut``, merge in the rest, and return the merged table."""
    lines = load_lines(spark, data_dir)
    store = scratch_store(spark, "demand")
    before_cutoff = to_date("arrived_at") < cut
    incremental.merge_daily_demand(lines.filter(before_cutoff), store, f"before {cut}")
    return incremental.read_daily_demand(
        incremental.merge_daily_demand(
            lines.filter(~before_cutoff), store, f"from {cut}"
        )
    )
