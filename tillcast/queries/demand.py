"""Daily demand, forecasts, anomaly detection and backtests built from ``ledger_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillcast.functions.numbers import percent
from tillcast.operators import anomalies, demand, forecasts, incidents, lateness
from tillcast.operators.refits import RefitCalendar
from tillcast.plans import backtest
from tillcast.queries.ledger import load_lines
from tillcast.settings import DEFAULT_SETTINGS, ForecastSettings
from tillcast.sources.scratch import materialize

CALENDAR = RefitCalendar.of(DEFAULT_SETTINGS)
CANDIDATE_SETTINGS = [
    ForecastSettings(refit_days, history_days)
    for refit_days in (7, 28, 56)
    for history_days in (90, 365)
]
DAY_AND_UNITS = ("date", "category", "units_sold AS units")


def _load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.build_daily_series(load_lines(spark, data_dir))


def _load_materialized_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.materialize_daily_series(load_lines(spark, data_dir))


def daily_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled daily series of units, revenue and price per category."""
    return _load_series(spark, data_dir).select(
        *demand.DEMAND_COLUMNS, "day_of_week", "is_weekend"
    )


def daily_demand_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily demand per source file, deriving revenue or unit price when the file lacks them."""
    sales_df = demand.filter_usable_sales(
        demand.to_sales_per_file(load_lines(spark, data_dir))
    )
    return demand.with_avg_price(
        demand.sum_by_day(sales_df, ["source_file", "price_source", "revenue_source"])
    ).select(
        "source_file",
        "date",
        "category",
        "price_source",
        "revenue_source",
        "units_sold",
        "revenue",
        "avg_price",
    )


def demand_input_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines excluded from forecasting by source file and reason."""
    return demand.summarize_exclusions(demand.to_sales(load_lines(spark, data_dir)))


def category_active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each category's active date range and demand sparsity."""
    return demand.summarize_active_periods(
        demand.daily_totals(load_lines(spark, data_dir))
    )


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online model's features for each category and day."""
    features_df = forecasts.with_features(_load_series(spark, data_dir))
    return features_df.selectExpr(
        *DAY_AND_UNITS, "day_index", "trend", "week_sin", "week_cos", "is_weekend"
    )


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily demand z-scores over each category's full prior history, flagging spikes and drops."""
    scored_df = anomalies.with_z_scores(_load_series(spark, data_dir))
    return scored_df.selectExpr(
        *DAY_AND_UNITS, "z_score", "z_score_flag", "anomaly_type"
    )


def weekly_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal naive forecast (7-day lag) and its error for each day."""
    forecast_error = expr("units_sold - seasonal_naive_forecast")
    forecast_df = forecasts.with_baseline(_load_series(spark, data_dir)).withColumns(
        {
            "forecast_error": forecast_error,
            "forecast_error_pct": percent(forecast_error, "units_sold"),
        }
    )
    return forecast_df.selectExpr(
        *DAY_AND_UNITS,
        "seasonal_naive_forecast",
        "forecast_error",
        "forecast_error_pct"
    )


def model_refit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refit flag and the date of the latest prior fit for each category and day."""
    refit_log_df = CALENDAR.with_log(_load_series(spark, data_dir))
    return refit_log_df.select(
        "date", "category", "day_index", "history_size", "refit_triggered", "fit_date"
    )


def refit_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rows in each refit's training window."""
    return CALENDAR.training_windows(_load_series(spark, data_dir)).selectExpr(
        "category",
        "fit_date",
        "date",
        "units_sold AS units",
        "revenue",
        "avg_price",
        "day_of_week",
    )


def online_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily demand with an online linear model that is updated after each day."""
    series_df = _load_series(spark, data_dir).select(
        "date", "category", "units_sold", "day_index", "day_of_week"
    )
    return forecasts.with_online_forecast(series_df).selectExpr(
        *DAY_AND_UNITS, "online_model_forecast"
    )


def periodic_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily demand using the trend and weekly seasonality from the latest refit."""
    forecast_df = forecasts.with_seasonal_forecast(
        _load_materialized_series(spark, data_dir), CALENDAR
    )
    return forecast_df.selectExpr(*DAY_AND_UNITS, "fit_date", "prophet_forecast")


def periodic_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periodic forecast with 90% prediction intervals for setting safety stock."""
    forecast_df = forecasts.with_seasonal_forecast(
        _load_materialized_series(spark, data_dir), CALENDAR
    )
    intervals_df = forecasts.with_interval(
        materialize(forecast_df, "forecast-days"), CALENDAR
    )
    return intervals_df.selectExpr(
        *DAY_AND_UNITS, "fit_date", "prophet_forecast", "lower_bound", "upper_bound"
    )


def isolation_forest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day on units, revenue, price and weekday using the isolation forest from the latest refit."""
    series_df = _load_materialized_series(spark, data_dir)
    scored_df = anomalies.with_forest_flags(
        CALENDAR.with_log(series_df),
        anomalies.compute_forest_scores(series_df, CALENDAR),
    )
    return scored_df.select(
        "date",
        "category",
        "fit_date",
        "anomaly_score",
        "threshold",
        "isolation_forest_flag",
    )


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's forecasts for the day after its last observation."""
    totals_df = materialize(
        demand.daily_totals(load_lines(spark, data_dir)), "daily-totals"
    )
    return forecasts.forecast_next_day(totals_df, CALENDAR).select(
        "category",
        "date",
        "day_index",
        "seasonal_naive_forecast",
        "online_model_forecast",
        "prophet_forecast",
        "production_forecast",
        "production_model",
    )


def model_backtest_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the WAPE of the fitted models and the weekly baseline over the same days."""
    return backtest.compare_models(_load_materialized_series(spark, data_dir)).select(
        "scope",
        "category",
        "observations",
        "wape_naive",
        "wape_online",
        "wape_periodic",
        "best_model",
    )


def refit_settings_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the periodic forecast's cost and error across three refit intervals and two history lengths."""
    return backtest.compare_settings(
        _load_materialized_series(spark, data_dir), CANDIDATE_SETTINGS
    )


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days and alerts that change when a rebuild includes late-arriving sales excluded by the stream."""
    return lateness.find_restatements(load_lines(spark, data_dir))


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zero-sales periods in categories with steady demand and estimate the lost sales."""
    return incidents.find_stockout_periods(
        demand.daily_totals(load_lines(spark, data_dir))
    )


def alert_store_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down demand alerts by store to distinguish chain-wide changes from single-store spikes or POS outages."""
    return incidents.split_alerts_by_store(
        demand.filter_usable_sales(demand.to_sales(load_lines(spark, data_dir)))
    )
