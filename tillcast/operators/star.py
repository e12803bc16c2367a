"""The dashboard's star schema: fact table, model scorecard, date dimension and KPIs.

Tables with a ``shop_id`` column are processed for all shops at once, with results computed independently per shop.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    dayname,
    explode,
    expr,
    month,
    monthname,
    sequence,
    weekofyear,
    year,
)

from tillcast.functions.dates import is_weekend
from tillcast.functions.numbers import percent, round_half_even
from tillcast.operators.forecasts import with_baseline, with_production_forecast
from tillcast.operators.parsing import nullify_non_finite
from tillcast.operators.scopes import with_overall_scope
from tillcast.schema import shop_key_columns
from tillcast.settings import FORECAST_COLUMNS, PRODUCTION_MODEL

# Table names used by the dashboards, in write order.
FACTS = "fact_forecast_anomaly"
SCORES = "model_performance"
DATES = "dim_date"
KPIS = "kpi_summary_by_category"
STAR_TABLES = (FACTS, SCORES, DATES, KPIS)

KEY_COLUMNS = ("date", "category")
FORECAST_MEASURES = (
    "actual_units",
    "online_model_forecast",
    "prophet_forecast",
    "revenue",
)
FLAG_COLUMNS = (
    "z_score",
    "z_score_flag",
    "isolation_forest_flag",
    "any_anomaly",
    "anomaly_type",
)
ERROR_COLUMNS = {
    "forecast_error_online": "online_model_forecast",
    "forecast_error_prophet": "prophet_forecast",
    "forecast_error_seasonal_naive": "seasonal_naive_forecast",
    "forecast_error_production": "production_forecast",
}


def with_all_forecasts(forecasts: DataFrame) -> DataFrame:
    """Add the weekly baseline and the production forecast to stored forecasts. Expects one row per key."""
    return with_production_forecast(
        with_baseline(nullify_non_finite(forecasts, FORECAST_MEASURES), "actual_units")
    )


def build_fact_table(forecasts: DataFrame, flags: DataFrame) -> DataFrame:
    """Build one row per category and day with forecasts, errors and anomaly flags. The inputs must join one-to-one."""
    join_keys = [*shop_key_columns(forecasts), *KEY_COLUMNS]
    cleaned_flags = nullify_non_finite(
        flags.select(*join_keys, *FLAG_COLUMNS), ["z_score"]
    )
    errors = {
        error_column: expr(f"actual_units - {forecast_column}")
        for error_column, forecast_column in ERROR_COLUMNS.items()
    }
    facts = with_all_forecasts(forecasts.join(cleaned_flags, join_keys)).withColumns(
        errors
    )
    return facts.withColumn(
        "forecast_error_pct_prophet", percent("forecast_error_prophet", "actual_units")
    )


def build_scorecard(facts: DataFrame) -> DataFrame:
    """Compute each model's MAE, RMSE and WAPE, per category and overall. WAPE tolerates zero-demand days."""
    shop_keys = shop_key_columns(facts)
    model_columns = FORECAST_COLUMNS | {PRODUCTION_MODEL: "production_forecast"}
    renamed = facts.withColumnsRenamed(
        {column: model for model, column in model_columns.items()}
    )
    forecasts = renamed.unpivot(
        [*shop_keys, "category", "actual_units"],
        list(model_columns),
        "model",
        "forecast",
    )
    errors = forecasts.filter("forecast IS NOT NULL").withColumn(
        "error", expr("abs(actual_units - forecast)")
    )
    return (
        with_overall_scope(errors)
        .groupBy(*shop_keys, "scope", "category", "model")
        .agg(
            count("*").alias("observations"),
            round_half_even(avg("error"), 4).alias("mae"),
            round_half_even(expr("sqrt(avg(error * error))"), 4).alias("rmse"),
            round_half_even(
                percent(F.sum("error"), expr("sum(abs(actual_units))")), 4
            ).alias("wape_pct"),
        )
    )


def build_date_dimension(facts: DataFrame) -> DataFrame:
    """Build one row per calendar day in the fact table's date range, with the attributes that dashboards slice by."""
    shop_keys = shop_key_columns(facts)
    date_ranges = facts.groupBy(*shop_keys).agg(
        sequence(F.min("date"), F.max("date")).alias("days")
    )
    return date_ranges.select(*shop_keys, explode("days").alias("date")).withColumns(
        {
            "year": year("date"),
            "month": month("date"),
            "month_name": monthname("date"),
            "week_of_year": weekofyear("date"),
            "day_name": dayname("date"),
            "is_weekend": is_weekend("date"),
        }
    )


def build_kpis(facts: DataFrame) -> DataFrame:
    """Aggregate KPIs per category: volume, revenue, forecast error and anomaly rate."""
    totals = facts.groupBy(*shop_key_columns(facts), "category").agg(
        expr("coalesce(sum(actual_units), 0) AS total_units"),
        expr("coalesce(sum(revenue), 0) AS total_revenue"),
        avg("actual_units").alias("avg_daily_units"),
        count_if("any_anomaly").alias("anomaly_days"),
        count("actual_units").alias("total_days"),
        expr("avg(abs(forecast_error_prophet)) AS avg_prophet_mae"),
        expr("avg(abs(forecast_error_production)) AS avg_production_mae"),
    )
    return totals.withColumn(
        "anomaly_rate_pct", round_half_even(percent("anomaly_days", "total_days"), 1)
    )


def build_star_tables(facts: DataFrame) -> dict[str, DataFrame]:
    """Return the four star schema tables, keyed by name."""
    return {
        FACTS: facts,
        SCORES: build_scorecard(facts),
        DATES: build_date_dimension(facts),
        KPIS: build_kpis(facts),
    }
