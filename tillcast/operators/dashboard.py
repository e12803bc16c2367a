"""Dashboard views built from the published tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, isnotnull

from tillcast.functions.dates import week_start
from tillcast.functions.numbers import is_finite, percent
from tillcast.operators.lookups import join_lookup
from tillcast.operators.parsing import nullify_non_finite
from tillcast.operators.ranking import count_smaller
from tillcast.operators.scopes import with_overall_scope
from tillcast.schema import shop_key_columns
from tillcast.settings import BASELINE_MODEL, FORECAST_COLUMNS


def build_alert_table(facts: DataFrame) -> DataFrame:
    """Return anomalous days with their forecast error and a per-shop ``severity_rank`` by absolute z-score."""
    shop_keys = shop_key_columns(facts)
    numeric_columns = ("actual_units", "production_forecast", "z_score")
    anomalies = facts.filter("any_anomaly").select(
        *shop_keys, "date", "category", *numeric_columns, "anomaly_type"
    )
    alerts = nullify_non_finite(anomalies, numeric_columns).withColumns(
        {
            "forecast_error": expr("actual_units - production_forecast"),
            "value": expr("-abs(z_score)"),
        }
    )
    ranks = count_smaller(
        alerts.groupBy(*shop_keys, "value").agg(count("*").alias("n")), shop_keys
    )
    ranked = join_lookup(
        alerts,
        ranks.selectExpr(*shop_keys, "value", "n_smaller + 1 AS severity_rank"),
        [*shop_keys, "value"],
    )
    return ranked.drop("value")


def count_anomalies(flags: DataFrame) -> DataFrame:
    """Count the days flagged by each detector and by both, per category and overall."""
    counts = (
        with_overall_scope(flags.filter("category IS NOT NULL"))
        .groupBy("scope", "category")
        .agg(
            count("*").alias("days"),
            count_if("z_score_flag").alias("z_days"),
            count_if("isolation_forest_flag").alias("forest_days"),
            expr("count_if(z_score_flag AND isolation_forest_flag) AS both_days"),
            count_if("any_anomaly").alias("anomaly_days"),
        )
    )
    return counts.withColumn("anomaly_rate_pct", percent("anomaly_days", "days"))


def weekly_actual_vs_forecast(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compare actual and forecast units per category and week, using only dates in each shop's date table."""
    valid_facts = facts.filter(
        isnotnull("category")
        & is_finite("actual_units")
        & is_finite("production_forecast")
    )
    shop_dates = (
        dates.filter("date IS NOT NULL")
        .selectExpr("shop_id", "date", "true AS covered")
        .distinct()
    )
    matched_facts = join_lookup(valid_facts, shop_dates, ["shop_id", "date"]).filter(
        "covered"
    )
    return matched_facts.groupBy(
        "category", week_start("date").alias("week_start")
    ).agg(
        count_distinct("shop_id").alias("shops"),
        count("*").alias("fact_rows"),
        F.sum("actual_units").alias("actual_units"),
        F.sum("production_forecast").alias("forecast_units"),
        count_if("any_anomaly").alias("anomaly_rows"),
        expr(
            "try_divide(100 * sum(abs(actual_units - production_forecast)), sum(abs(actual_units))) AS wape_pct"
        ),
    )


def select_champion_models(forecasts: DataFrame) -> DataFrame:
    """Select each category's model with the lowest absolute error over the days that all its models forecast."""
    keys = [*shop_key_columns(forecasts), "category"]
    series_window = Window.partitionBy(*keys)
    with_day_counts = forecasts.withColumns(
        {
            f"{model}_days": count(column).over(series_window)
            for model, column in FORECAST_COLUMNS.items()
        }
    )
    has_all_forecasts = " AND ".join(
        f"({model}_days = 0 OR {column} IS NOT NULL)"
        for model, column in FORECAST_COLUMNS.items()
    )
    errors = (
        with_day_counts.filter(f"actual_units IS NOT NULL AND {has_all_forecasts}")
        .groupBy(*keys)
        .agg(
            count("*").alias("observations"),
            *(
                expr(f"sum(abs(actual_units - {column})) AS {model}")
                for model, column in FORECAST_COLUMNS.items()
            ),
        )
    )
    candidates_sql = ", ".join(
        f"nvl2({model}, (round({model}, 6) AS compared, {priority} AS place, '{model}' AS name, {model} AS error), NULL)"
        for priority, model in enumerate(FORECAST_COLUMNS)
    )
    return (
        errors.withColumn("best", expr(f"least({candidates_sql})"))
        .filter("best IS NOT NULL")
        .selectExpr(
            *keys,
            "observations",
            "best.name AS champion",
            "best.error / observations AS champion_mae",
            f"{BASELINE_MODEL} / observations AS baseline_mae",
        )
    )
