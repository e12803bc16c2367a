"""DuckDB SQL equivalents of the queries in ``queries.runs``, except those that need periodically refitted models."""

from tillcast.queries.demand_sql import (
    IS_REFIT,
    SERIES,
    online_forecast_sql,
    daily_series_sql,
    usable_lines_sql,
    z_scores_sql,
)

REFRESH_RESTART_AFTER_STOP = f"""
    WITH days AS {SERIES}
    SELECT category, sum(units) AS total_units, sum(revenue) AS total_revenue, count(*) AS total_days,
           avg(units) AS avg_daily_units, avg(abs(units - week_before)) AS avg_production_mae
    FROM days WHERE (SELECT max(day_index) >= 21 AND min(revenue) >= 0 FROM days) GROUP BY category"""

CATEGORY_MODEL_STATE = f"""
    SELECT category, max(date) AS last_date, count(*)::INT AS n_days, avg(units) AS mean_units,
           var_pop(units) * count(*) AS m2,
           arg_max(weights[1], date) AS w_trend, arg_max(weights[2], date) AS w_sin, arg_max(weights[3], date) AS w_cos,
           arg_max(weights[4], date) AS w_weekend, arg_max(weights[5], date) AS intercept,
           max(date) FILTER ({IS_REFIT}) AS last_refit_date, list(units ORDER BY date)[-365:] AS recent_units
    FROM {online_forecast_sql(SERIES)} GROUP BY category"""

RESUME_FORECAST_FROM_STATE = f"""
    SELECT date, category, units, day_index, online_model_forecast, week_before AS seasonal_naive_forecast,
           z_score, z_score_flag, {IS_REFIT} AS refit_triggered
    FROM {online_forecast_sql(z_scores_sql(SERIES))} WHERE date > DATE '2024-12-31'"""

MERGE_NEW_SALES_INTO_DAILY = f"""
    SELECT date, category, merged.units AS units_sold, merged.revenue, merged.avg_price, merged.n_transactions,
           CASE WHEN earlier.units IS NULL THEN 'inserted' WHEN merged.n_transactions > earlier.n_transactions
                THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM {SERIES} merged
    LEFT JOIN {daily_series_sql(usable_lines_sql("(FROM ledger_lines WHERE arrived_at < TIMESTAMP '2025-01-01')"))} earlier
    USING (date, category)"""
