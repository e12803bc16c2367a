"""DuckDB SQL equivalents of the queries in ``queries.shops``."""

from tillcast.operators.star import FORECAST_MEASURES
from tillcast.queries.fragments_sql import expand_template, finite, round_half_even

_KEY_COUNTS = """
    key_counts AS (
        SELECT shop_id, date, category, count(*) FILTER (side = 1) AS forecast_rows,
               count(*) FILTER (side = 2) AS flag_rows
        FROM (SELECT shop_id, date, category, 1 AS side FROM shop_forecasts
              UNION ALL SELECT shop_id, date, category, 2 FROM shop_flags)
        GROUP BY shop_id, date, category)"""

_FACTS = f"""
    {_KEY_COUNTS},
    passed AS (
        SELECT shop_id FROM key_counts GROUP BY shop_id
        HAVING bool_and(date IS NOT NULL AND category IS NOT NULL AND forecast_rows = 1 AND flag_rows = 1)),
    joined AS (
        SELECT shop_id, date, category,
               {expand_template(finite("f.@") + " AS @", FORECAST_MEASURES)},
               n_transactions, {finite("z_score")} AS z_score, z_score_flag, isolation_forest_flag, any_anomaly,
               anomaly_type,
               lag({finite("f.actual_units")}, 7) OVER (PARTITION BY shop_id, category ORDER BY date)
                   AS seasonal_naive_forecast
        FROM shop_forecasts f JOIN shop_flags USING (shop_id, date, category) WHERE shop_id IN (FROM passed)),
    facts AS (
        SELECT *, coalesce(seasonal_naive_forecast, prophet_forecast, online_model_forecast) AS production_forecast,
               CASE WHEN seasonal_naive_forecast IS NOT NULL THEN 'seasonal_naive_7d'
                    WHEN prophet_forecast IS NOT NULL THEN 'prophet'
                    WHEN online_model_forecast IS NOT NULL THEN 'online_sgd'
                        ELSE 'warmup_unavailable' END AS production_model,
               actual_units - online_model_forecast AS forecast_error_online,
               actual_units - prophet_forecast AS forecast_error_prophet,
               actual_units - seasonal_naive_forecast AS forecast_error_seasonal_naive,
               actual_units - production_forecast AS forecast_error_production,
               CASE WHEN actual_units > 0
                    THEN 100 * forecast_error_prophet / actual_units END AS forecast_error_pct_prophet
        FROM joined),
    model_errors AS (
        SELECT shop_id, date, category, actual_units, model, abs(actual_units - forecast) AS error
        FROM (SELECT *, unnest(['seasonal_naive_7d', 'prophet', 'online_sgd', 'production_selection']) AS model,
                     unnest([seasonal_naive_forecast, prophet_forecast, online_model_forecast, production_forecast])
                         AS forecast
              FROM facts)
        WHERE forecast IS NOT NULL)"""

STAGE_KEY_DIFFERENCES = f"""
    WITH {_KEY_COUNTS}
    SELECT *, CASE WHEN flag_rows = 0 THEN 'forecast_only' WHEN forecast_rows = 0 THEN 'flag_only'
                   ELSE 'duplicate' END AS problem
    FROM key_counts WHERE date IS NOT NULL AND category IS NOT NULL AND NOT (forecast_rows = 1 AND flag_rows = 1)"""

STAGE_OUTPUT_CHECKS = f"""
    WITH {_KEY_COUNTS},
    sides AS (
        SELECT shop_id, forecast_rows AS a, flag_rows AS b, date IS NOT NULL AND category IS NOT NULL AS keyed
        FROM key_counts)
    SELECT shop_id, sum(a)::BIGINT AS forecast_rows, sum(b)::BIGINT AS flag_rows,
           sum(if(keyed, 0, a + b))::BIGINT AS null_key_rows,
           sum(if(keyed, a - sign(a) + b - sign(b), 0))::BIGINT AS surplus_rows,
           count(*) FILTER (keyed AND b = 0) AS forecast_only_keys, count(*) FILTER (keyed AND a = 0) AS flag_only_keys,
           bool_and(keyed AND a = 1 AND b = 1) AS passed
    FROM sides GROUP BY shop_id"""

EXPORT_STAR_SCHEMA = f"WITH {_FACTS} FROM facts"

MODEL_SCORECARD = f"""
    WITH {_FACTS}
    SELECT shop_id, if(grouping(category) = 1, 'overall', 'category') AS scope, coalesce(category, 'ALL') AS category,
           model,
           count(*) AS observations, {round_half_even("avg(error)", 4)} AS mae,
           {round_half_even("sqrt(avg(error * error))", 4)} AS rmse,
           {round_half_even("100 * sum(error) / nullif(sum(abs(actual_units)), 0)", 4)} AS wape_pct
    FROM model_errors GROUP BY shop_id, model, ROLLUP (model_errors.category)"""

KPI_BY_CATEGORY = f"""
    WITH {_FACTS}
    SELECT shop_id, category, coalesce(sum(actual_units), 0) AS total_units, coalesce(sum(revenue), 0) AS total_revenue,
           avg(actual_units) AS avg_daily_units, count(*) FILTER (any_anomaly) AS anomaly_days,
           count(actual_units) AS total_days, avg(abs(forecast_error_prophet)) AS avg_prophet_mae,
           avg(abs(forecast_error_production)) AS avg_production_mae,
           {round_half_even("100 * anomaly_days / nullif(total_days, 0)", 1)} AS anomaly_rate_pct
    FROM facts GROUP BY shop_id, category"""

DATE_DIMENSION = f"""
    WITH {_FACTS}
    SELECT shop_id, date, year(date)::INT AS year, month(date)::INT AS month, strftime(date, '%b') AS month_name,
           week(date)::INT AS week_of_year, strftime(date, '%a') AS day_name, isodow(date) > 5 AS is_weekend
    FROM (SELECT shop_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
          FROM facts GROUP BY shop_id)"""

CHAMPION_MODEL_SELECTION = f"""
    WITH {_FACTS},
    shared_days AS (
        FROM model_errors WHERE model != 'production_selection'
        QUALIFY count(error) OVER (PARTITION BY shop_id, category, date)
              = count(DISTINCT model) OVER (PARTITION BY shop_id, category))
    SELECT shop_id, category, count(*) AS observations, model AS champion, avg(error) AS champion_mae,
           max(avg(error)) FILTER (model = 'seasonal_naive_7d') OVER (PARTITION BY shop_id, category) AS baseline_mae
    FROM shared_days GROUP BY shop_id, category, model
    QUALIFY row_number() OVER (PARTITION BY shop_id, category ORDER BY round(sum(error), 6), model DESC) = 1"""

ANOMALY_TOTALS = """
    SELECT if(grouping(category) = 1, 'overall', 'category') AS scope, coalesce(category, 'ALL') AS category,
           count(*) AS days, count(*) FILTER (z_score_flag) AS z_days,
           count(*) FILTER (isolation_forest_flag) AS forest_days,
           count(*) FILTER (z_score_flag AND isolation_forest_flag) AS both_days,
           count(*) FILTER (any_anomaly) AS anomaly_days, 100 * anomaly_days / count(*) AS anomaly_rate_pct
    FROM shop_flags WHERE shop_flags.category IS NOT NULL GROUP BY ROLLUP (shop_flags.category) HAVING count(*) > 0"""

ANOMALY_ALERT_TABLE = f"""
    SELECT *, actual_units - production_forecast AS forecast_error,
           CASE WHEN z_score IS NOT NULL
                THEN rank() OVER (PARTITION BY shop_id ORDER BY abs(z_score) DESC NULLS LAST) END
               AS severity_rank
    FROM (
        SELECT shop_id, date, category,
               {expand_template(finite("@") + " AS @", ("actual_units", "production_forecast", "z_score"))},
               anomaly_type
        FROM published_facts WHERE any_anomaly)"""

ANOMALY_EPISODES = f"""
    WITH alerts AS (
        SELECT shop_id, category, date, avg({finite("actual_units")}) AS units, max(abs({finite("z_score")})) AS z,
               avg({finite("actual_units")} - {finite("production_forecast")}) AS gap,
               lag(date) OVER (PARTITION BY shop_id, category ORDER BY date) IS DISTINCT FROM date - 1 AS starts
        FROM published_facts WHERE any_anomaly AND date IS NOT NULL AND category IS NOT NULL
        GROUP BY shop_id, category, date)
    SELECT shop_id, category, first_date, max(date) AS last_date, count(*) AS days, sum(units) AS actual_units,
           sum(gap) AS forecast_error, max(z) AS peak_abs_z_score
    FROM (SELECT *, max(date) FILTER (starts) OVER (PARTITION BY shop_id, category ORDER BY date) AS first_date
          FROM alerts)
    GROUP BY shop_id, category, first_date"""

ACTUAL_VS_FORECAST_BY_WEEK = """
    SELECT category, date_trunc('week', date)::DATE AS week_start, count(DISTINCT shop_id) AS shops,
           count(*) AS fact_rows,
           sum(f.actual_units) AS actual_units, sum(production_forecast) AS forecast_units,
           count(*) FILTER (any_anomaly) AS anomaly_rows,
           100 * sum(abs(f.actual_units - production_forecast)) / nullif(sum(abs(f.actual_units)), 0) AS wape_pct
    FROM published_facts f SEMI JOIN published_dates USING (shop_id, date)
    WHERE category IS NOT NULL AND isfinite(f.actual_units) AND isfinite(production_forecast)
    GROUP BY category, week_start"""

_PUBLISHED = (
    "published_facts",
    "published_dates",
    "published_kpis",
    "published_scores",
)
_RULES = """['nonempty', 'null_keys', 'duplicate_keys', 'negative_measures', 'date_coverage', 'category_coverage',
    'required_models']"""

PUBLISHED_RULE_VIOLATIONS = f"""
    WITH shops AS ({expand_template("SELECT shop_id FROM @", _PUBLISHED, " UNION ")}),
    fact_days AS (
        SELECT shop_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE FROM published_facts
        GROUP BY shop_id),
    listed_days AS (SELECT shop_id, date FROM published_dates WHERE date IS NOT NULL),
    fact_categories AS (SELECT shop_id, category FROM published_facts),
    breaches(shop_id, rule) AS (
        {expand_template("SELECT shop_id, 'nonempty' FROM shops ANTI JOIN @ USING (shop_id)", _PUBLISHED, " UNION ALL ")}
        UNION ALL SELECT shop_id, 'null_keys' FROM published_facts WHERE date IS NULL OR category IS NULL
        UNION ALL SELECT shop_id, 'duplicate_keys' FROM published_facts WHERE date IS NOT NULL AND category IS NOT NULL
                  QUALIFY row_number() OVER (PARTITION BY shop_id, date, category) > 1
        UNION ALL SELECT shop_id, 'negative_measures' FROM published_facts WHERE actual_units < 0 OR revenue < 0
        UNION ALL SELECT shop_id, 'date_coverage' FROM (FROM fact_days EXCEPT FROM listed_days)
        UNION ALL SELECT shop_id, 'date_coverage' FROM (FROM listed_days EXCEPT FROM fact_days)
        UNION ALL SELECT shop_id, 'category_coverage' FROM (FROM fact_categories EXCEPT FROM published_kpis)
        UNION ALL SELECT shop_id, 'category_coverage' FROM (FROM published_kpis EXCEPT FROM fact_categories)
        UNION ALL SELECT shop_id, 'required_models' FROM (
            SELECT shop_id, unnest(['online_sgd', 'seasonal_naive_7d', 'production_selection']) FROM shops
            EXCEPT SELECT shop_id, model FROM published_scores))
    SELECT shop_id, rule, count(breaches.rule) AS offending, offending = 0 AS passed
    FROM (SELECT shop_id, unnest({_RULES}) AS rule FROM shops) LEFT JOIN breaches USING (shop_id, rule)
    GROUP BY shop_id, rule"""

PUBLISHED_HEALTH_CHECK = f"""
    WITH verdicts AS (
        SELECT shop_id, arg_min(rule, list_position({_RULES}, rule)) FILTER (NOT passed) AS failed_rule
        FROM ({PUBLISHED_RULE_VIOLATIONS}) GROUP BY shop_id),
    metrics AS (
        SELECT shop_id AS shop, count(*) AS fact_rows, count(DISTINCT category) AS category_count,
               min(date) AS min_data_date, max(date) AS max_data_date, count(*) FILTER (any_anomaly) AS anomaly_rows
        FROM published_facts GROUP BY shop_id)
    SELECT shop_id, if(failed_rule IS NULL, 'succeeded', 'failed') AS status, failed_rule, metrics.* EXCLUDE (shop)
    FROM verdicts LEFT JOIN metrics ON shop = shop_id AND failed_rule IS NULL"""

REFRESH_WITH_ROLLBACK = f"""
    WITH {_FACTS},
    shops AS ({expand_template("SELECT shop_id FROM @", ("shop_forecasts", "shop_flags", "published_facts"), " UNION ")}),
    valid AS (
        SELECT shop_id FROM facts GROUP BY shop_id
        HAVING count(*) FILTER (actual_units < 0 OR revenue < 0) = 0
           AND count(online_model_forecast) > 0 AND count(seasonal_naive_forecast) > 0),
    live AS (
        SELECT shop_id, date, 'new' AS version FROM facts SEMI JOIN valid USING (shop_id)
        UNION ALL SELECT shop_id, date, 'old' FROM published_facts ANTI JOIN valid USING (shop_id))
    SELECT shop_id,
           CASE WHEN shop_id IN (FROM valid) THEN 'published' WHEN shop_id IN (FROM passed) THEN 'validation_failed'
                ELSE 'export_failed' END AS outcome,
           coalesce(max(version), 'none') AS live_version, count(version) AS live_rows,
           min(date) AS live_min_date, max(date) AS live_max_date
    FROM shops LEFT JOIN live USING (shop_id) GROUP BY shop_id"""

_STORED_COLUMNS = "shop_id, date, category, actual_units, revenue, production_forecast, production_model, any_anomaly"

UPSERT_PUBLISHED_FACTS = f"""
    WITH {_FACTS}
    SELECT {_STORED_COLUMNS}, 'updated' AS action FROM facts SEMI JOIN published_facts USING (shop_id, date, category)
    UNION ALL SELECT {_STORED_COLUMNS}, 'inserted' FROM facts ANTI JOIN published_facts USING (shop_id, date, category)
    UNION ALL SELECT {_STORED_COLUMNS}, 'kept' FROM published_facts ANTI JOIN facts USING (shop_id, date, category)"""
