"""DuckDB reference queries for ``queries.demand``, excluding the periodically fitted models."""

from tillcast.queries.fragments_sql import (
    expand_template,
    finite,
    round_half_even,
    trim_to_null,
)
from tillcast.schema import AMOUNT_COLUMNS


def usable_lines_sql(lines: str = "ledger_lines") -> str:
    """Build a subquery that selects the lines valid for a demand series and adds their sales ``date``."""
    return f"""(
        SELECT * REPLACE ({trim_to_null("category")} AS category), transaction_date::DATE AS date FROM {lines}
        WHERE transaction_date IS NOT NULL AND {trim_to_null("category")} IS NOT NULL
          AND isfinite(quantity) AND quantity >= 0 AND isfinite(total_spent))"""


def daily_series_sql(usable_lines: str) -> str:
    """Build a subquery that aggregates usable lines into a gap-filled daily series."""
    return f"""(
        WITH totals AS (
            SELECT date, category, fsum(quantity) AS units, fsum(total_spent) AS revenue, count(*) AS lines,
                   avg({finite("selling_price")}) AS price
            FROM {usable_lines} GROUP BY ALL),
        calendar AS (
            SELECT category, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
            FROM totals GROUP BY category)
        SELECT date, category, coalesce(totals.units, 0) AS units, coalesce(totals.revenue, 0) AS revenue,
               coalesce(price, totals.revenue / nullif(totals.units, 0), 0) AS avg_price,
               coalesce(lines, 0) AS n_transactions,
               (isodow(date) - 1)::INT AS day_of_week, (isodow(date) > 5)::INT AS is_weekend,
               (row_number() OVER days - 1)::INT AS day_index,
               lag(coalesce(totals.units, 0), 7) OVER days AS week_before
        FROM calendar LEFT JOIN totals USING (date, category)
        WINDOW days AS (PARTITION BY category ORDER BY date))"""


def z_scores_sql(series: str) -> str:
    """Build a subquery that adds ``z_score``, ``z_score_flag`` and ``anomaly_type`` to a series."""
    return f"""(
        SELECT *, {round_half_even("z", 2)} AS z_score, coalesce(round(abs(z), 9) > 2.5, false) AS z_score_flag,
               CASE WHEN NOT z_score_flag THEN '' WHEN z < 0 THEN 'low_demand_zscore' ELSE 'demand_spike_zscore' END
                   AS anomaly_type
        FROM (
            SELECT *, CASE WHEN count(*) OVER past >= 10 AND min(units) OVER past < max(units) OVER past
                           THEN (units - avg(units) OVER past) / stddev_samp(units) OVER past END AS z
            FROM {series}
            WINDOW past AS (PARTITION BY category ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))"""


def online_forecast_sql(series: str) -> str:
    """Build a subquery that adds ``online_model_forecast`` and each day's updated ``weights`` (intercept last)."""
    return f"""(
        WITH RECURSIVE days AS MATERIALIZED (
            SELECT *, 0.01 / pow(day_index + 1, 0.25) AS rate,
                   [day_index / 365.25, sin(2 * pi() * day_of_week / 7), cos(2 * pi() * day_of_week / 7),
                    is_weekend, 1] AS x
            FROM {series}),
        steps(category, day_index, prediction, weights) AS (
            SELECT DISTINCT category, -1, 0::DOUBLE, [0, 0, 0, 0, 0]::DOUBLE[] FROM days
            UNION ALL
            SELECT category, day_index, guess,
                   [if(k < 5, 1 - 0.0001 * rate, 1) * w[k] + rate * greatest(-1e12, least(1e12, units - guess)) * x[k]
                    FOR k IN [1, 2, 3, 4, 5]]
            FROM (
                SELECT days.*, weights AS w, list_dot_product(weights, x) AS guess
                FROM steps JOIN days ON days.category = steps.category AND days.day_index = steps.day_index + 1))
        SELECT *, CASE WHEN day_index >= 21 THEN {round_half_even("greatest(prediction, 0)", 2)} END AS online_model_forecast
        FROM days JOIN steps USING (category, day_index))"""


SERIES = daily_series_sql(usable_lines_sql())

# Usable lines with their category's high-water mark: the latest sales date from earlier arrival days.
DELIVERED_LINES = f"""(
    SELECT *, max(date) OVER earlier AS last_date, coalesce(date <= max(date) OVER earlier, false) AS late
    FROM {usable_lines_sql()}
    WINDOW earlier AS (
        PARTITION BY category ORDER BY arrived_at::DATE
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))"""
ON_TIME_SERIES = daily_series_sql(f"(FROM {DELIVERED_LINES} WHERE NOT late)")

IS_REFIT = "day_index >= 21 AND day_index % 28 = 21"

DAILY_DEMAND_SERIES = f"""
    SELECT date, category, units AS units_sold, revenue, avg_price, n_transactions, day_of_week, is_weekend
    FROM {SERIES}"""

DAILY_DEMAND_BY_SOURCE = f"""
    WITH finite_lines AS (SELECT * REPLACE ({expand_template(finite("@") + " AS @", AMOUNT_COLUMNS)}) FROM ledger_lines),
    files AS (
        SELECT source_file, if(count(total_spent) > 0, 'total_spent', 'price') AS revenue_source,
               CASE WHEN count(selling_price) > 0 THEN 'selling_price' WHEN count(price_per_unit) > 0
                    THEN 'price_per_unit'
                    WHEN count(cost_price) > 0 THEN 'cost_price' END AS price_source
        FROM finite_lines GROUP BY ALL),
    sales AS (
        SELECT source_file, transaction_date::DATE AS date, {trim_to_null("category")} AS label, price_source,
               revenue_source,
               quantity,
               CASE price_source WHEN 'selling_price' THEN selling_price WHEN 'price_per_unit' THEN price_per_unit
                    ELSE cost_price END AS price,
               if(revenue_source = 'price', price * quantity, total_spent) AS amount
        FROM finite_lines JOIN files USING (source_file))
    SELECT source_file, date, label AS category, price_source, revenue_source,
           sum(quantity) AS units_sold, sum(amount) AS revenue,
           coalesce(avg(if(price_source IS NULL, amount / nullif(quantity, 0), price)),
                    revenue / nullif(units_sold, 0), 0) AS avg_price
    FROM sales WHERE date IS NOT NULL AND label IS NOT NULL AND quantity >= 0 AND isfinite(amount)
    GROUP BY source_file, date, label, price_source, revenue_source"""

DEMAND_INPUT_LOSSES = f"""
    SELECT source_file, count(*) AS lines_in,
           {expand_template("count(*) FILTER (fate = '@') AS @", ("no_key", "bad_quantity", "bad_revenue", "used"))},
           coalesce(sum(quantity) FILTER (fate = 'bad_revenue'), 0) AS units_lost
    FROM (
        SELECT *, CASE WHEN transaction_date IS NULL OR {trim_to_null("category")} IS NULL THEN 'no_key'
                       WHEN {finite("quantity")} IS NULL OR quantity < 0 THEN 'bad_quantity'
                       WHEN {finite("total_spent")} IS NULL THEN 'bad_revenue' ELSE 'used' END AS fate
        FROM ledger_lines)
    GROUP BY source_file"""

CATEGORY_ACTIVE_PERIODS = f"""
    SELECT category, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS total_days,
           count(*) FILTER (n_transactions > 0)::INT AS sales_days, max(date - last_sale)::INT AS longest_gap,
           count(*) >= 22 AS past_warm_up
    FROM (SELECT *, max(date) FILTER (n_transactions > 0) OVER (PARTITION BY category ORDER BY date) AS last_sale
          FROM {SERIES})
    GROUP BY category"""

FORECAST_FEATURES = f"""
    SELECT date, category, units, day_index, day_index / 365.25 AS trend, sin(2 * pi() * day_of_week / 7) AS week_sin,
           cos(2 * pi() * day_of_week / 7) AS week_cos, is_weekend
    FROM {SERIES}"""

ZSCORE_ANOMALIES = f"SELECT date, category, units, z_score, z_score_flag, anomaly_type FROM {z_scores_sql(SERIES)}"

WEEKLY_BASELINE_FORECAST = f"""
    SELECT date, category, units, week_before AS seasonal_naive_forecast, units - week_before AS forecast_error,
           100 * forecast_error / nullif(units, 0) AS forecast_error_pct
    FROM {SERIES}"""

MODEL_REFIT_LOG = f"""
    SELECT date, category, day_index, day_index + 1 AS history_size, {IS_REFIT} AS refit_triggered,
           max(date) FILTER ({IS_REFIT}) OVER (
               PARTITION BY category ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fit_date
    FROM {SERIES}"""

REFIT_TRAINING_WINDOWS = f"""
    WITH days AS {SERIES}, fits AS (SELECT category, date AS fit_date FROM days WHERE {IS_REFIT})
    SELECT category, fit_date, date, units, revenue, avg_price, day_of_week
    FROM fits JOIN days USING (category) WHERE date BETWEEN fit_date - 364 AND fit_date"""

ONLINE_DEMAND_FORECAST = f"SELECT date, category, units, online_model_forecast FROM {online_forecast_sql(SERIES)}"

LATE_SALES_RESTATEMENT = f"""
    WITH grown AS (SELECT DISTINCT date, category, late FROM {DELIVERED_LINES} WHERE late AND quantity > 0)
    SELECT date, category, early.units AS units_before, full_series.units AS units_after,
           early.z_score_flag AS flag_before, full_series.z_score_flag AS flag_after,
           CASE WHEN flag_before IS NULL THEN 'new_day' WHEN flag_after > flag_before THEN 'alert_raised'
                WHEN flag_after < flag_before THEN 'alert_withdrawn' ELSE 'units_only' END AS change
    FROM {z_scores_sql(SERIES)} full_series
    LEFT JOIN {z_scores_sql(ON_TIME_SERIES)} early USING (date, category)
    LEFT JOIN grown USING (date, category)
    WHERE late OR early.z_score_flag IS DISTINCT FROM full_series.z_score_flag"""

STOCKOUT_PERIODS = f"""
    WITH sold AS (SELECT date, category, count(*) AS lines, sum(quantity) AS units FROM {usable_lines_sql()} GROUP BY ALL),
    openings AS (SELECT date, row_number() OVER (ORDER BY date) AS opening FROM (SELECT DISTINCT date FROM sold)),
    days AS (
        SELECT *, sum(lines) OVER (PARTITION BY category ORDER BY date) AS lines_so_far
        FROM (FROM openings, (SELECT DISTINCT category FROM sold)) LEFT JOIN sold USING (date, category)),
    silences AS (
        SELECT category, min(opening) AS since, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS length
        FROM days WHERE lines IS NULL AND lines_so_far > 0 GROUP BY category, lines_so_far)
    SELECT category, first_date, last_date, length AS days, last_date = (SELECT max(date) FROM sold) AS still_open,
           length * sum(lines) / 28 AS missed_lines, length * sum(units) / 28 AS missed_units
    FROM silences JOIN days USING (category) WHERE opening BETWEEN since - 28 AND since - 1
    GROUP BY category, first_date, last_date, length HAVING missed_lines >= 5 AND count(lines) >= 14"""

ALERT_STORE_BREAKDOWN = f"""
    WITH shares AS (
        SELECT alerts.date, category, coalesce({trim_to_null("location")}, 'Unknown') AS store, anomaly_type,
               fsum(if(lines.date = alerts.date, quantity, 0)) AS sold,
               fsum(if(lines.date < alerts.date, quantity, 0)) / any_value(day_index) AS usual_units
        FROM {z_scores_sql(SERIES)} alerts JOIN {usable_lines_sql()} lines USING (category)
        WHERE z_score_flag AND lines.date <= alerts.date GROUP BY ALL)
    SELECT date, category, store, anomaly_type, sold AS units, usual_units, sold - usual_units AS excess_units,
           100 * excess_units / sum(sold - usual_units) OVER (PARTITION BY date, category) AS share_pct
    FROM shares"""
