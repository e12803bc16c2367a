"""DuckDB SQL equivalents of the queries in ``queries.text_rows``."""

from tillcast.queries.demand_sql import daily_series_sql, usable_lines_sql, z_scores_sql
from tillcast.queries.fragments_sql import (
    expand_template,
    finite,
    round_half_even,
    trim_to_null,
    to_title_case,
    trim_whitespace,
    round_to_integer,
    winsorize,
)
from tillcast.queries.ledger_sql import LINE_TOTAL, MEDIAN_FILL, REJECTION_REASON
from tillcast.schema import (
    AMOUNT_COLUMNS,
    IMPUTED_LABEL_COLUMNS,
    LABEL_COLUMNS,
    MEASURE_COLUMNS,
    SALES_COLUMNS,
)

_LABEL = f"CASE WHEN lower({trim_whitespace('@')}) NOT IN ('', 'nan', 'none', '<na>') THEN {to_title_case(trim_whitespace('@'))} END AS @"
_DIGITS = r"nullif(regexp_extract(replace(@, ',', ''), '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)'), '')"
_AMOUNT = finite(f"try_cast({_DIGITS} AS DOUBLE)")

_VOCABULARY = f"""
    CASE WHEN letters IN ('m', 'male', 'man', 'men') THEN 'Male'
         WHEN letters IN ('f', 'female', 'woman', 'women') THEN 'Female'
         WHEN letters IN ('kid', 'kids', 'child', 'children', 'boy', 'boys', 'girl', 'girls', 'boysgirls') THEN 'Kids'
         WHEN letters IN ('unisex', 'mixed', 'menwomen') THEN 'Unisex' ELSE gender END AS gender,
    CASE WHEN land SIMILAR TO '[A-Za-z]{{2,3}}' THEN upper(land) WHEN land != '' THEN {to_title_case("land")} END AS country,
    CASE WHEN words != '' THEN {to_title_case("words")} END AS channel"""

_DATE_PARTS = """
    year(transaction_date)::INT AS transaction_year, month(transaction_date)::INT AS transaction_month,
    day(transaction_date)::INT AS transaction_day, dayname(transaction_date) AS transaction_day_name"""

_TIME = r"[ T](\d\d?:\d\d(:\d\d)?)$"

# CTEs that parse the string rows in ``unique_rows`` into ``typed`` rows, adding each file's ``discount_scale``.
TYPING_STEPS = rf"""
    labelled AS (SELECT * REPLACE ({expand_template(_LABEL, LABEL_COLUMNS)}) FROM unique_rows),
    prepared AS (
        SELECT * REPLACE ({expand_template(_AMOUNT + " AS @", AMOUNT_COLUMNS)}),
               regexp_replace(lower(gender), '[^a-z]', '', 'g') AS letters,
               {trim_whitespace("country")} AS land,
               trim(regexp_replace(channel, '[^A-Za-z0-9]+', ' ', 'g')) AS words,
               {expand_template(_AMOUNT, ["discount_applied"])} AS figure,
               lower({trim_whitespace("discount_applied")}) AS answer,
               {trim_whitespace("transaction_date")} AS stamp,
               regexp_replace(stamp, '{_TIME}', '') AS day_text,
               translate(day_text, '/.', '--') AS dashed,
               coalesce(nullif(regexp_extract(stamp, '{_TIME}', 1), ''), '0:00') AS clock
        FROM labelled),
    interpreted AS (
        SELECT *,
               CASE WHEN count(figure) OVER file = 0 THEN 'none' WHEN bool_and(figure IN (0, 1)) OVER file THEN 'flag'
                    WHEN max(figure) OVER file > 1 THEN 'percent' ELSE 'rate' END AS discount_scale,
               CASE WHEN stamp SIMILAR TO '\d{{4}}' THEN try_strptime(stamp, '%Y')
                    WHEN stamp SIMILAR TO '\d{{8}}' THEN try_strptime(stamp, '%Y%m%d')
                    WHEN dashed SIMILAR TO '\d{{4}}-\d\d?-\d\d?' THEN try_strptime(dashed, '%Y-%m-%d')
                    WHEN dashed SIMILAR TO '\d\d?-\d\d?-(\d\d){{1,2}}'
                        THEN try_strptime(regexp_replace(dashed, '-(\d\d)$', '-20\1'), ['%d-%m-%Y', '%m-%d-%Y'])
                    WHEN day_text SIMILAR TO '(\d\d? [A-Za-z]+|[A-Za-z]+ \d\d?,) \d{{4}}'
                        THEN try_strptime(day_text, ['%d %B %Y', '%d %b %Y', '%B %d, %Y', '%b %d, %Y'])
               END::DATE + try_strptime(clock, ['%H:%M', '%H:%M:%S'])::TIME AS moment
        FROM prepared WINDOW file AS (PARTITION BY source_file)),
    typed AS (
        SELECT * REPLACE (
            {_VOCABULARY},
            CASE WHEN figure IS NOT NULL THEN least(1, greatest(0,
                     CASE discount_scale WHEN 'flag' THEN figure * 0.1 WHEN 'percent' THEN figure / 100
                          ELSE figure END))
                 WHEN answer IN ('true', 'yes', 'y', 't') THEN 0.1
                 WHEN answer IN ('false', 'no', 'n', 'f') THEN 0 END AS discount_applied,
            CASE WHEN year(moment) BETWEEN 1678 AND 2261 THEN moment END AS transaction_date)
        FROM interpreted)"""

# CTEs that deduplicate ``text_rows`` (including ``other_cells``) into ``unique_rows``, using the ``has_<column>``
# flags in ``files``.
DEDUP_STEPS = f"""
    keyed AS (
        SELECT * REPLACE ({trim_to_null("transaction_id")} AS transaction_id),
               CASE WHEN NOT has_transaction_id THEN [{expand_template("@", SALES_COLUMNS)}] || other_cells
                    WHEN {trim_to_null("transaction_id")} IS NULL THEN [NULL, row_id::TEXT]
                    ELSE [{trim_to_null("transaction_id")}] END AS sale,
               NOT (has_category AND has_transaction_date AND has_quantity
                    AND (has_total_spent OR has_selling_price OR has_price_per_unit OR has_cost_price)) AS refused
        FROM text_rows JOIN files USING (source_file)),
    unique_rows AS (
        SELECT *, count(*) OVER (PARTITION BY source_file, sale) AS copies FROM keyed
        QUALIFY row_id = min(row_id) OVER (PARTITION BY source_file, sale))"""

# CTEs that build the ``cleaned`` lines from the same inputs as ``DEDUP_STEPS``.
CLEANING_STEPS = f"""
    {DEDUP_STEPS}, {TYPING_STEPS},
    screened AS (SELECT *, {REJECTION_REASON} AS reason FROM typed WHERE NOT refused),
    filled AS (
        SELECT * REPLACE (
                   {expand_template("if(has_@, coalesce(@, 'Unknown'), NULL) AS @", IMPUTED_LABEL_COLUMNS)},
                   {expand_template(MEDIAN_FILL + " AS @", MEASURE_COLUMNS)}),
               {expand_template("has_@ AND @ IS NULL AS @_was_imputed", IMPUTED_LABEL_COLUMNS)},
               {expand_template("@ IS NULL AND count(@) OVER (PARTITION BY source_file) > 0 AS @_was_imputed", MEASURE_COLUMNS)}
        FROM screened WHERE reason IS NULL),
    capped AS (SELECT * REPLACE ({expand_template(winsorize("@") + " AS @", MEASURE_COLUMNS)}) FROM filled),
    priced AS (
        SELECT * REPLACE ({round_to_integer("quantity")} AS quantity),
               CASE WHEN has_selling_price THEN selling_price WHEN has_price_per_unit THEN price_per_unit
                    ELSE cost_price END AS price
        FROM capped),
    totalled AS (SELECT *, {LINE_TOTAL} AS rebuilt, coalesce(rebuilt, total_spent) AS total FROM priced),
    held_totals AS (SELECT * REPLACE ({winsorize("total")} AS total) FROM totalled),
    cleaned AS (
        SELECT row_id, source_file, {expand_template("@", SALES_COLUMNS)}, {_DATE_PARTS},
               {expand_template("@_was_imputed", (*IMPUTED_LABEL_COLUMNS, *MEASURE_COLUMNS))},
               rebuilt IS NOT NULL AS total_spent_was_imputed
        FROM (SELECT * REPLACE ({round_half_even("total", 2)} AS total_spent) FROM held_totals))"""

_TILL_FILES = f"""
    text_rows AS (SELECT *, []::TEXT[] AS other_cells FROM till_rows),
    files AS (SELECT source_file, {expand_template("count(@) > 0 AS has_@", SALES_COLUMNS)} FROM till_rows GROUP BY source_file)"""
_ALL_TYPED = f"WITH unique_rows AS (FROM till_rows), {TYPING_STEPS}"

DEDUP_WITHIN_FILE = f"""
    WITH {_TILL_FILES}, {DEDUP_STEPS} SELECT row_id, source_file, transaction_id, copies FROM unique_rows"""

MISSING_VALUE_PROFILE = f"""
    WITH {_TILL_FILES}, {DEDUP_STEPS},
    counts AS (
        SELECT source_file, count(*) AS n_rows, {expand_template("count(*) - count(@) AS @", SALES_COLUMNS)}
        FROM unique_rows GROUP BY source_file)
    SELECT source_file, column_name, n_rows, n_missing, 100 * n_missing / n_rows AS missing_pct
    FROM (UNPIVOT counts ON {expand_template("@", SALES_COLUMNS)} INTO NAME column_name VALUE n_missing)"""

NORMALIZE_TEXT_LABELS = (
    f"{_ALL_TYPED} SELECT row_id, {expand_template('@', LABEL_COLUMNS)} FROM labelled"
)

NORMALIZE_GENDER_COUNTRY_CHANNEL = (
    f"{_ALL_TYPED} SELECT row_id, gender, country, channel FROM typed"
)

PARSE_AMOUNTS = f"""
    SELECT row_id, {expand_template(_AMOUNT + " AS @", AMOUNT_COLUMNS)},
           {expand_template(f"(@ IS NOT NULL AND {_AMOUNT} IS NULL)::INT", AMOUNT_COLUMNS, " + ")} AS unparsed
    FROM till_rows"""

NORMALIZE_DISCOUNTS = f"{_ALL_TYPED} SELECT row_id, source_file, discount_scale, discount_applied FROM typed"

PARSE_TRANSACTION_DATES = (
    f"{_ALL_TYPED} SELECT row_id, transaction_date, {_DATE_PARTS} FROM typed"
)

CLEAN_EACH_FILE = f"WITH {_TILL_FILES}, {CLEANING_STEPS} FROM cleaned"

CLEANING_AUDIT_COUNTS = f"""
    WITH {_TILL_FILES}, {CLEANING_STEPS}
    SELECT keyed.source_file, keyed.refused, count(*) AS rows_in,
           count(*) FILTER (NOT keyed.refused AND screened.row_id IS NULL) AS duplicates_removed,
           count(*) FILTER (reason LIKE 'missing%') AS missing_critical_removed,
           count(*) FILTER (reason LIKE 'impossible%') AS impossible_removed,
           count(cleaned.row_id) AS rows_out,
           {expand_template("count(*) FILTER (@_was_imputed)", IMPUTED_LABEL_COLUMNS, " + ")} AS labels_filled,
           {expand_template("count(*) FILTER (@_was_imputed)", MEASURE_COLUMNS, " + ")} AS numbers_imputed,
           count(*) FILTER (total_spent_was_imputed) AS totals_rebuilt
    FROM keyed LEFT JOIN screened USING (row_id) LEFT JOIN cleaned USING (row_id)
    GROUP BY keyed.source_file, keyed.refused"""

_FIRSTS = f"""
    WITH {_TILL_FILES}, {CLEANING_STEPS},
    firsts AS (
        FROM cleaned QUALIFY transaction_id IS NULL
            OR source_file = min(source_file) OVER (PARTITION BY transaction_id))"""

RAW_ROWS_TO_DEMAND_ALERTS = f"""
    {_FIRSTS}
    SELECT date, category, units, revenue, n_transactions, z_score, anomaly_type
    FROM {z_scores_sql(daily_series_sql(usable_lines_sql("firsts")))} WHERE z_score_flag"""

IMPUTED_DEMAND_SHARE = f"""
    {_FIRSTS}
    SELECT date, category, count(*) AS n_transactions,
           count(*) FILTER ({expand_template("@_was_imputed", MEASURE_COLUMNS, " OR ")}) AS imputed_lines,
           sum(quantity) AS units_sold, sum(quantity * quantity_was_imputed::INT) AS imputed_units,
           100 * imputed_units / nullif(units_sold, 0) AS imputed_units_pct
    FROM {usable_lines_sql("firsts")} GROUP BY date, category"""

CLEANING_CHANGE_LOG = f"""
    WITH {_TILL_FILES}, {CLEANING_STEPS},
    steps AS (
        SELECT row_id, cleaned.source_file, unnest([
            {expand_template("('@', 'imputed', screened.@, filled.@), ('@', 'capped', filled.@, capped.@)", MEASURE_COLUMNS)},
            ('quantity', 'rounded', capped.quantity, totalled.quantity),
            ('total_spent', 'rebuilt', screened.total_spent, totalled.total),
            ('total_spent', 'capped', totalled.total, held_totals.total),
            ('total_spent', 'rounded', held_totals.total, cleaned.total_spent)
        ]::STRUCT(column_name TEXT, rule TEXT, old_value DOUBLE, new_value DOUBLE)[], recursive := true)
        FROM screened JOIN filled USING (row_id) JOIN capped USING (row_id) JOIN totalled USING (row_id)
        JOIN held_totals USING (row_id) JOIN cleaned USING (row_id))
    FROM steps WHERE coalesce(abs(new_value - old_value) > 1e-9 * greatest(1, abs(old_value)), new_value IS NOT NULL)"""
