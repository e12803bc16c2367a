"""DuckDB SQL equivalents of the queries in ``queries.ledger``."""

from tillcast.queries.fragments_sql import (
    expand_template,
    clip_to_fences,
    finite,
    round_half_even,
    trim_to_null,
    round_to_integer,
    winsorize,
)
from tillcast.schema import (
    ADDRESS_COLUMNS,
    AMOUNT_COLUMNS,
    IMPUTED_LABEL_COLUMNS,
    MEASURE_COLUMNS,
    SALES_COLUMNS,
)

NUMBERS = (*AMOUNT_COLUMNS, "discount_applied")

REJECTION_REASON = f"""
    CASE WHEN {trim_to_null("category")} IS NULL THEN 'missing_category'
         WHEN transaction_date IS NULL THEN 'missing_date'
         WHEN cost_price <= 0 OR selling_price <= 0 OR price_per_unit <= 0 THEN 'impossible_price'
         WHEN quantity <= 0 THEN 'impossible_quantity' END"""
MEDIAN_FILL = """
    coalesce(@, median(@) OVER (PARTITION BY source_file, category), median(@) OVER (PARTITION BY source_file))"""
LINE_TOTAL = (
    "price * quantity * (1 - least(greatest(coalesce(discount_applied, 0), 0), 1))"
)

VALID_LINES = f"""
    finite_lines AS (SELECT * REPLACE ({expand_template(finite("@") + " AS @", NUMBERS)}) FROM ledger_lines),
    valid AS (SELECT * REPLACE ({trim_to_null("category")} AS category) FROM finite_lines
        WHERE {REJECTION_REASON} IS NULL)"""

QUARANTINE_INVALID_ROWS = f"""
    WITH {VALID_LINES}
    SELECT line_id, source_file, {REJECTION_REASON} AS reason FROM finite_lines WHERE reason IS NOT NULL"""

FILL_UNKNOWN_LABELS = f"""
    WITH flagged AS (
        SELECT *, {expand_template(
            f"count(@) OVER (PARTITION BY source_file) > 0 AND {trim_to_null('@')} IS NULL AS @_was_imputed", IMPUTED_LABEL_COLUMNS
        )}
        FROM ledger_lines)
    SELECT line_id, {expand_template("if(@_was_imputed, 'Unknown', @) AS @", IMPUTED_LABEL_COLUMNS)},
           {expand_template("@_was_imputed", IMPUTED_LABEL_COLUMNS)}
    FROM flagged"""

IMPUTE_CATEGORY_MEDIANS = f"""
    WITH {VALID_LINES},
    filled AS (SELECT *, {expand_template(MEDIAN_FILL + " AS filled_@", MEASURE_COLUMNS)} FROM valid)
    SELECT line_id, {expand_template("filled_@ AS @", MEASURE_COLUMNS)},
           {expand_template("filled.@ IS DISTINCT FROM filled_@ AS @_was_imputed", MEASURE_COLUMNS)}
    FROM filled"""

WINSORIZE_OUTLIERS = f"""
    WITH {VALID_LINES},
    capped AS (SELECT line_id, {expand_template(winsorize("@") + " AS @", MEASURE_COLUMNS)} FROM valid)
    SELECT * REPLACE ({round_to_integer("quantity")} AS quantity) FROM capped"""

OUTLIER_BOUNDS_REPORT = f"""
    WITH {VALID_LINES},
    cells AS (
        UNPIVOT (SELECT source_file, category, {expand_template("@", MEASURE_COLUMNS)} FROM valid)
        ON {expand_template("@", MEASURE_COLUMNS)} INTO NAME column_name VALUE cell),
    quartiles AS (
        SELECT source_file, category, column_name, quantile_cont(cell, 0.25) AS q1, quantile_cont(cell, 0.75) AS q3
        FROM cells GROUP BY ALL),
    capped AS (SELECT *, {clip_to_fences("cell", "q1", "q3")} AS held FROM cells NATURAL JOIN quartiles)
    SELECT source_file, category, column_name, count(*) AS n_values, q1, q3,
           count(*) FILTER (held - cell > 1e-9) AS n_low,
           count(*) FILTER (cell - held > 1e-9) AS n_high,
           count(*) FILTER (abs(cell - if(column_name = 'quantity' AND q3 - q1 > 1e-9, {round_to_integer("held")}, held)) > 1e-9)
               AS n_changed
    FROM capped GROUP BY source_file, category, column_name, q1, q3"""

REBUILD_LINE_TOTALS = f"""
    WITH {VALID_LINES},
    files AS (
        SELECT source_file, count(selling_price) > 0 AS has_selling, count(price_per_unit) > 0 AS has_unit
        FROM finite_lines GROUP BY ALL),
    priced AS (
        SELECT *, CASE WHEN has_selling THEN selling_price WHEN has_unit THEN price_per_unit
                    ELSE cost_price END AS price
        FROM valid JOIN files USING (source_file)),
    totals AS (SELECT *, {LINE_TOTAL} AS rebuilt, coalesce(rebuilt, total_spent) AS total FROM priced),
    capped AS (SELECT *, {winsorize("total")} AS held FROM totals)
    SELECT line_id, {round_half_even("held", 2)} AS total_spent, rebuilt IS NOT NULL AS total_spent_was_imputed FROM capped"""

PAST_ONLY_CLEANING = f"""
    WITH {VALID_LINES},
    dated AS (
        SELECT *, transaction_date::DATE AS day, min(transaction_date::DATE) OVER (PARTITION BY category) AS first_day
        FROM valid),
    served AS (
        SELECT *, CASE WHEN day - first_day > 21
                    THEN first_day + (21 + (day - first_day - 22) // 28 * 28)::INT END AS fit_date
        FROM dated),
    windows AS (
        SELECT fits.category, fit_date,
               {expand_template("quantile_cont(@, [0.25, 0.5, 0.75]) AS of_@", ("quantity", "selling_price"))}
        FROM (SELECT DISTINCT category, fit_date FROM served) fits
        JOIN dated ON dated.category = fits.category AND day BETWEEN fit_date - 364 AND fit_date
        GROUP BY ALL)
    SELECT line_id, fit_date,
           {expand_template(f"coalesce({clip_to_fences('@', 'of_@[1]', 'of_@[3]')}, of_@[2]) AS @", ("quantity", "selling_price"))}
    FROM served LEFT JOIN windows USING (category, fit_date)"""

_SAME_SALE = (
    "PARTITION BY transaction_id, CASE WHEN transaction_id IS NULL THEN line_id END"
)

DEDUP_ACROSS_FILES = f"""
    SELECT line_id, source_file, transaction_id,
           count(*) OVER ({_SAME_SALE}) AS copies, count(DISTINCT source_file) OVER ({_SAME_SALE}) AS files
    FROM (SELECT * REPLACE ({trim_to_null("transaction_id")} AS transaction_id) FROM ledger_lines)
    QUALIFY row_number() OVER ({_SAME_SALE} ORDER BY source_file, line_id) = 1"""

# CTEs that read ``sales`` and define ``customers`` and ``gendered`` (retained lines with gender conflicts resolved).
GENDER_STEPS = f"""
    gender_counts AS (SELECT customer_id, {trim_to_null("gender")} AS label, count(*) AS n FROM sales GROUP BY ALL),
    customers AS (
        SELECT customer_id AS customer, sum(n) AS lines, count(label) > 1 AS conflicted,
               first(label ORDER BY label IS NULL, n DESC, label) AS usual,
               20 * count(*) FILTER (count(label) > 1) OVER () <= count(*) OVER () AS rare
        FROM gender_counts GROUP BY customer_id),
    gendered AS (
        SELECT sales.* REPLACE (if(conflicted, usual, gender) AS gender),
               conflicted AS gender_conflict_flag, conflicted AS gender_resolved_by_mode
        FROM sales JOIN customers ON customer IS NOT DISTINCT FROM customer_id
        WHERE NOT (conflicted AND rare))"""

_MOST_ADDRESSES = f"greatest({expand_template(f'count(DISTINCT {trim_to_null("@")})', ADDRESS_COLUMNS)})"

# CTEs that read ``gendered`` and define ``settled`` (lines with address conflicts resolved).
ADDRESS_STEPS = f"""
    homes AS (
        SELECT customer_id AS customer, {_MOST_ADDRESSES} AS addresses, count(*) AS lines,
               first([state, city, region] ORDER BY transaction_date DESC NULLS LAST, source_file DESC,
                   line_id DESC) AS latest
        FROM gendered GROUP BY customer_id),
    settled AS (
        SELECT gendered.* REPLACE (
                   if(addresses > 2, latest[1], state) AS state,
                   if(addresses > 2, latest[2], city) AS city,
                   if(addresses > 2, latest[3], region) AS region),
               addresses > 2 AS address_conflict_flag, addresses > 2 AS address_resolved_by_most_recent
        FROM gendered JOIN homes ON customer IS NOT DISTINCT FROM customer_id)"""

RESOLVE_GENDER_CONFLICTS = f"""
    WITH sales AS (FROM ledger_lines), {GENDER_STEPS}
    SELECT line_id, customer_id, gender, gender_conflict_flag, gender_resolved_by_mode FROM gendered"""

RESOLVE_ADDRESS_CONFLICTS = f"""
    WITH gendered AS (FROM ledger_lines), {ADDRESS_STEPS}
    SELECT line_id, customer_id, state, city, region, address_conflict_flag, address_resolved_by_most_recent
    FROM settled"""

CUSTOMER_CONFLICT_SUMMARY = f"""
    WITH sales AS (FROM ledger_lines), {GENDER_STEPS}, {ADDRESS_STEPS}
    SELECT count(*) AS customers,
           count(*) FILTER (conflicted) AS gender_conflicted,
           coalesce(sum(lines) FILTER (conflicted), 0)::BIGINT AS gender_rows,
           coalesce(100 * avg(conflicted::INT), 0) AS gender_conflict_pct,
           CASE WHEN gender_conflicted = 0 THEN 'none' WHEN bool_and(rare) THEN 'drop' ELSE 'mode' END AS gender_action,
           (SELECT count(*) FROM homes WHERE addresses = 3) AS address_3,
           (SELECT count(*) FROM homes WHERE addresses > 3) AS address_4_plus,
           (SELECT coalesce(sum(lines), 0)::BIGINT FROM homes WHERE addresses > 2) AS address_rows
    FROM customers"""

_MISSING_SHARES = expand_template("avg((@ IS NULL)::INT) AS @", SALES_COLUMNS)
_BY_COLUMN = (
    f"ON {expand_template('@', SALES_COLUMNS)} INTO NAME column_name VALUE share"
)

# CTEs that read ``appended`` and ``settled`` and define ``verdicts`` (whether to keep or drop each sales column).
VERDICT_STEPS = f"""
    file_shares AS (UNPIVOT (SELECT {_MISSING_SHARES} FROM appended GROUP BY source_file) {_BY_COLUMN}),
    overall_shares AS (UNPIVOT (SELECT {_MISSING_SHARES} FROM settled) {_BY_COLUMN}),
    verdicts AS (
        SELECT column_name, max(file_shares.share) AS worst_file_share, overall_shares.share AS overall_share,
               CASE WHEN overall_share = 1 THEN 'no_data'
                    WHEN column_name IN ('transaction_id', 'customer_id', 'gender', 'country', 'region', 'state',
                        'city')
                        THEN 'forced'
                    WHEN worst_file_share >= 0.25 AND overall_share >= 0.4 THEN 'sparse'
                    ELSE 'output' END AS status,
               status IN ('forced', 'output') AS kept
        FROM file_shares JOIN overall_shares USING (column_name) GROUP BY column_name, overall_shares.share)"""

_KEPT_OR_NULL = (
    "CASE WHEN (SELECT kept FROM verdicts WHERE column_name = '@') THEN @ END AS @"
)

# CTEs that read ``appended`` (the union of all files) and define the ``combined`` table.
COMBINING_STEPS = f"""
    sales AS (
        FROM (SELECT * REPLACE ({trim_to_null("transaction_id")} AS transaction_id) FROM appended)
        QUALIFY row_number() OVER ({_SAME_SALE} ORDER BY source_file, line_id) = 1),
    {GENDER_STEPS}, {ADDRESS_STEPS}, {VERDICT_STEPS},
    combined AS (SELECT * REPLACE ({expand_template(_KEPT_OR_NULL, SALES_COLUMNS)}) FROM settled)"""

_APPENDED = f"""
    appended AS (SELECT * EXCLUDE (arrived_at) REPLACE ({expand_template("if(isnan(@), NULL, @) AS @", NUMBERS)})
        FROM ledger_lines)"""

SPARSE_COLUMN_REPORT = (
    f"WITH {_APPENDED}, settled AS (FROM appended), {VERDICT_STEPS} FROM verdicts"
)

COMBINE_CLEANED_FILES = f"WITH {_APPENDED}, {COMBINING_STEPS} FROM combined"
