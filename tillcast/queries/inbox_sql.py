"""DuckDB reference queries for ``queries.inbox``."""

from tillcast.queries.fragments_sql import expand_template, trim_to_null
from tillcast.queries.ledger_sql import COMBINING_STEPS
from tillcast.queries.text_rows_sql import CLEANING_STEPS
from tillcast.schema import SALES_COLUMNS

_NORMAL = r"""trim(regexp_replace(
    lower(regexp_replace(replace(coalesce(@, ''), 'İ', 'i_'), '([a-z0-9])([A-Z])', '\1_\2', 'g')),
    '[^a-z0-9]+', '_', 'g'), '_')"""

# Longest common substring of ``a`` and ``b``. Ties are broken by the earliest position in ``a``.
_COMMON = """list_filter(
    flatten([[a[i:i + n - 1] FOR i IN range(1, len(a) - n + 2)] FOR n IN range(len(a), 0, -1)]),
    lambda piece: contains(b, piece))[1]"""

# CTEs over the inbox tables: ``suggestions`` for unknown headers, the header ``mapping`` and file validation (``gate``).
HEADER_STEPS = f"""
    aliases AS (
        SELECT {expand_template(_NORMAL, ["alias_name"])} AS spelling, arg_max(canonical_name, alias_id) AS canonical_name
        FROM header_aliases GROUP BY spelling),
    header_cells AS (
        SELECT *, {expand_template(_NORMAL, ["header_name"])} AS normal_name
        FROM (SELECT file_name, generate_subscripts(header, 1)::INT AS position, unnest(header) AS header_name
              FROM inbox_files)),
    unknown AS (
        SELECT normal_name, count(DISTINCT file_name) AS files FROM header_cells
        WHERE normal_name != ''
          AND normal_name NOT IN (SELECT spelling FROM aliases UNION SELECT canonical_name FROM header_aliases)
        GROUP BY normal_name),
    pieces(normal_name, spelling, a, b, matched) AS (
        SELECT normal_name, spelling, spelling, normal_name, 0::BIGINT
        FROM (SELECT normal_name, unnest((SELECT list(spelling) FROM aliases)) AS spelling FROM unknown)
        UNION ALL
        SELECT normal_name, spelling,
               unnest([left(a, strpos(a, common) - 1), substr(a, strpos(a, common) + len(common))]),
               unnest([left(b, strpos(b, common) - 1), substr(b, strpos(b, common) + len(common))]), len(common)
        FROM (SELECT *, {_COMMON} AS common FROM pieces) WHERE common IS NOT NULL),
    suggestions AS (
        SELECT normal_name, files, spelling AS best_alias, canonical_name,
               sum(matched) / (len(normal_name) + len(spelling)) AS similarity, similarity >= 0.82 AS accepted
        FROM pieces JOIN unknown USING (normal_name) JOIN aliases USING (spelling)
        GROUP BY normal_name, files, spelling, canonical_name
        QUALIFY row_number() OVER (PARTITION BY normal_name ORDER BY similarity DESC, spelling DESC) = 1),
    matches AS (
        SELECT header_cells.*,
               CASE WHEN normal_name = '' THEN 'none' WHEN sales_column IS NOT NULL THEN 'canonical'
                    WHEN spelling IS NOT NULL THEN 'alias' WHEN accepted THEN 'fuzzy' ELSE 'none' END AS match_kind,
               CASE match_kind WHEN 'canonical' THEN normal_name WHEN 'alias' THEN aliases.canonical_name
                    WHEN 'fuzzy' THEN suggestions.canonical_name END AS canonical_name
        FROM header_cells LEFT JOIN aliases ON spelling = normal_name LEFT JOIN suggestions USING (normal_name)
        LEFT JOIN (SELECT DISTINCT canonical_name AS sales_column FROM header_aliases) ON sales_column = normal_name),
    mapping AS (
        SELECT *, canonical_name IS NOT NULL AND 1 = row_number() OVER (
                      PARTITION BY file_name, canonical_name ORDER BY match_kind != 'canonical', position) AS renamed
        FROM matches),
    layouts AS (
        SELECT file_name, {expand_template("count(*) FILTER (renamed AND canonical_name = '@') > 0 AS has_@", SALES_COLUMNS)}
        FROM inbox_files LEFT JOIN mapping USING (file_name)
        WHERE regexp_matches(file_name, '[.]([cC][sS][vV]|[xX][lL][sS][xX])$') AND NOT prefix(file_name, '~$')
          AND NOT prefix(lower(file_name), 'retail_sales_cleaned')
        GROUP BY file_name),
    gate AS (
        SELECT *, list_filter([
                   {expand_template("if(has_@, NULL, '@')", ("category", "transaction_date", "quantity"))},
                   if(has_total_spent OR has_selling_price OR has_price_per_unit OR has_cost_price, NULL,
                       'revenue_input')
               ], lambda name: name IS NOT NULL) AS missing
        FROM layouts)"""

_CELL = '("(?:[^"]|"")*"|[^",][^,]*|),'
_MISSING = """('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#NA', '#N/A',
    '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

CSV_RECORD_SCAN = f"""
    WITH split AS (
        SELECT record_id, file_name, csv_text, coalesce(len(header), 0) AS width,
               [if(prefix(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
                FOR cell IN regexp_extract_all(csv_text || ',', '{_CELL}', 1)] AS found
        FROM inbox_records JOIN inbox_files USING (file_name))
    SELECT record_id, file_name,
           CASE WHEN {trim_to_null("csv_text")} IS NULL THEN 'blank'
                WHEN NOT regexp_full_match(csv_text || ',', '({_CELL})+') THEN 'bad_quotes'
                WHEN len(found) > width THEN 'too_many_cells' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok'
                THEN list_resize([if(cell IN {_MISSING}, NULL, cell) FOR cell IN found], width) END AS cells
    FROM split"""

HEADER_ALIAS_SUGGESTIONS = f"WITH RECURSIVE {HEADER_STEPS} FROM suggestions"

HEADER_MAPPING_REPORT = f"""
    WITH RECURSIVE {HEADER_STEPS}
    SELECT *, if(renamed, canonical_name, header_name) AS output_name FROM mapping"""

SOURCE_FILE_GATE = f"""
    WITH RECURSIVE {HEADER_STEPS}
    SELECT file_name,
           CASE WHEN missing IS NULL THEN 'skipped' WHEN missing = [] THEN 'accepted' ELSE 'refused' END AS status,
           missing,
           CASE WHEN missing = [] THEN row_number() OVER (PARTITION BY missing ORDER BY file_name) END AS read_order,
           (SELECT count(*) FROM inbox_records WHERE inbox_records.file_name = inbox_files.file_name) AS records
    FROM inbox_files LEFT JOIN gate USING (file_name)"""

COLUMN_AVAILABILITY = f"""
    WITH RECURSIVE {HEADER_STEPS}
    SELECT file_name, column_name, renamed IS NOT NULL AS available, header_name,
           count(renamed) OVER (PARTITION BY column_name) AS files_with_column
    FROM (SELECT file_name, unnest([{expand_template("'@'", SALES_COLUMNS)}]) AS column_name FROM gate)
    LEFT JOIN (SELECT *, canonical_name AS column_name FROM mapping WHERE renamed) USING (file_name, column_name)"""

STANDARDIZED = f"""
    WITH RECURSIVE {HEADER_STEPS},
    places AS (
        SELECT file_name, {expand_template("max(position) FILTER (renamed AND canonical_name = '@') AS at_@", SALES_COLUMNS)},
               coalesce(list(position ORDER BY position) FILTER (NOT renamed), []) AS elsewhere
        FROM mapping JOIN gate USING (file_name) WHERE missing = [] GROUP BY file_name),
    standardized AS (
        SELECT record_id, file_name, {expand_template("cells[at_@] AS @", SALES_COLUMNS)},
               list_select(cells, elsewhere) AS other_cells
        FROM ({CSV_RECORD_SCAN}) JOIN places USING (file_name) WHERE status = 'ok')"""

CLEANED_RECORDS = f"""
    {STANDARDIZED},
    text_rows AS (SELECT * RENAME (record_id AS row_id, file_name AS source_file) FROM standardized),
    files AS (SELECT * RENAME (file_name AS source_file) FROM layouts),
    {CLEANING_STEPS},
    cleaned_records AS (SELECT * RENAME (row_id AS record_id, source_file AS file_name) FROM cleaned)"""

TRACE_INBOX_RECORDS = f"""
    {CLEANED_RECORDS}, appended AS (SELECT * RENAME (row_id AS line_id) FROM cleaned), {COMBINING_STEPS},
    in_file AS (
        SELECT row_id AS record_id, nullif(min(row_id) OVER (PARTITION BY source_file, sale), row_id) AS first_in_file
        FROM keyed),
    overall AS (
        SELECT record_id,
               nullif(first(record_id) OVER (PARTITION BY transaction_id ORDER BY file_name), record_id)
                   AS first_overall
        FROM cleaned_records WHERE transaction_id IS NOT NULL)
    SELECT record_id, file_name, coalesce(first_in_file, first_overall) AS repeat_of,
           CASE WHEN file_name NOT IN (SELECT file_name FROM inbox_files) THEN 'unlisted'
                WHEN missing IS NULL THEN 'skipped' WHEN missing != [] THEN 'refused'
                WHEN status != 'ok' THEN status
                WHEN first_in_file IS NOT NULL THEN 'repeat_in_file'
                WHEN reason IS NOT NULL THEN reason
                WHEN first_overall IS NOT NULL THEN 'repeat_across_files'
                WHEN record_id IN (SELECT line_id FROM settled) THEN 'published' ELSE 'gender_conflict' END AS fate
    FROM inbox_records LEFT JOIN gate USING (file_name)
    LEFT JOIN (SELECT record_id, status FROM ({CSV_RECORD_SCAN})) USING (record_id)
    LEFT JOIN (SELECT row_id AS record_id, reason FROM screened) USING (record_id)
    LEFT JOIN in_file USING (record_id) LEFT JOIN overall USING (record_id)"""

CLEANING_GAP_REPORT = f"""
    {CLEANED_RECORDS},
    kept AS (SELECT file_name, cells, transaction_id FROM unique_rows JOIN ({CSV_RECORD_SCAN}) ON row_id = record_id),
    before AS (
        SELECT file_name, position, if(renamed, canonical_name, header_name) AS output_name, renamed,
               count(cells) AS n_rows,
               count(cells) - count(if(renamed AND canonical_name = 'transaction_id', transaction_id, cells[position]))
                   AS n_missing
        FROM mapping JOIN gate USING (file_name) LEFT JOIN kept USING (file_name) WHERE missing = [] GROUP BY ALL),
    after AS (
        SELECT file_name, count(*) AS n, {expand_template("count(*) - count(@) AS @", SALES_COLUMNS)}
        FROM cleaned_records GROUP BY file_name)
    SELECT before.*, 100 * n_missing / nullif(n_rows, 0) AS missing_pct, coalesce(n, 0) AS cleaned_rows,
           if(renamed, coalesce(CASE output_name {expand_template("WHEN '@' THEN @", SALES_COLUMNS, " ")} END, 0), NULL)
               AS cleaned_missing
    FROM before LEFT JOIN after USING (file_name)"""
