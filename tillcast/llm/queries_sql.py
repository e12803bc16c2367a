"""Brute-force reference implementations of some of the corpus queries in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"

URL_VERDICTS = f"""
WITH rules (host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT row_number() OVER () AS place, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(r.host || r.path) DESC) = 1
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place, place + 49 <= n AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_ALPHANUMERIC_WORDS = f"regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '{_ALPHANUMERIC}+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS width FROM benchmark
), phrases AS (
    SELECT item_id, width, unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM items WHERE width > 0
), stretches AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS place,
           unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM phrases)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
    FROM stretches JOIN phrases USING (width, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""
