"""DuckDB reference queries for the parts of the query results that can be expressed in SQL."""

TEXTS_WITHOUT_CROSS_SITE_LINES = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(split(text, chr(10))) AS line,
           generate_subscripts(split(text, chr(10)), 1) AS number
    FROM documents),
judged AS (
    SELECT *, form <> '' AND count(DISTINCT source) OVER (PARTITION BY form) >= 10 AS shared
    FROM (SELECT *, trim(regexp_replace(lower(line), '[ \t-\r]+', ' ', 'g')) AS form FROM lines)),
rests AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT shared), '') AS rest
    FROM judged GROUP BY doc_id)
SELECT doc_id, rest AS text, coalesce(length(text) - length(rest), 0) AS removed_chars
FROM documents LEFT JOIN rests USING (doc_id)
"""

SECRET_PATTERN_COUNTS = r"""
SELECT doc_id,
       len([v FOR v IN regexp_extract_all(whole,
                '(?i)(password|passwd|secret|token|api_?key)'
                || '["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2)
            IF length(v) >= 6]) AS n_assign,
       len([v FOR v IN regexp_extract_all(whole, 'AKIA[A-Z0-9]+') IF length(v) >= 20]) AS n_access,
       len([v FOR v IN regexp_extract_all(whole, '[0-9a-f]+') IF length(v) >= 24]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
"""
