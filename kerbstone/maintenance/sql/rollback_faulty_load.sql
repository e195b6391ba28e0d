WITH flagged AS (
    SELECT *, loaded_at >= TIMESTAMPTZ '2025-02-10 00:00:00+00'
              AND loaded_at < TIMESTAMPTZ '2025-02-17 00:00:00+00' AS faulty
    FROM stored_rows)
SELECT table_name, business_key, count(*) FILTER (faulty) AS rows_withdrawn,
       count(*) FILTER (NOT faulty) AS rows_kept,
       max(loaded_at) FILTER (NOT faulty) AS current_loaded_at,
       CASE WHEN rows_kept = 0 THEN 'dropped'
            WHEN arg_max(content, standing) FILTER (NOT faulty) = arg_max(content, standing)
            THEN 'unchanged'
            ELSE 'restored'
       END AS effect
FROM flagged GROUP BY table_name, business_key HAVING rows_withdrawn > 0
