SELECT table_name, business_key, count(*) AS rows_count, count(DISTINCT content) AS contents,
       max(loaded_at) AS last_loaded_at, count(DISTINCT content) FILTER (newest) > 1 AS tied
FROM (SELECT *, loaded_at = max(loaded_at) OVER (PARTITION BY table_name, business_key) AS newest
      FROM stored_rows)
GROUP BY table_name, business_key
HAVING count(*) > 1
