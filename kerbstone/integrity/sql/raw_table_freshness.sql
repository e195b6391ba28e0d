WITH times AS (
    SELECT t.target_table,
           (SELECT max(loaded_at) FROM stored_rows
            WHERE table_name = 'raw_' || t.target_table) AS last_loaded,
           (SELECT max(started_at) FROM load_batches b
            WHERE b.target_table = t.target_table AND status = 'success'
              AND rows_loaded > 0) AS last_sent
    FROM source_tables t)
SELECT *, last_sent IS NOT NULL
          AND (last_loaded IS NULL OR last_sent - last_loaded > INTERVAL 15 MINUTES) AS stale
FROM times
