SELECT target_table,
       trim(regexp_replace(regexp_replace(error_message, '[0-9]+', '#', 'g'),
                           '[ \t\r\n]+', ' ', 'g'), ' ') AS cause,
       count(*) AS failed_batches, count(DISTINCT run_id) AS runs_affected,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM load_batches WHERE status = 'failed' GROUP BY ALL
