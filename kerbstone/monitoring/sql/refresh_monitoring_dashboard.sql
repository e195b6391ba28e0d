SELECT unnest(['rows_published', 'successful_batches', 'failed_batches', 'avg_duration_ms',
               'latest_batches', 'latest_status']) AS panel,
       TIMESTAMPTZ '2025-03-10 00:00:00+00' AS minute, '' AS series,
       unnest([rows_published, successful_batches, failed_batches, avg_duration_ms,
               (SELECT least(count(*), 50) FROM load_batches),
               (SELECT least(count(*), 50) FROM loader_status)]) AS value
FROM headline_figures
UNION ALL
SELECT unnest(['rows_per_minute', 'batches_per_minute', 'duration_per_minute']), minute,
       target_table, unnest([rows_published, batches_count, avg_duration_ms])
FROM table_minutes
UNION ALL
SELECT 'outcomes_per_minute', minute, unnest(['success', 'failed']),
       unnest([sum(successes), sum(failures)])
FROM table_minutes GROUP BY minute
