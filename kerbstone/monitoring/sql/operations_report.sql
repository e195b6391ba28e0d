WITH lines (section, line_no, label, value) AS (
    SELECT 'raw_counts', sort_order, target_table, rows_in_raw::DOUBLE FROM stored_counts
    UNION ALL
    SELECT 'verification', row_number() OVER (ORDER BY sort_order), target_table,
           rows_published - rows_in_raw
    FROM published_counts
    UNION ALL
    SELECT 'top_drivers', row_number() OVER (ORDER BY points DESC, driver_id), driver_name, points
    FROM (SELECT *, round_even(total_points * 100, 0) / 100 AS points FROM driver_totals)
    UNION ALL
    SELECT 'top_constructors', row_number() OVER (ORDER BY points DESC, constructor_id),
           constructor_name, points
    FROM (SELECT *, round_even(total_points * 100, 0) / 100 AS points FROM constructor_totals)
    UNION ALL
    SELECT 'latest_batches', row_number() OVER (ORDER BY started_at DESC, batch_id), source_name,
           rows_loaded
    FROM load_batches
    UNION ALL
    SELECT 'summary', unnest([1, 2, 3, 4, 5]),
           unnest(['total_batches', 'total_rows_published', 'successful_batches', 'failed_batches',
                   'avg_duration_ms']),
           unnest([total_batches, total_rows_published, successful_batches, failed_batches,
                   avg_duration_ms])
    FROM log_totals)
SELECT * REPLACE (line_no::INT AS line_no) FROM lines WHERE line_no <= 10
