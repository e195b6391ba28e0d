minute_rollup AS (
    SELECT date_trunc('minute', started_at) AS minute, source_name, target_table,
           sum(rows_loaded)::BIGINT AS rows_loaded, count(*) AS batches_count,
           count(*) FILTER (status = 'success') AS success_count,
           count(*) FILTER (status = 'failed') AS failed_count,
           sum(duration_ms)::BIGINT AS total_duration_ms, count(DISTINCT created_at) AS inserts
    FROM load_batches
    GROUP BY ALL
);

-- Minutes of the default time range, per table.
table_minutes AS (
    SELECT minute, target_table, sum(rows_loaded)::BIGINT AS rows_published,
           sum(batches_count)::BIGINT AS batches_count,
           round_even(sum(total_duration_ms) / sum(batches_count) * 100, 0) / 100 AS avg_duration_ms,
           sum(success_count) AS successes, sum(failed_count) AS failures
    FROM minute_rollup
    WHERE minute BETWEEN '2025-02-08 00:00:00+00' AND '2025-03-10 00:00:00+00'
    GROUP BY ALL
);

headline_figures AS (
    SELECT coalesce(sum(rows_loaded) FILTER (status = 'success'), 0)::BIGINT AS rows_published,
           count(*) FILTER (status = 'success') AS successful_batches,
           count(*) FILTER (status = 'failed') AS failed_batches,
           avg(duration_ms) FILTER (status = 'success') AS avg_duration_ms
    FROM load_batches
);

log_totals AS (
    SELECT count(*) AS total_batches, coalesce(sum(rows_loaded), 0)::BIGINT AS total_rows_published,
           count(*) FILTER (status = 'success') AS successful_batches,
           count(*) FILTER (status = 'failed') AS failed_batches,
           round_even(avg(duration_ms) * 100, 0) / 100 AS avg_duration_ms
    FROM load_batches
);

run_statuses AS (
    SELECT *, if(starts_with(details, 'run_id='), strpos(details, '; error='), 0) AS cut,
           if(cut > 0, substr(details, 8, cut - 8), details) AS run_id,
           if(cut > 0, substr(details, cut + 8), NULL) AS error_text
    FROM loader_status
);
