WITH logged AS (
    SELECT *, make_timestamp(epoch_us(moment)) AS utc,
           date_trunc('second', utc) + INTERVAL 30 DAYS > TIMESTAMP '2025-03-10' AS kept
    FROM (SELECT 'load_batches' AS log_name, started_at AS moment FROM load_batches
          UNION ALL SELECT 'loader_status', status_time FROM loader_status))
SELECT log_name, strftime(utc, '%Y%m')::INT AS log_month, count(*) FILTER (NOT kept) AS rows_expired,
       count(*) FILTER (kept) AS rows_kept, min(moment) FILTER (kept) AS oldest_kept
FROM logged
GROUP BY 1, 2
