SELECT to_timestamp((floor(epoch(started_at) / 300) - back) * 300) AS window_start, target_table,
       count(*) AS batches_count, count(*) FILTER (status = 'failed') AS failed_count,
       max(started_at) FILTER (status = 'failed') AS last_failure,
       failed_count >= 3 AND failed_count * 10 >= batches_count AS alert
FROM (SELECT *, unnest([0, 1]) AS back FROM load_batches)
GROUP BY 1, 2
HAVING failed_count > 0
