SELECT run_id, min(component) AS component,
       min(status_time) FILTER (status = 'started') AS started_at,
       max(status_time) FILTER (status IN ('finished', 'failed')) AS ended_at,
       CASE WHEN bool_or(status = 'failed') THEN 'failed'
            WHEN bool_or(status = 'finished') THEN 'finished'
            ELSE 'open'
       END AS outcome,
       min(error_text) FILTER (status = 'failed') AS error_text,
       count(batch_status) AS batches_count,
       count(*) FILTER (batch_status = 'failed') AS failed_batches,
       coalesce(sum(rows_loaded) FILTER (batch_status = 'success'), 0)::BIGINT AS rows_loaded
FROM (SELECT * FROM run_statuses
      UNION ALL BY NAME SELECT run_id, status AS batch_status, rows_loaded FROM load_batches)
GROUP BY run_id
