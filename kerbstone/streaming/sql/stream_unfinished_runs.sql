WITH runs AS (
    SELECT component, run_id, min(status_time) FILTER (status = 'started') AS started_at,
           min(status_time) FILTER (status IN ('finished', 'failed')) AS ended_at
    FROM run_statuses GROUP BY ALL)
SELECT *, if(ended_at IS NULL, 'silent', 'overran') AS verdict
FROM runs
WHERE coalesce(ended_at, (SELECT max(status_time) FROM loader_status))
      > started_at + INTERVAL 2 MINUTES
