WITH early AS (
    SELECT * FROM raw_lap_times WHERE loaded_at < '2025-03-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY race_id, driver_id, lap
        ORDER BY loaded_at DESC, position DESC, lap_time DESC, milliseconds DESC) = 1),
summaries AS (
    SELECT refreshed, race_id, driver_id, count(*) AS laps_count, min(milliseconds) AS best_lap_ms,
           sum(milliseconds)::BIGINT AS total_ms, max(milliseconds) AS slowest_lap_ms,
           [laps_count, best_lap_ms, total_ms, slowest_lap_ms] AS measures
    FROM (SELECT false AS refreshed, * FROM early UNION ALL SELECT true, * FROM current_laps)
    GROUP BY refreshed, race_id, driver_id)
SELECT a.* EXCLUDE (refreshed, measures),
       CASE WHEN b.measures IS NULL THEN 'new' WHEN a.measures = b.measures THEN 'same'
            ELSE 'changed'
       END AS change
FROM (FROM summaries WHERE refreshed) a
LEFT JOIN (FROM summaries WHERE NOT refreshed) b USING (race_id, driver_id)
