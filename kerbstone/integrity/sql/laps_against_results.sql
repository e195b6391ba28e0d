WITH recorded AS (
    SELECT race_id, driver_id, count(*) AS counted, sum(milliseconds) AS summed
    FROM current_laps GROUP BY ALL),
official AS (
    SELECT * FROM current_results WHERE race_id IN (SELECT race_id FROM raw_lap_times)
    QUALIFY result_id = min(result_id) OVER (PARTITION BY race_id, driver_id))
SELECT race_id, driver_id, coalesce(counted, 0) AS laps_recorded,
       coalesce(summed, 0)::BIGINT AS lap_total_ms, laps AS result_laps, milliseconds AS result_ms,
       CASE WHEN result_id IS NULL THEN 'no_result'
            WHEN laps_recorded < laps THEN 'laps_missing'
            WHEN laps_recorded > laps THEN 'laps_extra'
            WHEN milliseconds <> lap_total_ms THEN 'time_differs'
            ELSE 'ok'
       END AS verdict
FROM recorded FULL JOIN official USING (race_id, driver_id)
