-- The slope is taken from whole-number sums, as regr_slope varies with the order of the rows.
WITH laps AS (
    SELECT race_id, driver_id, l.lap, l.milliseconds,
           1 + count(DISTINCT s.lap) FILTER (s.lap < l.lap) AS stint,
           count(*) FILTER (s.lap = l.lap) > 0 AS stopped,
           if(stopped, NULL, l.lap)::HUGEINT AS x, if(stopped, NULL, l.milliseconds)::HUGEINT AS y
    FROM current_laps l LEFT JOIN current_stops s USING (race_id, driver_id)
    GROUP BY race_id, driver_id, l.lap, l.milliseconds)
SELECT race_id, driver_id, stint::INT AS stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS laps_count, min(milliseconds) AS best_lap_ms, avg(milliseconds) AS avg_lap_ms,
       (count(x) * sum(x * y) - sum(x) * sum(y))
           / nullif(count(x) * sum(x * x) - sum(x) * sum(x), 0) AS drift_ms_per_lap
FROM laps
GROUP BY race_id, driver_id, stint
