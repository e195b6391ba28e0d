WITH normal AS (
    SELECT race_id, driver_id, median(milliseconds::DOUBLE) AS normal_lap_ms
    FROM current_laps
    ANTI JOIN (SELECT race_id, driver_id, unnest([lap, lap + 1]) AS lap FROM current_stops)
        USING (race_id, driver_id, lap)
    GROUP BY ALL),
around AS (
    SELECT race_id, driver_id, stop, s.lap,
           max(l.milliseconds) FILTER (l.lap = s.lap) AS in_lap_ms,
           max(l.milliseconds) FILTER (l.lap = s.lap + 1) AS out_lap_ms,
           max(position::INT) FILTER (l.lap = s.lap + 1)
               - max(position) FILTER (l.lap = s.lap - 1) AS places_lost
    FROM current_stops s LEFT JOIN current_laps l USING (race_id, driver_id)
    GROUP BY race_id, driver_id, stop, s.lap)
SELECT race_id, driver_id, stop, lap, in_lap_ms, out_lap_ms, normal_lap_ms,
       in_lap_ms + out_lap_ms - 2 * normal_lap_ms AS loss_ms, places_lost
FROM around LEFT JOIN normal USING (race_id, driver_id)
