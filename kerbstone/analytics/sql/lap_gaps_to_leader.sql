WITH laps AS (
    SELECT race_id, driver_id, lap, position,
           if(count(*) OVER so_far = lap, sum(milliseconds) OVER so_far, NULL)::BIGINT AS elapsed_ms
    FROM current_laps WHERE lap >= 1
    WINDOW so_far AS (PARTITION BY race_id, driver_id ORDER BY lap))
SELECT l.race_id, l.driver_id, l.lap, l.elapsed_ms,
       l.elapsed_ms - min(l.elapsed_ms) OVER (PARTITION BY l.race_id, l.lap) AS gap_ms,
       l.elapsed_ms - lag(l.elapsed_ms) OVER (
           PARTITION BY l.race_id, l.lap ORDER BY l.elapsed_ms NULLS LAST, l.driver_id
       ) AS interval_ms,
       p.position::INT - l.position AS places_gained
FROM laps l
LEFT JOIN laps p ON p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap = l.lap - 1
