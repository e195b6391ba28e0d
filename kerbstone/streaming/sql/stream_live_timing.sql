SELECT race_id, driver_id, count(*) AS laps_count, min(milliseconds) AS best_lap_ms,
       avg(milliseconds) AS avg_lap_ms, max(lap) AS last_lap,
       arg_max(position, lap) AS last_position, arg_max(milliseconds, lap) AS last_lap_ms
FROM (SELECT * FROM lap_events
      QUALIFY arrival = max(arrival) OVER (PARTITION BY race_id, driver_id, lap))
GROUP BY race_id, driver_id
