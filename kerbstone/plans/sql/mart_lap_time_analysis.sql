SELECT year, race_name, circuit_name, country, driver_name, count(*) AS laps_count,
       min(seconds) AS best_lap_seconds, avg(seconds) AS avg_lap_seconds,
       max(seconds) AS slowest_lap_seconds
FROM named_timings WHERE kind = 'lap'
GROUP BY ALL
