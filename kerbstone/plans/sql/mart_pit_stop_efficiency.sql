SELECT year, race_name, circuit_name, country, driver_name, count(*) AS pit_stops_count,
       min(seconds) AS fastest_pit_stop_seconds, avg(seconds) AS avg_pit_stop_seconds,
       max(seconds) AS slowest_pit_stop_seconds
FROM named_timings WHERE kind = 'stop'
GROUP BY ALL
