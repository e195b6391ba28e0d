SELECT year, constructor_id, count(*) AS stops_count, min(milliseconds) AS fastest_ms,
       median(milliseconds::DOUBLE) AS median_ms,
       rank() OVER (PARTITION BY year ORDER BY median_ms)::INT AS place
FROM current_stops
JOIN (SELECT race_id, driver_id, year, arg_min(constructor_id, result_id) AS constructor_id
      FROM season_results GROUP BY ALL) USING (race_id, driver_id)
GROUP BY year, constructor_id
