SELECT driver_id, coalesce(driver_name, '') AS driver_name, count(*) AS race_entries,
       sum(points::DOUBLE) AS total_points, count(*) FILTER (position_order = 1) AS wins,
       count(*) FILTER (position_order <= 3) AS podiums
FROM (SELECT * FROM result_events QUALIFY arrival = max(arrival) OVER (PARTITION BY result_id))
LEFT JOIN named_drivers USING (driver_id)
GROUP BY ALL
