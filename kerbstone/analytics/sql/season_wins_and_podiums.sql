SELECT year, driver_id, coalesce(any_value(driver_name), '') AS driver_name,
       count(*) FILTER (position_order = 1) AS wins,
       count(*) FILTER (position_order = 2) AS second_places,
       count(*) FILTER (position_order = 3) AS third_places, count(*) AS podiums,
       rank() OVER (PARTITION BY year
                    ORDER BY wins DESC, second_places DESC, third_places DESC)::INT AS place
FROM season_results LEFT JOIN named_drivers USING (driver_id)
WHERE position_order IN (1, 2, 3)
GROUP BY year, driver_id
