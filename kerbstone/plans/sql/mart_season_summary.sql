SELECT year, count(DISTINCT race_id) AS races_count,
       count(DISTINCT coalesce(driver_id, 0)) AS drivers_count,
       count(DISTINCT coalesce(constructor_id, 0)) AS constructors_count,
       sum(coalesce(points, 0)::DOUBLE) AS total_points_awarded,
       count(*) FILTER (position_order = 1) AS wins_count,
       count(*) FILTER (coalesce(position_order, 0) <= 3) AS podiums_count
FROM current_races LEFT JOIN current_results USING (race_id)
GROUP BY year ORDER BY year
