WITH careers AS (SELECT driver_id, list(DISTINCT year) AS years FROM season_results GROUP BY ALL),
seasons AS (
    SELECT year, count(DISTINCT race_id) AS races_run, count(DISTINCT driver_id) AS drivers_count,
           count(DISTINCT driver_id) FILTER (list_min(years) = year) AS debutants,
           count(DISTINCT driver_id) FILTER (list_contains(years, year - 1)) AS retained_drivers,
           count(DISTINCT driver_id) FILTER (position_order = 1) AS distinct_winners,
           sum(points::DOUBLE) AS total_points
    FROM season_results JOIN careers USING (driver_id)
    GROUP BY year)
SELECT s.*, p.total_points AS previous_points
FROM seasons s LEFT JOIN seasons p ON p.year = s.year - 1
