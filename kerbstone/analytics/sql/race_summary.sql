WITH winners AS (
    SELECT race_id, driver_id, constructor_id FROM current_results WHERE position_order = 1
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY result_id) = 1),
best_laps AS (
    SELECT race_id, driver_id, milliseconds FROM current_laps WHERE milliseconds > 0
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY milliseconds, lap, driver_id) = 1),
lap_leaders AS (
    SELECT race_id, min(driver_id) AS leader,
           lag(min(driver_id)) OVER (PARTITION BY race_id ORDER BY lap) AS leader_before
    FROM current_laps WHERE position = 1 GROUP BY race_id, lap)
SELECT r.race_id, year, name AS race_name,
       (SELECT count(*) FROM current_results WHERE race_id = r.race_id) AS entries,
       (SELECT count(position) FROM current_results WHERE race_id = r.race_id) AS classified,
       w.driver_id AS winner_driver_id, w.constructor_id AS winner_constructor_id,
       (SELECT arg_min(driver_id, qualify_id) FROM current_qualifying
        WHERE race_id = r.race_id AND position = 1) AS pole_driver_id,
       b.milliseconds AS best_lap_ms, b.driver_id AS best_lap_driver_id,
       (SELECT count(*) FROM lap_leaders
        WHERE race_id = r.race_id AND leader <> leader_before) AS lead_changes,
       (SELECT count(*) FROM lap_leaders
        WHERE race_id = r.race_id AND leader = w.driver_id) AS winner_laps_led,
       (SELECT count(*) FROM current_stops WHERE race_id = r.race_id) AS pit_stops_count
FROM current_races r LEFT JOIN winners w USING (race_id) LEFT JOIN best_laps b USING (race_id)
