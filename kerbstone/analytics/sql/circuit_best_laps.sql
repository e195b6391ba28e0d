WITH best AS (
    SELECT circuit_id, year, race_id, driver_id, lap, milliseconds AS best_lap_ms
    FROM current_laps JOIN current_races USING (race_id)
    WHERE milliseconds > 0
    QUALIFY row_number() OVER (PARTITION BY circuit_id, year
                               ORDER BY milliseconds, race_date, race_id, lap, driver_id) = 1),
records AS (
    SELECT *, (SELECT min(e.best_lap_ms) FROM best e
               WHERE e.circuit_id = b.circuit_id AND e.year < b.year) AS previous_record_ms
    FROM best b)
SELECT circuit_id, year, coalesce(name, '') AS circuit_name, race_id, driver_id,
       coalesce(driver_name, '') AS driver_name, lap, best_lap_ms, previous_record_ms,
       previous_record_ms IS NULL OR best_lap_ms < previous_record_ms AS is_record
FROM records LEFT JOIN current_circuits USING (circuit_id) LEFT JOIN named_drivers USING (driver_id)
