WITH referring AS (
    SELECT 'raw_results' AS table_name, race_id, driver_id, constructor_id, NULL AS circuit_id
    FROM current_results
    UNION ALL SELECT 'raw_qualifying', race_id, driver_id, constructor_id, NULL
    FROM current_qualifying
    UNION ALL SELECT 'raw_lap_times', race_id, driver_id, NULL, NULL FROM current_laps
    UNION ALL SELECT 'raw_pit_stops', race_id, driver_id, NULL, NULL FROM current_stops
    UNION ALL SELECT 'raw_races', NULL, NULL, NULL, circuit_id FROM current_races),
known (column_name, missing_id) AS (
    SELECT 'race_id', race_id FROM raw_races
    UNION SELECT 'driver_id', driver_id FROM raw_drivers
    UNION SELECT 'constructor_id', constructor_id FROM raw_constructors
    UNION SELECT 'circuit_id', circuit_id FROM raw_circuits)
SELECT table_name, column_name, missing_id, count(*) AS rows_count
FROM (UNPIVOT referring ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE missing_id)
ANTI JOIN known USING (column_name, missing_id)
GROUP BY ALL
