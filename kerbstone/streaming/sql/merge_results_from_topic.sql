WITH winners AS (
    SELECT * FROM (
        SELECT * FROM raw_results
        UNION ALL BY NAME
        SELECT * EXCLUDE (arrival, partition_no, msg_offset) RENAME (broker_time AS loaded_at)
        FROM result_events)
    QUALIFY row_number() OVER (
        PARTITION BY result_id
        ORDER BY loaded_at DESC, race_id DESC, driver_id DESC, constructor_id DESC,
                 number DESC NULLS LAST, grid DESC, position DESC NULLS LAST,
                 position_text DESC NULLS LAST, position_order DESC, points DESC, laps DESC,
                 time DESC NULLS LAST, milliseconds DESC NULLS LAST, fastest_lap DESC NULLS LAST,
                 rank DESC NULLS LAST, fastest_lap_time DESC NULLS LAST,
                 fastest_lap_speed DESC NULLS LAST, status_id DESC) = 1),
same AS (
    SELECT * EXCLUDE (loaded_at) FROM winners
    INTERSECT SELECT * EXCLUDE (loaded_at) FROM current_results)
SELECT result_id, race_id, driver_id, constructor_id, position, position_order, points,
       milliseconds, loaded_at,
       CASE WHEN result_id NOT IN (SELECT result_id FROM raw_results) THEN 'inserted'
            WHEN result_id IN (SELECT result_id FROM same) THEN 'unchanged'
            ELSE 'updated'
       END AS change
FROM winners
