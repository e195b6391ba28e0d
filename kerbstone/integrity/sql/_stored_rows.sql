stored_counts AS (
    SELECT 1 AS sort_order, 'drivers' AS target_table, count(*) AS rows_in_raw FROM raw_drivers
    UNION ALL SELECT 2, 'constructors', count(*) FROM raw_constructors
    UNION ALL SELECT 3, 'circuits', count(*) FROM raw_circuits
    UNION ALL SELECT 4, 'races', count(*) FROM raw_races
    UNION ALL SELECT 5, 'results', count(*) FROM raw_results
    UNION ALL SELECT 6, 'qualifying', count(*) FROM raw_qualifying
    UNION ALL SELECT 7, 'lap_times', count(*) FROM raw_lap_times
    UNION ALL SELECT 8, 'pit_stops', count(*) FROM raw_pit_stops
);

published_counts AS (
    SELECT sort_order, target_table, sum(rows_loaded)::BIGINT AS rows_published, rows_in_raw
    FROM load_batches JOIN stored_counts USING (target_table)
    WHERE status = 'success' AND sort_order > 4
    GROUP BY ALL
);

-- The rows of all eight raw tables, with key and content as text. Of a key's rows, the one of the
-- highest standing is current.
stored_rows AS (
    SELECT *, json_merge_patch(whole, '{"loaded_at": null}')::VARCHAR AS content
    FROM (
        SELECT 'raw_drivers' AS table_name, driver_id::VARCHAR AS business_key,
               0::BIGINT AS partition_value, loaded_at, to_json(t) AS whole,
               row_number() OVER () AS standing
        FROM (SELECT loaded_at, * EXCLUDE (loaded_at) FROM raw_drivers ORDER BY ALL NULLS FIRST) t
        UNION ALL SELECT 'raw_constructors', constructor_id::VARCHAR, 0,
                         loaded_at, to_json(t), row_number() OVER ()
        FROM (SELECT loaded_at, * EXCLUDE (loaded_at) FROM raw_constructors ORDER BY ALL NULLS FIRST) t
        UNION ALL SELECT 'raw_circuits', circuit_id::VARCHAR, 0,
                         loaded_at, to_json(t), row_number() OVER ()
        FROM (SELECT loaded_at, * EXCLUDE (loaded_at) FROM raw_circuits ORDER BY ALL NULLS FIRST) t
        UNION ALL SELECT 'raw_races', race_id::VARCHAR, year,
                         loaded_at, to_json(t), row_number() OVER ()
        FROM (SELECT loaded_at, * EXCLUDE (loaded_at) FROM raw_races ORDER BY ALL NULLS FIRST) t
        UNION ALL SELECT 'raw_results', result_id::VARCHAR, race_id // 100,
                         loaded_at, to_json(t), row_number() OVER ()
        FROM (SELECT loaded_at, * EXCLUDE (loaded_at) FROM raw_results ORDER BY ALL NULLS FIRST) t
        UNION ALL SELECT 'raw_qualifying', qualify_id::VARCHAR, race_id // 100,
                         loaded_at, to_json(t), row_number() OVER ()
        FROM (SELECT loaded_at, * EXCLUDE (loaded_at) FROM raw_qualifying ORDER BY ALL NULLS FIRST) t
        UNION ALL SELECT 'raw_lap_times', concat_ws('/', race_id, driver_id, lap), race_id // 100,
                         loaded_at, to_json(t), row_number() OVER ()
        FROM (SELECT loaded_at, * EXCLUDE (loaded_at) FROM raw_lap_times ORDER BY ALL NULLS FIRST) t
        UNION ALL SELECT 'raw_pit_stops', concat_ws('/', race_id, driver_id, stop), race_id // 100,
                         loaded_at, to_json(t), row_number() OVER ()
        FROM (SELECT loaded_at, * EXCLUDE (loaded_at) FROM raw_pit_stops ORDER BY ALL NULLS FIRST) t)
);
