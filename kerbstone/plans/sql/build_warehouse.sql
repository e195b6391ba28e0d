SELECT if(model LIKE 'mart%', 'marts', 'dwh') AS schema_name, model, rows_count
FROM (
    SELECT unnest(['stg_drivers', 'dim_drivers']) AS model, count(*) AS rows_count
    FROM current_drivers
    UNION ALL SELECT unnest(['stg_constructors', 'dim_constructors']), count(*)
    FROM current_constructors
    UNION ALL SELECT 'stg_circuits', count(*) FROM current_circuits
    UNION ALL SELECT unnest(['stg_races', 'dim_races']), count(*) FROM current_races
    UNION ALL SELECT unnest(['stg_results', 'fact_race_results']), count(*) FROM current_results
    UNION ALL SELECT 'stg_qualifying', count(*) FROM current_qualifying
    UNION ALL SELECT unnest(['stg_lap_times', 'fact_lap_times']), count(*) FROM current_laps
    UNION ALL SELECT unnest(['stg_pit_stops', 'fact_pit_stops']), count(*) FROM current_stops
    UNION ALL SELECT 'mart_driver_performance', count(*) FROM driver_totals
    UNION ALL SELECT 'mart_constructor_performance', count(*) FROM constructor_totals
    UNION ALL SELECT 'mart_season_summary', count(DISTINCT year) FROM current_races
    UNION ALL SELECT 'mart_lap_time_analysis', count(*)
    FROM (SELECT DISTINCT * EXCLUDE (seconds) FROM named_timings WHERE kind = 'lap')
    UNION ALL SELECT 'mart_pit_stop_efficiency', count(*)
    FROM (SELECT DISTINCT * EXCLUDE (seconds) FROM named_timings WHERE kind = 'stop'))
