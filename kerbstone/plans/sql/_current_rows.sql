-- The last loaded version of each business key; ties go to the greatest remaining columns.

current_drivers AS (
    SELECT * FROM raw_drivers
    QUALIFY row_number() OVER (
        PARTITION BY driver_id
        ORDER BY loaded_at DESC, driver_ref DESC, number DESC NULLS LAST, code DESC NULLS LAST,
                 forename DESC, surname DESC, dob DESC NULLS LAST, nationality DESC, url DESC) = 1
);

current_constructors AS (
    SELECT * FROM raw_constructors
    QUALIFY row_number() OVER (
        PARTITION BY constructor_id
        ORDER BY loaded_at DESC, constructor_ref DESC, name DESC, nationality DESC, url DESC) = 1
);

current_circuits AS (
    SELECT * FROM raw_circuits
    QUALIFY row_number() OVER (
        PARTITION BY circuit_id
        ORDER BY loaded_at DESC, circuit_ref DESC, name DESC, location DESC, country DESC,
                 lat DESC, lng DESC, alt DESC NULLS LAST, url DESC) = 1
);

current_races AS (
    SELECT * FROM raw_races
    QUALIFY row_number() OVER (
        PARTITION BY race_id
        ORDER BY loaded_at DESC, year DESC, round DESC, circuit_id DESC, name DESC,
                 race_date DESC, race_time DESC NULLS LAST, url DESC) = 1
);

-- All result versions; of a result's versions, the lowest precedence wins.
ranked_results AS (
    SELECT *, row_number() OVER (
        PARTITION BY result_id
        ORDER BY loaded_at DESC, race_id DESC, driver_id DESC, constructor_id DESC,
                 number DESC NULLS LAST, grid DESC, position DESC NULLS LAST,
                 position_text DESC NULLS LAST, position_order DESC, points DESC, laps DESC,
                 time DESC NULLS LAST, milliseconds DESC NULLS LAST, fastest_lap DESC NULLS LAST,
                 rank DESC NULLS LAST, fastest_lap_time DESC NULLS LAST,
                 fastest_lap_speed DESC NULLS LAST, status_id DESC) AS precedence
    FROM raw_results
);

current_results AS (
    SELECT * EXCLUDE (precedence) FROM ranked_results WHERE precedence = 1
);

current_qualifying AS (
    SELECT * FROM raw_qualifying
    QUALIFY row_number() OVER (
        PARTITION BY qualify_id
        ORDER BY loaded_at DESC, race_id DESC, driver_id DESC, constructor_id DESC, number DESC,
                 position DESC, q1 DESC NULLS LAST, q2 DESC NULLS LAST, q3 DESC NULLS LAST) = 1
);

current_laps AS (
    SELECT * FROM raw_lap_times
    QUALIFY row_number() OVER (
        PARTITION BY race_id, driver_id, lap
        ORDER BY loaded_at DESC, position DESC, lap_time DESC, milliseconds DESC) = 1
);

current_stops AS (
    SELECT * FROM raw_pit_stops
    QUALIFY row_number() OVER (
        PARTITION BY race_id, driver_id, stop
        ORDER BY loaded_at DESC, lap DESC, pit_time DESC, duration DESC, milliseconds DESC) = 1
);

named_drivers AS (
    SELECT *, forename || ' ' || surname AS driver_name FROM current_drivers
);

located_races AS (
    SELECT race_id, year, round, r.name AS race_name, race_date, race_time, circuit_id,
           coalesce(c.name, '') AS circuit_name, coalesce(location, '') AS location,
           coalesce(country, '') AS country, coalesce(lat, 0) AS lat, coalesce(lng, 0) AS lng, alt
    FROM current_races r LEFT JOIN current_circuits c USING (circuit_id)
);

-- Laps and stops under the names that the marts group them by.
named_timings AS (
    SELECT kind, coalesce(year, 0) AS year, coalesce(race_name, '') AS race_name,
           coalesce(circuit_name, '') AS circuit_name, coalesce(country, '') AS country,
           coalesce(driver_name, '') AS driver_name, milliseconds / 1000 AS seconds
    FROM (SELECT 'lap' AS kind, race_id, driver_id, milliseconds FROM current_laps
          UNION ALL SELECT 'stop', race_id, driver_id, milliseconds FROM current_stops)
    LEFT JOIN located_races USING (race_id)
    LEFT JOIN named_drivers USING (driver_id)
);

driver_totals AS (
    SELECT driver_id, coalesce(driver_name, '') AS driver_name,
           coalesce(nationality, '') AS nationality, count(*) AS race_entries,
           sum(points::DOUBLE) AS total_points, avg(points::DOUBLE) AS avg_points_per_race,
           count(*) FILTER (position_order = 1) AS wins,
           count(*) FILTER (position_order <= 3) AS podiums,
           count(*) FILTER (position_order <= 10) AS points_finishes,
           avg(position_order) FILTER (position_order <> 0) AS avg_finish_position
    FROM current_results LEFT JOIN named_drivers USING (driver_id)
    GROUP BY ALL
);

constructor_totals AS (
    SELECT constructor_id, coalesce(name, '') AS constructor_name,
           coalesce(nationality, '') AS nationality, count(*) AS race_entries,
           sum(points::DOUBLE) AS total_points, avg(points::DOUBLE) AS avg_points_per_race,
           count(*) FILTER (position_order = 1) AS wins,
           count(*) FILTER (position_order <= 3) AS podiums,
           count(*) FILTER (position_order <= 10) AS points_finishes
    FROM current_results LEFT JOIN current_constructors USING (constructor_id)
    GROUP BY ALL
);

season_results AS (
    SELECT s.*, year, round FROM current_results s JOIN current_races USING (race_id)
);
