-- A driver's placed results for one team in one race.
team_entries AS (
    SELECT race_id, constructor_id, driver_id, min(position_order) AS place,
           sum(points::DOUBLE) AS points
    FROM current_results WHERE position_order > 0
    GROUP BY ALL
);

-- The standings of the drivers and of the teams.
all_standings AS (
    WITH scored AS (
        SELECT unnest(['driver', 'team']) AS kind, unnest([driver_id, constructor_id]) AS id,
               year, round, points::DOUBLE AS points, position_order
        FROM season_results)
    SELECT kind, year, c.round, id,
           coalesce(sum(points) FILTER (s.round = c.round), 0) AS round_points,
           sum(points) AS season_points, count(*) FILTER (position_order = 1) AS season_wins,
           rank() OVER (PARTITION BY kind, year, c.round
                        ORDER BY season_points DESC, season_wins DESC)::INT AS place
    FROM (SELECT DISTINCT year, round FROM scored) c JOIN scored s USING (year)
    WHERE s.round <= c.round
    GROUP BY kind, year, c.round, id
);
