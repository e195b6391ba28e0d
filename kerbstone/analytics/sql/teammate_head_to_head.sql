SELECT constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS shared_races,
       count(*) FILTER (a.place < b.place) AS a_ahead,
       count(*) FILTER (b.place < a.place) AS b_ahead,
       sum(a.points) AS a_points, sum(b.points) AS b_points
FROM team_entries a JOIN team_entries b USING (race_id, constructor_id)
WHERE a.driver_id < b.driver_id
GROUP BY ALL
