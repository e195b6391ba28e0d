WITH RECURSIVE duels AS MATERIALIZED (
    SELECT l.driver_id AS loser, w.driver_id AS winner
    FROM team_entries l JOIN team_entries w USING (race_id, constructor_id)
    WHERE w.place < l.place),
records AS MATERIALIZED (
    SELECT driver_id, count(*) OVER () AS n,
           (SELECT count(*) FROM duels WHERE winner = driver_id) AS duels_won,
           (SELECT count(*) FROM duels WHERE loser = driver_id) AS duels_lost
    FROM (SELECT DISTINCT driver_id FROM team_entries)),
scores (iteration, driver_id, score) AS (
    SELECT 0, driver_id, 1 / n FROM records
    UNION ALL
    SELECT iteration + 1, driver_id,
           0.15::DOUBLE / n + 0.85::DOUBLE * (
               coalesce(received, 0) + sum(if(duels_lost = 0, score, 0)) OVER () / n)
    FROM scores JOIN records USING (driver_id)
    LEFT JOIN (SELECT winner, sum(score / duels_lost) AS received
               FROM scores JOIN records USING (driver_id) JOIN duels ON loser = driver_id
               GROUP BY winner) ON winner = driver_id
    WHERE iteration < 20)
SELECT driver_id, score, duels_won, duels_lost
FROM scores JOIN records USING (driver_id) WHERE iteration = 20
