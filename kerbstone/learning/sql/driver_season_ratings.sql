WITH RECURSIVE entries AS (
    SELECT year, race_id, driver_id, min(position_order) AS place
    FROM season_results WHERE position_order > 0 GROUP BY ALL),
duels AS MATERIALIZED (
    SELECT year, dense_rank() OVER (ORDER BY year) AS season, a.driver_id, b.driver_id AS rival,
           (1 + sign(b.place - a.place)) / 2 AS score
    FROM entries a JOIN entries b USING (year, race_id) WHERE a.driver_id <> b.driver_id),
ratings (season, driver_id, rating) AS (
    SELECT DISTINCT 1::BIGINT, driver_id, 1500::DOUBLE FROM duels
    UNION ALL
    SELECT a.season + 1, a.driver_id,
           a.rating + 200 * coalesce(avg(score - 1 / (1 + pow(10, (b.rating - a.rating) / 400))), 0)
    FROM ratings a LEFT JOIN duels USING (season, driver_id)
    LEFT JOIN ratings b ON b.driver_id = rival
    WHERE a.season <= (SELECT max(season) FROM duels)
    GROUP BY a.season, a.driver_id, a.rating)
SELECT year, d.driver_id, duels, b.rating AS rating_before, a.rating AS rating_after
FROM (SELECT year, season, driver_id, count(*) AS duels FROM duels GROUP BY ALL) d
JOIN ratings b ON b.driver_id = d.driver_id AND b.season = d.season
JOIN ratings a ON a.driver_id = d.driver_id AND a.season = d.season + 1
