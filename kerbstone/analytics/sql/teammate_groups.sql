WITH RECURSIVE mates AS MATERIALIZED (
    SELECT DISTINCT a.driver_id, b.driver_id AS mate
    FROM current_results a JOIN current_results b USING (race_id, constructor_id)),
reached (driver_id, origin) AS (
    SELECT driver_id, driver_id FROM mates GROUP BY driver_id HAVING min(mate) = driver_id
    UNION SELECT mate, origin FROM reached JOIN mates USING (driver_id) WHERE mate > origin)
SELECT driver_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, teammates
FROM (SELECT driver_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT driver_id, count(*) - 1 AS teammates FROM mates GROUP BY ALL) USING (driver_id)
