-- Odd steps refit the drivers against the teams, even steps the teams against the drivers.
WITH RECURSIVE centred AS MATERIALIZED (
    SELECT driver_id, constructor_id, points::DOUBLE - avg(points::DOUBLE) OVER () AS surplus
    FROM current_results),
effects (step, entity_id, entries, effect) AS (
    SELECT 0, constructor_id, count(*), 0::DOUBLE FROM centred GROUP BY constructor_id
    UNION ALL
    SELECT step + 1, if(step % 2 = 0, driver_id, constructor_id), count(*),
           sum(surplus - effect) / (count(*) + 5)
    FROM effects
    JOIN (SELECT *, unnest([0, 1]) AS parity, unnest([constructor_id, driver_id]) AS entity_id
          FROM centred) USING (entity_id)
    WHERE step < 20 AND step % 2 = parity
    GROUP BY 1, 2)
SELECT if(step = 19, 'driver', 'constructor') AS entity, entity_id, entries, effect
FROM effects WHERE step >= 19
