WITH checked (model, column_name, ids) AS (
    SELECT 'stg_drivers', 'driver_id', list(driver_id) FROM current_drivers
    UNION ALL SELECT 'stg_constructors', 'constructor_id', list(constructor_id)
    FROM current_constructors
    UNION ALL SELECT 'stg_circuits', 'circuit_id', list(circuit_id) FROM current_circuits
    UNION ALL SELECT 'stg_races', 'race_id', list(race_id) FROM current_races
    UNION ALL SELECT 'fact_race_results', 'result_id', list(result_id) FROM current_results
    UNION ALL SELECT 'mart_driver_performance', 'driver_id', list(driver_id) FROM driver_totals
    UNION ALL SELECT 'mart_constructor_performance', 'constructor_id', list(constructor_id)
    FROM constructor_totals),
counted AS (
    SELECT model, id, count(*) AS n FROM (SELECT model, unnest(ids) AS id FROM checked) GROUP BY ALL)
SELECT model, column_name, check_name, coalesce(sum(n), 0)::BIGINT AS rows_checked,
       if(check_name = 'unique', count(id) FILTER (n > 1),
          coalesce(sum(n) FILTER (id IS NULL), 0))::BIGINT AS failures,
       failures = 0 AS passed
FROM (SELECT model, column_name,
             unnest(if(model LIKE 'mart%', ['not_null'], ['not_null', 'unique'])) AS check_name
      FROM checked)
LEFT JOIN counted USING (model)
GROUP BY model, column_name, check_name
