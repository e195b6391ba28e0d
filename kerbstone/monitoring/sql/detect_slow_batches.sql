WITH points AS (
    SELECT *, ln(1 + rows_loaded::DOUBLE) AS x, ln(1 + duration_ms::DOUBLE) AS y
    FROM load_batches WHERE status = 'success'),
lines AS (
    SELECT target_table, min(rows_loaded) = max(rows_loaded) AS flat, avg(y) AS level,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY target_table)
SELECT batch_id, target_table, rows_loaded, duration_ms,
       exp(if(flat, level, intercept + slope * x)) - 1 AS expected_ms,
       duration_ms + 1 > 4 * (expected_ms + 1) AS is_slow
FROM points JOIN lines USING (target_table)
