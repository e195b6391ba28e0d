WITH stored AS (SELECT * EXCLUDE (loaded_at) FROM current_drivers),
incoming AS (
    SELECT * EXCLUDE (delivery_id, line_no, precedence) FROM delivered_drivers
    WHERE delivery_id NOT IN (
        SELECT delivery_id FROM checked_lines WHERE file_name = 'drivers.csv' AND reason IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY precedence) = 1)
SELECT *, 'inserted' AS change FROM incoming ANTI JOIN stored USING (driver_id)
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN incoming USING (driver_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM stored)
UNION ALL SELECT *, 'updated' FROM (FROM incoming EXCEPT FROM stored)
SEMI JOIN stored USING (driver_id)
