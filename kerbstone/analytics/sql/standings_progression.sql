SELECT * EXCLUDE (kind) RENAME (id AS driver_id) FROM all_standings WHERE kind = 'driver'
