SELECT * EXCLUDE (inserts) FROM minute_rollup
