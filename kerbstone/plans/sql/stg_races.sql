SELECT * RENAME (name AS race_name) FROM current_races
