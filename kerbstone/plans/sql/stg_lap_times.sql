SELECT * EXCLUDE (loaded_at), milliseconds / 1000 AS lap_seconds, loaded_at FROM current_laps
