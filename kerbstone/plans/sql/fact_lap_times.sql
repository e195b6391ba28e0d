SELECT * EXCLUDE (loaded_at), milliseconds / 1000 AS lap_seconds FROM current_laps
