SELECT * EXCLUDE (loaded_at), milliseconds / 1000 AS pit_stop_seconds, loaded_at FROM current_stops
