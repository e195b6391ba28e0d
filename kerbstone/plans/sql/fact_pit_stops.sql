SELECT * EXCLUDE (loaded_at), milliseconds / 1000 AS pit_stop_seconds FROM current_stops
