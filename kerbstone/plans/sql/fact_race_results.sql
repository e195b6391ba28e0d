SELECT * EXCLUDE (number, time, loaded_at) FROM current_results
