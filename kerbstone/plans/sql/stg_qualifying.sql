SELECT * FROM current_qualifying
