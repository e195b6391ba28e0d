SELECT * RENAME (name AS circuit_name) FROM current_circuits
