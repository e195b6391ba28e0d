SELECT * RENAME (name AS constructor_name) FROM current_constructors
