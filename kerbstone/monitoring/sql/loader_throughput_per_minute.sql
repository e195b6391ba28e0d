SELECT * EXCLUDE (successes, failures) FROM table_minutes
