SELECT * FROM log_totals
