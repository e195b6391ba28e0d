SELECT sort_order, 'raw.' || target_table AS table_name, rows_in_raw AS rows_count FROM stored_counts
