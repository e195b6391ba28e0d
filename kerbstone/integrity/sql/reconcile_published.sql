SELECT target_table, rows_published, rows_in_raw, rows_published = rows_in_raw AS rows_match
FROM published_counts
ORDER BY sort_order
