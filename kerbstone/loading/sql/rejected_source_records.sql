SELECT delivery_id, file_name, line_no, line, reason, column_name
FROM checked_lines
WHERE (reason = 'missing_column') = (record_no = 0)
