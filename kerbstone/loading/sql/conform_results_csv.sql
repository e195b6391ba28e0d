SELECT * EXCLUDE (record_no) FROM delivered_results
