WITH delivered AS (
    SELECT DISTINCT target_table, coalesce(
        v['result_id'], v['qualify_id'],
        concat_ws('/', v['race_id'], v['driver_id'], coalesce(v['stop'], v['lap']))) AS business_key
    FROM good_records),
absent AS (FROM delivered EXCEPT SELECT table_name[5:], business_key FROM stored_rows),
expected AS (
    SELECT target_table, rows_in_raw, coalesce(sum(records), 0)::BIGINT AS rows_expected
    FROM stored_counts LEFT JOIN expected_files USING (target_table)
    WHERE sort_order > 4 GROUP BY ALL)
SELECT target_table, rows_expected, rows_in_raw, rows_in_raw >= rows_expected AS count_reached,
       (SELECT count(*) FROM delivered d WHERE d.target_table = e.target_table) AS source_keys,
       (SELECT count(*) FROM absent a WHERE a.target_table = e.target_table) AS missing_keys
FROM expected e
