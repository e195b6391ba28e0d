SELECT table_name, partition_value, sum(versions)::BIGINT AS rows_before, count(*) AS rows_after,
       min(kept_at) AS oldest_kept, max(kept_at) AS newest_kept
FROM (SELECT table_name, partition_value, business_key, count(*) AS versions,
             max(loaded_at) AS kept_at
      FROM stored_rows GROUP BY ALL)
GROUP BY table_name, partition_value
