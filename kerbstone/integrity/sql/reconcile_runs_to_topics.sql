SELECT *, CASE WHEN rows_published IS NULL THEN 'unaudited'
               WHEN distinct_events < rows_published THEN 'short'
               WHEN messages > rows_published THEN 'surplus'
               ELSE 'match'
          END AS verdict
FROM (SELECT run_id, target_table, count(*) AS messages, count(DISTINCT event_id) AS distinct_events
      FROM good_messages GROUP BY ALL)
LEFT JOIN (SELECT run_id, target_table, sum(rows_loaded)::BIGINT AS rows_published
           FROM load_batches WHERE status = 'success' GROUP BY ALL) USING (run_id, target_table)
