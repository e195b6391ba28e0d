WITH past AS (
    SELECT * FROM ranked_results WHERE loaded_at <= '2025-02-15 00:00:00+00'
    QUALIFY precedence = min(precedence) OVER (PARTITION BY result_id))
SELECT driver_id, count(old_points) AS entries_then, coalesce(sum(old_points), 0) AS points_then,
       coalesce(sum(new_points) FILTER (existed), 0) AS points_restated,
       count(new_points) AS entries_now, coalesce(sum(new_points), 0) AS points_now
FROM (SELECT driver_id, points::DOUBLE AS old_points FROM past
      UNION ALL BY NAME
      SELECT driver_id, points::DOUBLE AS new_points,
             result_id IN (SELECT result_id FROM past) AS existed
      FROM current_results)
GROUP BY driver_id
