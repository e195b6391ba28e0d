SELECT result_id, loaded_at AS changed_at, driver_id, race_id, position_order, points,
       lag(race_id) OVER in_turn AS old_race_id,
       lag(position_order) OVER in_turn AS old_position_order,
       lag(points) OVER in_turn AS old_points,
       min(loaded_at) OVER (PARTITION BY result_id, race_id, position_order, points)
           < loaded_at AS reverted
FROM (SELECT * FROM ranked_results
      QUALIFY precedence = min(precedence) OVER (PARTITION BY result_id, loaded_at))
WINDOW in_turn AS (PARTITION BY result_id ORDER BY loaded_at)
QUALIFY race_id <> old_race_id OR position_order <> old_position_order OR points <> old_points
