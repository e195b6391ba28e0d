SELECT row_number() OVER (ORDER BY points DESC, driver_id)::INT AS place, driver_id, driver_name,
       points AS total_points, wins, podiums, race_entries
FROM (SELECT *, round_even(total_points * 100, 0) / 100 AS points FROM driver_totals)
QUALIFY place <= 10
