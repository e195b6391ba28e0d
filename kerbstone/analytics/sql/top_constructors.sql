SELECT row_number() OVER (ORDER BY points DESC, constructor_id)::INT AS place, constructor_id,
       constructor_name, points AS total_points, wins, podiums, race_entries
FROM (SELECT *, round_even(total_points * 100, 0) / 100 AS points FROM constructor_totals)
QUALIFY place <= 10
