WITH entries AS (
    SELECT qualify_id, race_id, driver_id, position, list_min([
               split_part(t, ':', 1)::BIGINT * 60000 + t[-6:-5]::BIGINT * 1000 + t[-3:]::BIGINT
               FOR t IN [t FOR t IN [q1, q2, q3]
                         IF regexp_full_match(t, '[0-9][0-9]?:[0-5][0-9][.][0-9]{3}')]]) AS best_ms
    FROM current_qualifying),
finishes AS (
    SELECT race_id, driver_id, min(position_order) AS finish_position
    FROM current_results WHERE position_order > 0 GROUP BY ALL)
SELECT e.*, best_ms - min(best_ms) OVER (PARTITION BY race_id) AS gap_ms, finish_position,
       position::INT - finish_position AS places_gained
FROM entries e LEFT JOIN finishes USING (race_id, driver_id)
