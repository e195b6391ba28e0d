WITH races AS (
    SELECT race_id, list(position_order ORDER BY position_order) AS places
    FROM current_results GROUP BY ALL)
SELECT race_id, len(places) AS entries, len([p FOR p IN places IF p = 1]) AS winners,
       len([p FOR p IN places IF p = 0]) AS unplaced_cars,
       len([n FOR n IN range(1, 256) IF len([p FOR p IN places IF p = n]) > 1]) AS shared_places,
       len([n FOR n IN range(1, places[-1]) IF NOT list_contains(places, n)]) AS vacant_places
FROM races
WHERE places <> range(1, len(places) + 1)
