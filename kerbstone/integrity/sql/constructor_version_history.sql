WITH loads AS (
    SELECT *, (constructor_ref, name, nationality, url) AS content FROM raw_constructors
    QUALIFY row_number() OVER (PARTITION BY constructor_id, loaded_at ORDER BY content DESC) = 1),
openings AS (
    SELECT * FROM loads
    QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY constructor_id ORDER BY loaded_at))
SELECT * EXCLUDE (content, loaded_at), row_number() OVER in_turn::INT AS version_no,
       loaded_at AS valid_from, lead(loaded_at) OVER in_turn AS valid_to
FROM openings
WINDOW in_turn AS (PARTITION BY constructor_id ORDER BY loaded_at)
