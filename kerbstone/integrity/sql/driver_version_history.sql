WITH loads AS (
    SELECT *, (driver_ref, number, code, forename, surname, dob, nationality, url) AS content
    FROM raw_drivers
    QUALIFY row_number() OVER (
        PARTITION BY driver_id, loaded_at
        ORDER BY driver_ref DESC, number DESC NULLS LAST, code DESC NULLS LAST, forename DESC,
                 surname DESC, dob DESC NULLS LAST, nationality DESC, url DESC) = 1),
openings AS (
    SELECT * FROM loads
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY driver_id ORDER BY loaded_at))
SELECT * EXCLUDE (content, loaded_at), row_number() OVER in_turn::INT AS version_no,
       loaded_at AS valid_from, lead(loaded_at) OVER in_turn AS valid_to
FROM openings
WINDOW in_turn AS (PARTITION BY driver_id ORDER BY loaded_at)
