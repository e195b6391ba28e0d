SELECT constructor_id, constructor_ref, name AS constructor_name, nationality, url
FROM current_constructors
