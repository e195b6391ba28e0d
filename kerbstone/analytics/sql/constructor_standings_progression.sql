SELECT * EXCLUDE (kind) RENAME (id AS constructor_id) FROM all_standings WHERE kind = 'team'
