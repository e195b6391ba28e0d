-- The envelope and payload fields of each event topic.
event_fields AS (
    SELECT 'raw.' || replace(target_table, '_', '-') || '.v1' AS topic, *
    FROM (SELECT * FROM source_columns
          UNION ALL BY NAME
          SELECT step, target_table, unnest([-3, -2, -1, 0]) AS column_no, 'text' AS kind,
                 unnest(['event_id', 'run_id', 'source_file', 'published_at']) AS column_name,
                 true AS required
          FROM source_tables)
    WHERE step > 4
);

-- DuckDB also accepts NaN, infinities and trailing commas, so they are looked for outside strings.
parsed_messages AS MATERIALIZED (
    SELECT *, if(json_valid(msg_value) AND regexp_matches(msg_value, '^\s*[{]')
                 AND NOT regexp_matches(regexp_replace(msg_value, '"(\\.|[^"\\])*"', '""', 'g'),
                                        '(?i)nan|inf|,\s*[}\]]'),
                 msg_value, NULL)::JSON AS body
    FROM topic_messages
);

checked_messages AS MATERIALIZED (
    WITH cells AS (
        SELECT f.*, partition_no, msg_offset, json_type(body, '$.' || column_name) AS found,
               json_extract_string(body, '$.' || column_name) AS cell,
               CASE WHEN coalesce(found, 'NULL') = 'NULL' THEN if(required, 'null_required', NULL)
                    WHEN column_name IN ('event_id', 'run_id') THEN if(
                        regexp_full_match(cell, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){4}[0-9a-f]{8}'),
                        NULL, 'wrong_format')
                    WHEN column_name = 'published_at' THEN if(
                        strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f') = cell,
                        NULL, 'wrong_format')
                    WHEN kind = 'text' THEN if(found = 'VARCHAR', NULL, 'wrong_type')
                    WHEN found NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'wrong_type'
                    WHEN kind = 'float'
                        THEN if(isfinite(try_cast(cell AS FLOAT)), NULL, 'out_of_range')
                    WHEN found = 'DOUBLE' OR try_cast(cell AS BIGINT) IS NULL THEN 'wrong_type'
                    WHEN cell::BIGINT NOT BETWEEN low AND high THEN 'out_of_range'
               END AS offence
        FROM parsed_messages JOIN event_fields f USING (topic)),
    verdicts AS (
        SELECT topic, partition_no, msg_offset, target_table,
               arg_min(offence, column_no) FILTER (offence IS NOT NULL) AS first_offence,
               arg_min(column_name, column_no) FILTER (offence IS NOT NULL) AS offender
        FROM cells GROUP BY ALL)
    SELECT m.*, target_table, if(body IS NULL, 'not_a_json_object', first_offence) AS reason,
           if(body IS NULL, NULL, offender) AS column_name
    FROM parsed_messages m JOIN verdicts USING (topic, partition_no, msg_offset)
);

good_messages AS MATERIALIZED (
    SELECT *, body ->> 'event_id' AS event_id, body ->> 'run_id' AS run_id,
           row_number() OVER (ORDER BY broker_time, partition_no, msg_offset) AS arrival
    FROM checked_messages WHERE reason IS NULL
);

result_events AS (
    SELECT arrival, broker_time, partition_no, msg_offset, unnest(from_json(body, '{
        "result_id": "BIGINT", "race_id": "BIGINT", "driver_id": "BIGINT",
        "constructor_id": "BIGINT", "number": "INT", "grid": "SMALLINT", "position": "SMALLINT",
        "position_text": "VARCHAR", "position_order": "SMALLINT", "points": "FLOAT", "laps": "INT",
        "time": "VARCHAR", "milliseconds": "BIGINT", "fastest_lap": "INT", "rank": "SMALLINT",
        "fastest_lap_time": "VARCHAR", "fastest_lap_speed": "FLOAT", "status_id": "BIGINT"}'))
    FROM good_messages WHERE target_table = 'results'
);

qualifying_events AS (
    SELECT broker_time, partition_no, msg_offset, unnest(from_json(body, '{
        "qualify_id": "BIGINT", "race_id": "BIGINT", "driver_id": "BIGINT",
        "constructor_id": "BIGINT", "number": "INT", "position": "SMALLINT", "q1": "VARCHAR",
        "q2": "VARCHAR", "q3": "VARCHAR"}'))
    FROM good_messages WHERE target_table = 'qualifying'
);

lap_events AS (
    SELECT arrival, broker_time, partition_no, msg_offset, unnest(from_json(body, '{
        "race_id": "BIGINT", "driver_id": "BIGINT", "lap": "INT", "position": "SMALLINT",
        "lap_time": "VARCHAR", "milliseconds": "BIGINT"}'))
    FROM good_messages WHERE target_table = 'lap_times'
);

stop_events AS (
    SELECT broker_time, partition_no, msg_offset, unnest(from_json(body, '{
        "race_id": "BIGINT", "driver_id": "BIGINT", "stop": "SMALLINT", "lap": "INT",
        "pit_time": "VARCHAR", "duration": "VARCHAR", "milliseconds": "BIGINT"}'))
    FROM good_messages WHERE target_table = 'pit_stops'
);
