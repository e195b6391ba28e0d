-- The columns of each source file: name, type, and a question mark if it may be null.
source_columns AS (
    WITH files (step, target_table, columns) AS (VALUES
        (1, 'drivers', 'driver_id:id driver_ref:text number:int? code:text? forename:text '
            || 'surname:text dob:date? nationality:text url:text'),
        (2, 'constructors',
            'constructor_id:id constructor_ref:text name:text nationality:text url:text'),
        (3, 'circuits', 'circuit_id:id circuit_ref:text name:text location:text country:text '
            || 'lat:double lng:double alt:altitude? url:text'),
        (4, 'races', 'race_id:id year:int round:byte circuit_id:id name:text race_date:date '
            || 'race_time:text? url:text'),
        (5, 'results', 'result_id:id race_id:id driver_id:id constructor_id:id number:int? '
            || 'grid:short position:byte? position_text:text? position_order:byte points:float '
            || 'laps:int time:text? milliseconds:span? fastest_lap:int? rank:byte? '
            || 'fastest_lap_time:text? fastest_lap_speed:float? status_id:id'),
        (6, 'qualifying', 'qualify_id:id race_id:id driver_id:id constructor_id:id number:int '
            || 'position:byte q1:text? q2:text? q3:text?'),
        (7, 'lap_times',
            'race_id:id driver_id:id lap:int position:byte lap_time:text milliseconds:span'),
        (8, 'pit_stops', 'race_id:id driver_id:id stop:byte lap:int pit_time:text duration:text '
            || 'milliseconds:span')),
    ranges (kind, low, high) AS (VALUES
        ('id', 0, 9223372036854775807), ('byte', 0, 255), ('int', 0, 65535),
        ('span', 0, 4294967295), ('short', -32768, 32767), ('altitude', -2147483648, 2147483647)),
    listed AS (
        SELECT step, target_table, unnest(split(columns, ' ')) AS item,
               generate_subscripts(split(columns, ' '), 1) AS column_no
        FROM files)
    SELECT step, target_table, column_no, split_part(item, ':', 1) AS column_name,
           rtrim(split_part(item, ':', 2), '?') AS kind, item NOT LIKE '%?' AS required, low, high
    FROM listed LEFT JOIN ranges ON ranges.kind = rtrim(split_part(item, ':', 2), '?')
);

source_tables AS (
    SELECT DISTINCT step, target_table, target_table || '.csv' AS file_name FROM source_columns
);

-- The non-empty lines of the known files. Record 0 is the header; broken quoting gives no fields.
split_lines AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, step ORDER BY line_no) - 1 AS record_no,
           if(regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*'),
              [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)],
              NULL) AS fields
    FROM csv_lines JOIN source_tables USING (file_name)
    WHERE line <> ''
);

-- Where each file's header puts each column; null if it does not.
header_columns AS MATERIALIZED (
    SELECT delivery_id, c.*, len(fields) AS width, least(
        list_position(fields, column_name),
        if(regexp_matches(column_name, '_id$|_ref$|^position_|^fastest_'),
           list_position(fields, split_part(column_name, '_', 1) || array_to_string(
               [upper(word[1]) || word[2:] FOR word IN split(column_name, '_')[2:]], '')), NULL),
        if(column_name = 'race_date', list_position(fields, 'date'), NULL),
        if(column_name IN ('race_time', 'lap_time', 'pit_time'),
           list_position(fields, 'time'), NULL)) AS field_no
    FROM split_lines JOIN source_columns c USING (step)
    WHERE record_no = 0
);

-- Every line with its clean values by column name, and the reason for refusing it, if any.
checked_lines AS MATERIALIZED (
    WITH cells AS (
        SELECT h.*, line_no, record_no, fields IS NULL OR len(fields) > width AS malformed,
               if(fields[field_no] IN ('', '\N', 'N', 'NULL', 'null', 'NA', 'N/A', 'n/a', 'NaN',
                      'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND',
                      '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, fields[field_no]) AS cell,
               if(regexp_full_match(cell, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'),
                  trim(cell), NULL) AS digits,
               if(digits ILIKE '%e%', trunc(try_cast(digits AS DECIMAL(38, 15)))::HUGEINT,
                  try_cast(regexp_replace(digits, '^([+-]?)([0-9]*).*', '\10\2') AS HUGEINT)) AS whole,
               CASE WHEN kind = 'text' THEN cell
                    WHEN low IS NOT NULL THEN if(whole BETWEEN low AND high, whole::VARCHAR, NULL)
                    WHEN kind = 'float' AND isfinite(try_cast(digits AS FLOAT)) THEN digits
                    WHEN kind = 'double' AND isfinite(try_cast(digits AS DOUBLE)) THEN digits
                    WHEN kind = 'date' AND regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND try_cast(cell AS DATE) >= DATE '0001-01-01' THEN cell
               END AS clean,
               CASE WHEN clean IS NOT NULL THEN NULL
                    WHEN cell IS NULL OR kind = 'date' THEN if(required, 'null_required', NULL)
                    WHEN digits IS NULL THEN 'unreadable_number'
                    ELSE 'out_of_range'
               END AS offence
        FROM split_lines JOIN header_columns h USING (delivery_id, step)),
    verdicts AS (
        SELECT delivery_id, step, line_no, map(list(column_name), list(clean)) AS v,
               arg_min(column_name, column_no) FILTER (field_no IS NULL) AS lacking,
               arg_min(column_name, column_no) FILTER (offence IS NOT NULL) AS offender,
               CASE WHEN lacking IS NOT NULL THEN 'missing_column'
                    WHEN record_no = 0 THEN NULL
                    WHEN malformed THEN 'malformed'
                    ELSE arg_min(offence, column_no) FILTER (offence IS NOT NULL)
               END AS reason
        FROM cells GROUP BY delivery_id, step, line_no, record_no, malformed)
    SELECT l.* EXCLUDE (fields), v, reason,
           if(reason <> 'malformed', coalesce(lacking, offender), NULL) AS column_name
    FROM split_lines l JOIN verdicts USING (delivery_id, step, line_no)
);

good_records AS (
    SELECT * FROM checked_lines WHERE record_no > 0 AND reason IS NULL
);

delivered_drivers AS (
    SELECT delivery_id, line_no, v['driver_id']::BIGINT AS driver_id, v['driver_ref'] AS driver_ref,
           v['number']::INT AS number, v['code'] AS code, v['forename'] AS forename,
           v['surname'] AS surname, v['dob']::DATE AS dob, v['nationality'] AS nationality,
           v['url'] AS url,
           row_number() OVER (
               ORDER BY delivery_id DESC, driver_ref DESC, number DESC NULLS LAST,
                        code DESC NULLS LAST, forename DESC, surname DESC, dob DESC NULLS LAST,
                        nationality DESC, url DESC) AS precedence
    FROM good_records WHERE file_name = 'drivers.csv'
);

delivered_results AS (
    SELECT delivery_id, line_no, record_no, v['result_id']::BIGINT AS result_id,
           v['race_id']::BIGINT AS race_id, v['driver_id']::BIGINT AS driver_id,
           v['constructor_id']::BIGINT AS constructor_id, v['number']::INT AS number,
           v['grid']::SMALLINT AS grid, v['position']::SMALLINT AS position,
           v['position_text'] AS position_text, v['position_order']::SMALLINT AS position_order,
           v['points']::FLOAT AS points, v['laps']::INT AS laps, v['time'] AS time,
           v['milliseconds']::BIGINT AS milliseconds, v['fastest_lap']::INT AS fastest_lap,
           v['rank']::SMALLINT AS rank, v['fastest_lap_time'] AS fastest_lap_time,
           v['fastest_lap_speed']::FLOAT AS fastest_lap_speed, v['status_id']::BIGINT AS status_id
    FROM good_records WHERE file_name = 'results.csv'
);

-- The eight files that each delivery should have.
expected_files AS (
    SELECT delivery_id, step, t.target_table, t.file_name, count(line_no) > 0 AS present,
           count(*) FILTER (record_no > 0) AS records
    FROM (SELECT DISTINCT delivery_id, unnest(range(1, 9)) AS step FROM csv_lines)
    JOIN source_tables t USING (step)
    LEFT JOIN split_lines USING (delivery_id, step)
    GROUP BY ALL
);
