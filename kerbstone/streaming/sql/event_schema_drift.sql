SELECT topic, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type)
       END AS json_type,
       count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       [topic, field.key] IN (SELECT [topic, column_name] FROM event_fields) AS declared
FROM parsed_messages, json_each(body) AS field
GROUP BY 1, 2, 3
