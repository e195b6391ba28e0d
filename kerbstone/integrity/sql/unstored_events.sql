WITH events AS (
    SELECT 'results' AS target_table, to_json(e) AS event FROM result_events e
    UNION ALL SELECT 'qualifying', to_json(e) FROM qualifying_events e
    UNION ALL SELECT 'lap_times', to_json(e) FROM lap_events e
    UNION ALL SELECT 'pit_stops', to_json(e) FROM stop_events e),
unstored AS (
    SELECT * FROM events
    WHERE NOT EXISTS (
        FROM stored_rows
        WHERE table_name = 'raw_' || target_table AND content = json_merge_patch(event, '{
            "arrival": null, "broker_time": null, "partition_no": null, "msg_offset": null}')))
SELECT target_table, (event ->> 'broker_time')::TIMESTAMPTZ AS broker_time,
       (event ->> 'partition_no')::INT AS partition_no,
       (event ->> 'msg_offset')::BIGINT AS msg_offset,
       coalesce(event ->> 'result_id', event ->> 'qualify_id', concat_ws(
           '/', event ->> 'race_id', event ->> 'driver_id',
           coalesce(event ->> 'stop', event ->> 'lap'))) AS business_key
FROM unstored
