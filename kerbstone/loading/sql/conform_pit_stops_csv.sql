SELECT delivery_id, line_no, v['race_id']::BIGINT AS race_id, v['driver_id']::BIGINT AS driver_id,
       v['stop']::SMALLINT AS stop, v['lap']::INT AS lap, v['pit_time'] AS pit_time,
       v['duration'] AS duration, v['milliseconds']::BIGINT AS milliseconds
FROM good_records WHERE file_name = 'pit_stops.csv'
