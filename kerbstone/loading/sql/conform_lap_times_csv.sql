SELECT delivery_id, line_no, v['race_id']::BIGINT AS race_id, v['driver_id']::BIGINT AS driver_id,
       v['lap']::INT AS lap, v['position']::SMALLINT AS position, v['lap_time'] AS lap_time,
       v['milliseconds']::BIGINT AS milliseconds
FROM good_records WHERE file_name = 'lap_times.csv'
