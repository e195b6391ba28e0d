SELECT delivery_id, line_no, v['race_id']::BIGINT AS race_id, v['year']::INT AS year,
       v['round']::SMALLINT AS round, v['circuit_id']::BIGINT AS circuit_id, v['name'] AS name,
       v['race_date']::DATE AS race_date, v['race_time'] AS race_time, v['url'] AS url
FROM good_records WHERE file_name = 'races.csv'
