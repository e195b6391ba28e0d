SELECT s.partition_no AS pit_partition, s.msg_offset AS pit_offset,
       l.partition_no AS lap_partition, l.msg_offset AS lap_offset, race_id, driver_id, lap, stop,
       s.milliseconds AS pit_ms, position, l.milliseconds AS lap_ms
FROM stop_events s JOIN lap_events l USING (race_id, driver_id, lap)
WHERE abs(epoch_us(s.broker_time) - epoch_us(l.broker_time)) <= 3600000000
