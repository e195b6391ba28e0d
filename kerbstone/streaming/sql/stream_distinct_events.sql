SELECT topic, event_id, arg_min(partition_no, arrival) AS partition_no,
       arg_min(msg_offset, arrival) AS msg_offset, arg_min(run_id, arrival) AS run_id,
       min(broker_time) AS first_seen, max(broker_time) AS last_seen, count(*) AS deliveries
FROM good_messages
GROUP BY topic, event_id
