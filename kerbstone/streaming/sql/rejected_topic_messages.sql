SELECT topic, partition_no, msg_offset, broker_time, msg_value, reason, column_name
FROM checked_messages WHERE reason IS NOT NULL
