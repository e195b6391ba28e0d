SELECT topic, partition_no, target_table, count(*) AS messages_read,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) - count(*) + 1 AS skipped_offsets,
       max(broker_time) AS last_message_time, count(reason) AS bad_messages,
       max(msg_offset) FILTER (reason IS NOT NULL) AS last_bad_offset
FROM checked_messages
GROUP BY ALL
