SELECT row_number() OVER (ORDER BY started_at DESC, batch_id)::INT AS place, started_at,
       strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%d %H:%M:%S') AS started_text,
       source_name, target_table, rows_loaded, duration_ms, status, error_message
FROM load_batches
QUALIFY place <= 50
