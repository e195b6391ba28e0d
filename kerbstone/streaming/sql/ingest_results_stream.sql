SELECT * EXCLUDE (arrival, broker_time) FROM result_events
