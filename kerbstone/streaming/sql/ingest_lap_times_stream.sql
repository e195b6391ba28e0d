SELECT * EXCLUDE (arrival, broker_time) FROM lap_events
