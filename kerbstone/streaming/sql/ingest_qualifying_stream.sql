SELECT * EXCLUDE (broker_time) FROM qualifying_events
