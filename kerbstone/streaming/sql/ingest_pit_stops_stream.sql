SELECT * EXCLUDE (broker_time) FROM stop_events
