"""Data sources and sinks: CSV deliveries, event topics and warehouse tables."""
