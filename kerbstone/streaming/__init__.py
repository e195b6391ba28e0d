"""Structured Streaming jobs over the event topics and the audit logs.

Every ``start_*`` function takes a streaming DataFrame and the warehouse that stores its output
tables and checkpoint. A job restarted on the same warehouse resumes from its checkpoint. No job
drops late data, and results do not depend on micro-batch boundaries.
"""
