"""Ingestion of delivered CSV files into raw tables and topics, with validation and auditing."""
