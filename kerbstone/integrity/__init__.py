"""Completeness checks, consistency checks and correction history for stored data."""
