"""Loader monitoring: the per-minute rollup, dashboard panels, run history and the report."""
