"""Sinks for job output: stored tables and per-app JSON reports."""
