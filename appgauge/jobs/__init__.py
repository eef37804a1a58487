"""Batch jobs that keep tables and reports up to date in a `Store`.

Each job takes ``(store, tables, settings)`` and commits its tables and progress markers
atomically. Jobs are idempotent and can be interrupted and restarted at any point.
"""
