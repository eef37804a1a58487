"""Lightweight array-based models, fitted on a bounded sample and applied inside Spark tasks."""
