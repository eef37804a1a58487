"""Structured Streaming implementations of the live metrics.

Shards can arrive days late and more than once, so late rows are never dropped. Results do not
depend on arrival order, batch boundaries or restarts. Watermarks only drive timers.
"""
