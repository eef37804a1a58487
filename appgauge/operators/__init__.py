"""DataFrame-to-DataFrame operators.

Operators process all apps at once (``app`` is a column, never a loop variable) and count every
input row: the caller must first select shards and exclude bots with `appgauge.operators.shards`.

The data can be heavily skewed toward one app, or one user id shared by cloned devices. Events are
therefore reduced by map-side aggregation before any shuffle, and windows and collected lists only
span row counts bounded by the calendar, a spec or a top-k limit.
"""
