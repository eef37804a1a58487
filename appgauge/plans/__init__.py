"""Named queries over a directory of raw tables.

Each query is a function of ``(spark, data_dir, settings)`` that selects a report's shards and dates
and passes them to its operator. Queries expressible in SQL have an equivalent in ``sql/``.
"""
