"""Predefined queries over a data directory.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also write
files accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A
``.sql`` file next to a query is an independent reference implementation that the tests compare against.
"""
