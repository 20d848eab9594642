"""Predefined queries for every job. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the source tables as ``<name>.parquet``. The as-of time is fixed so that
results are reproducible. Queries that write tables each use their own temporary warehouse, which
lasts for the lifetime of the application. For each module, ``sql/`` holds independent DuckDB
reference queries that define the expected results.
"""
