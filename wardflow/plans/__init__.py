"""Predefined plans that run the jobs and reports against a snapshot of the tables.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. ``data_dir`` holds each
table as ``<name>.parquet`` and is treated as read-only. A plan that writes tables uses a new
directory under ``spark.checkpoint.dir`` and returns the output read back from there.

Where a result can be expressed in SQL, the plan's sibling ``_sql`` module provides a DuckDB
reference query to validate it.
"""
