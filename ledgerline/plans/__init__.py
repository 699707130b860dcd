"""Runnable jobs: each reads stored tables from a base folder and returns a DataFrame.

Every job takes ``(spark, base_dir, ...)``; parameters have the defaults of
the original reports. Reference SQL for DuckDB sits beside a job as a
module constant named after what it computes, over views named like the
tables.
"""
