"""ledgerline: relational analytics and warehouse maintenance on Spark.

Operators are plain functions from DataFrames to DataFrames; column names are
arguments. ``ledgerline.plans`` binds them to stored tables as runnable jobs,
``ledgerline.streaming`` keeps tables current from streams.
"""

__version__ = "0.1.0"
