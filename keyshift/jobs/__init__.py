"""Runnable jobs over a store root.

Every job takes ``(spark, root)``, where ``root`` holds the store's tables
as ``<root>/<name>.parquet``, and returns a DataFrame.  Jobs that write put
their outputs in a new folder under the session's ``spark.checkpoint.dir``.
Parameters that a team would pass (entity ids, time limits) are module
constants next to each job.  Where a job's result can be stated in SQL,
the SQL sits beside it as a constant over views named like the tables; the
tests run it in DuckDB and compare.
"""
