"""How many tasks share a table's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that a task groups or sorts at a time.
TASK_ROWS = 500_000


def tasks_for(df: DataFrame) -> int:
    """Partitions for shuffling ``df``: one for each core, or as many as leave each about
    TASK_ROWS rows.

    Files and shuffled blocks are compressed, sometimes thirtyfold, so tasks cut by their
    size could hold far more rows in memory.  Counts the rows, for which Parquet tables
    only open the files' footers.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, 1 + df.count() // TASK_ROWS)
