"""The statistics store's tables and how to read them.

A store root holds one Parquet table per name (``<root>/<name>.parquet``,
a file or a folder of files).  The typed fact tables share five columns and
differ only in the type of ``stat_value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Typed fact tables and the value type each one stores.
FACT_TABLES: dict[str, str] = {
    "stat_decimal1602": "decimal(16,2)",
    "stat_bigint": "bigint",
    "stat_nchar100": "string",
    "stat_date": "date",
    "stat_bit": "boolean",
}

FACT_COLUMNS = ["partition_id", "key_element_id", "stat_id", "stat_value", "batch_log_id"]

# batch_log's columns, in table order, with their types.
BATCH_LOG_COLUMNS: list[tuple[str, str]] = [
    ("batch_log_id", "bigint"),
    ("org_id", "int"),
    ("stat_group_id", "int"),
    ("batch_start_date", "timestamp_ntz"),
    ("batch_end_date", "timestamp_ntz"),
    ("process_begin_date", "timestamp_ntz"),
    ("processing_end_date", "timestamp_ntz"),
    ("date_activated", "timestamp_ntz"),
    ("batch_uid", "string"),
    ("batch_process_id", "int"),
    ("batch_process_uid", "string"),
]

BATCH_LOG_NAMES = [name for name, _ in BATCH_LOG_COLUMNS]

# Columns a batch-log row must carry; a feed row lacking one is refused.
FEED_REQUIRED = [
    "org_id",
    "stat_group_id",
    "batch_start_date",
    "process_begin_date",
    "batch_uid",
    "batch_process_uid",
]

# Default the store applies to a batch-log column that incoming rows omit.
BATCH_LOG_DEFAULTS = {"batch_process_id": 0}


def value_type(table: str) -> str:
    """The value-type tag of a fact table: its name without ``stat_``."""
    return table[len("stat_"):] if table.startswith("stat_") else table


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One store table as a DataFrame (lazy; nothing is read yet)."""
    return spark.read.parquet(table_path(root, name))


def read_facts(spark: SparkSession, root: str, tables=None) -> dict[str, DataFrame]:
    """The typed fact tables by name."""
    return {t: read_table(spark, root, t) for t in (tables or FACT_TABLES)}
