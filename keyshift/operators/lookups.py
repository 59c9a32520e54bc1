"""Lookups the store serves by entity, batch, process and group.

Each lookup is a filter on a key, pushed down to the Parquet scan (row-group
statistics skip what cannot match; sorted layouts make that effective).  A
key argument is either a short list (an ``IN`` predicate) or a DataFrame of
any size (a ``left_semi`` join, which never repeats a fact row).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.functions.columns import modulus_partition

FACT_COLUMNS = ["partition_id", "key_element_id", "stat_id", "stat_value", "batch_log_id"]

Keys = Iterable[object] | DataFrame


def _filter_keys(df: DataFrame, column: str, keys: Keys, key_column: str | None = None) -> DataFrame:
    if isinstance(keys, DataFrame):
        ids = keys.select(F.col(key_column or keys.columns[0]).alias(column)).filter(
            F.col(column).isNotNull())
        return df.join(ids, on=column, how="left_semi")
    values = [k for k in keys if k is not None]
    return df.filter(F.col(column).isin(values))


def entity_lookup(facts: DataFrame, entity_ids: Keys, n: int = 256,
                  partitioned: bool = False, partition_col: str = "partition_id") -> DataFrame:
    """All fact rows of the given entities, five columns as stored.

    On a layout written by ``write_modulus_partitioned`` (``partitioned=True``)
    the entities' partition numbers ``key mod n`` are added to the predicate,
    so Spark reads only those folders (a static partition filter for a list,
    dynamic partition pruning for a DataFrame of ids).  On a table whose
    stored partition ids may disagree with the rule, only the key is used,
    so such rows are still found.
    """
    if isinstance(entity_ids, DataFrame):
        ids = entity_ids.select(F.col(entity_ids.columns[0]).alias("key_element_id")).filter(
            F.col("key_element_id").isNotNull())
        if partitioned:
            ids = ids.withColumn(partition_col, modulus_partition(F.col("key_element_id"), n))
            return facts.join(ids, on=["key_element_id", partition_col], how="left_semi")
        return facts.join(ids, on="key_element_id", how="left_semi")
    values = [int(k) for k in entity_ids if k is not None]
    out = facts.filter(F.col("key_element_id").isin(values))
    if partitioned:
        parts = sorted({k % n for k in values})
        out = out.filter(F.col(partition_col).isin(parts))
    return out


def batch_slice(facts: DataFrame, batch_ids: Keys) -> DataFrame:
    """All fact rows written by the given batches; null batch ids never match."""
    return _filter_keys(facts, "batch_log_id", batch_ids)


def process_batches(log: DataFrame, process_ids: Keys) -> DataFrame:
    """Batches of the given processes: process id, batch id, org and data window."""
    return _filter_keys(log, "batch_process_id", process_ids).select(
        "batch_process_id", "batch_log_id", "org_id", "batch_start_date", "batch_end_date")


def process_run(log: DataFrame, runs: DataFrame | Sequence[tuple[int, str]]) -> DataFrame:
    """Batches of the given ``(batch_process_id, batch_process_uid)`` runs.

    Uids compare exactly.  A semi join, so repeated input pairs never
    repeat output rows, and one pair may match many batches.
    """
    if not isinstance(runs, DataFrame):
        runs = log.sparkSession.createDataFrame(
            list(runs), "batch_process_id int, batch_process_uid string")
    pairs = runs.select("batch_process_id", "batch_process_uid")
    return log.join(pairs, on=["batch_process_id", "batch_process_uid"], how="left_semi").select(
        "batch_process_id", "batch_process_uid", "batch_log_id")


def process_timeline(log: DataFrame, process_ids: Keys, start: datetime, end: datetime) -> DataFrame:
    """Batches of the given processes started in ``[start, end)``, in
    (process, start, batch id) order."""
    rows = _filter_keys(log, "batch_process_id", process_ids).filter(
        (F.col("batch_start_date") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("batch_start_date") < F.lit(end).cast("timestamp_ntz")))
    return rows.select(
        "batch_process_id", "batch_start_date", "batch_log_id", "stat_group_id", "batch_end_date"
    ).orderBy("batch_process_id", "batch_start_date", "batch_log_id")


def group_history(log: DataFrame, group_ids: Keys) -> DataFrame:
    """Every batch-log row of the given statistic groups, all columns."""
    return _filter_keys(log, "stat_group_id", group_ids)
