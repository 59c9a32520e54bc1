"""Migration jobs: audit, narrow and check id columns across the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyshift.operators import migrate
from keyshift.plans import migration as plans
from keyshift.plans.catalog import (
    BATCH_AUDIT_COLUMNS,
    BATCH_LOG_SPEC,
    KEY_FAMILIES,
    STORE_DEPENDENTS,
    STORE_ID_COLUMNS,
)
from keyshift.plans.dependents import widen_with_dependents
from keyshift.plans.namespaces import widen_namespaces
from keyshift.session import run_path, work_path
from keyshift.sources.store import BATCH_LOG_COLUMNS, BATCH_LOG_DEFAULTS, read_table

STORE_TABLES = sorted({c.table for c in KEY_FAMILIES} | {"batch_log_feed"})


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def _audit_sql(columns, target_lo: int, target_hi: int, with_flag: bool = False) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"select '{c.table}' as table_name, '{c.column}' as column_name, "
            f"count(*)::bigint as n_rows, count(*) filter (where {c.column} is null)::bigint as n_null, "
            f"min({c.column})::bigint as min_value, max({c.column})::bigint as max_value, "
            f"count(*) filter (where {c.column} < {target_lo} or {c.column} > {target_hi})::bigint "
            f"as n_out_of_range from {c.table}")
    body = "\nunion all\n".join(parts)
    if not with_flag:
        return body
    return (f"with a as ({body})\nselect *, (select sum(n_out_of_range) from a) = 0 as rolled_back from a")


def narrowing_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many values of each batch-id column (and the process id) would not
    fit in smallint: the question to answer before any rollback."""
    tables: dict[str, tuple[DataFrame, list[str]]] = {}
    for c in BATCH_AUDIT_COLUMNS:
        df, cols = tables.get(c.table, (read_table(spark, root, c.table), []))
        tables[c.table] = (df, [*cols, c.column])
    return migrate.narrowing_audit(tables, "smallint")


SMALLINT_AUDIT_SQL = _audit_sql(BATCH_AUDIT_COLUMNS, -32768, 32767)


def rollback_key_families(spark: SparkSession, root: str) -> DataFrame:
    """Audit every id-family column against smallint and narrow the whole
    store only if every value fits; otherwise write nothing."""
    tables = _tables(spark, root, STORE_TABLES)
    return plans.rollback_key_families(spark, tables, KEY_FAMILIES,
                                       run_path(spark, "rollback_key_families"), "smallint")


ROLLBACK_AUDIT_SQL = _audit_sql(KEY_FAMILIES, -32768, 32767, with_flag=True)


def narrow_columns(spark: SparkSession, root: str) -> DataFrame:
    """batch_log with the process id as smallint and the batch id as int,
    failing on any value that does not fit."""
    log = read_table(spark, root, "batch_log")
    return migrate.narrow_columns(log, {"batch_process_id": "smallint", "batch_log_id": "int"})


NARROW_COLUMNS_SQL = """
select batch_log_id::integer as batch_log_id, org_id, stat_group_id, batch_start_date, batch_end_date,
       process_begin_date, processing_end_date, date_activated, batch_uid,
       batch_process_id::smallint as batch_process_id, batch_process_uid
from batch_log
"""


def enforce_not_null(spark: SparkSession, root: str) -> DataFrame:
    """batch_log written with its required columns checked, read back."""
    log = read_table(spark, root, "batch_log")
    out = work_path(spark, "enforce_not_null")
    migrate.enforce_not_null(log, BATCH_LOG_SPEC.not_null).write.parquet(out)
    return spark.read.parquet(out)


BATCH_LOG_SQL = "select * from batch_log"


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows with the omitted process id filled by its default, 0."""
    feed = read_table(spark, root, "batch_log_feed")
    return migrate.apply_defaults(feed, BATCH_LOG_COLUMNS, BATCH_LOG_DEFAULTS)


APPLY_DEFAULTS_SQL = """
select batch_log_id, org_id, stat_group_id, batch_start_date, batch_end_date, process_begin_date,
       processing_end_date, date_activated, batch_uid, 0::integer as batch_process_id,
       batch_process_uid, received_at
from batch_log_feed
"""


def widen_store(spark: SparkSession, tables: dict[str, DataFrame], target: str = "bigint") -> DataFrame:
    """Widen every id family (event ids excepted, already wide) of the given
    store tables, each written to a new location; one report row per column.
    A named run (``spark.keyshift.run``) that stopped resumes with the unfinished tables."""
    return plans.widen_key_families(spark, tables, KEY_FAMILIES, run_path(spark, "widen_key_families"),
                                    target)


def migrate_batch_log(spark: SparkSession, log: DataFrame) -> DataFrame:
    """Widen batch_log's id columns to bigint and rebuild its keys, sorted
    copies and statistics; one row per rebuilt object."""
    return plans.migrate_with_dependents(
        spark, log, BATCH_LOG_SPEC, {"batch_log_id": "bigint", "batch_process_id": "bigint"},
        work_path(spark, "migrate_batch_log"))


def widen_dependent_store(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Widen the ids of the fact, mark and run tables to bigint and rebuild every key, sorted
    copy and statistics profile that depends on them; one row per rebuilt object."""
    changes = plans.family_changes(STORE_ID_COLUMNS, "bigint")
    return widen_with_dependents(spark, tables, changes, STORE_DEPENDENTS, run_path(spark, "widen_dependent_store"))


def widen_namespaced_facts(spark: SparkSession, tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Widen the batch id of the fact tables by (namespace, value type); one row per table."""
    return widen_namespaces(spark, tables, run_path(spark, "widen_namespaced_facts"))[0]
