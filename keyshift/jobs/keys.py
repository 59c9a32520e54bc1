"""Key jobs: primary and unique key checks, orphans, link audit and the
all-or-nothing feed append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyshift.operators import keys
from keyshift.operators.migrate import apply_defaults
from keyshift.plans.catalog import STORE_LINKS
from keyshift.session import work_path
from keyshift.sources.store import BATCH_LOG_COLUMNS, BATCH_LOG_DEFAULTS, BATCH_LOG_NAMES, read_table

FACT_KEY = ["key_element_id", "stat_id", "batch_log_id"]


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Money-fact key values breaking a primary key on (entity, statistic, batch)."""
    return keys.check_primary_key(read_table(spark, root, "stat_decimal1602"), FACT_KEY)


CHECK_PRIMARY_KEY_SQL = """
select key_element_id, stat_id, batch_log_id, count(*)::bigint as n_rows,
       case when key_element_id is null or stat_id is null or batch_log_id is null
            then 'null_key' else 'duplicate' end as reason
from stat_decimal1602 group by all
having count(*) > 1 or key_element_id is null or stat_id is null or batch_log_id is null
"""


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Money-fact (entity, statistic, batch) values held by more than one row,
    null equal to null."""
    return keys.check_unique(read_table(spark, root, "stat_decimal1602"), FACT_KEY)


CHECK_UNIQUE_SQL = """
select key_element_id, stat_id, batch_log_id, count(*)::bigint as n_rows
from stat_decimal1602 group by all having count(*) > 1
"""


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Batch ids used by money facts that have no batch_log row."""
    return keys.orphan_keys(read_table(spark, root, "stat_decimal1602"),
                            read_table(spark, root, "batch_log"), "batch_log_id")


ORPHAN_BATCH_IDS_SQL = """
select batch_log_id, count(*)::bigint as n_rows from stat_decimal1602 f
where batch_log_id is not null
  and not exists (select 1 from batch_log b where b.batch_log_id = f.batch_log_id)
group by batch_log_id
"""


def referential_audit(spark: SparkSession, root: str) -> DataFrame:
    """Null and orphan references for every id link of the store."""
    names = {l.child_table for l in STORE_LINKS} | {l.parent_table for l in STORE_LINKS}
    tables = {n: read_table(spark, root, n) for n in names}
    return keys.referential_audit(tables, STORE_LINKS)


def _link_sql() -> str:
    parts = []
    for l in STORE_LINKS:
        c = l.child_column
        parts.append(
            f"select '{l.child_table}' as child_table, '{c}' as child_column, count(*)::bigint as n_rows, "
            f"count(*) filter (where {c} is null)::bigint as n_null, "
            f"count(*) filter (where {c} is not null and p._k is null)::bigint as n_orphan_rows, "
            f"count(distinct {c}) filter (where {c} is not null and p._k is null)::bigint as n_orphan_values "
            f"from {l.child_table} t left join (select distinct {l.parent_column} as _k from {l.parent_table}) p "
            f"on t.{c} = p._k")
    return "\nunion all\n".join(parts)


LINK_AUDIT_SQL = _link_sql()


def batch_log_feed_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the whole feed to a copy of batch_log as one load that is
    refused when any batch id repeats; returns the table after the attempt."""
    out = work_path(spark, "batch_log_feed_append")
    table = f"{out}/batch_log"
    read_table(spark, root, "batch_log").write.parquet(table)
    feed = read_table(spark, root, "batch_log_feed").drop("received_at")
    incoming = apply_defaults(feed, BATCH_LOG_COLUMNS, BATCH_LOG_DEFAULTS).select(*BATCH_LOG_NAMES)
    result = keys.append_unique(incoming, table, ["batch_log_id"], f"{out}/staging")
    if not result.appended:
        result.clashes.write.parquet(f"{out}/refused_ids")
    return spark.read.parquet(table).select(*BATCH_LOG_NAMES)


FEED_APPEND_SQL = """
select * from batch_log
union all
select batch_log_id, org_id, stat_group_id, batch_start_date, batch_end_date, process_begin_date,
       processing_end_date, date_activated, batch_uid, 0, batch_process_uid
from batch_log_feed
where (select count(*) from batch_log_feed f where f.batch_log_id in (select batch_log_id from batch_log)) = 0
  and (select count(*) - count(distinct batch_log_id) from batch_log_feed) = 0
"""

