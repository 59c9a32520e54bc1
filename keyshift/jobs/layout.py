"""Layout jobs: clustered, covering and modulus-partitioned copies, index and
fact layout rebuilds, deduplicating compaction and unpadding rewrites.

Each job writes to a new folder under the session's checkpoint folder and
returns what it wrote, read back; the source tables are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyshift.operators import facts as fact_ops
from keyshift.plans import migration as plans
from keyshift.plans.catalog import SortedCopy
from keyshift.session import work_path
from keyshift.sources import layout
from keyshift.sources.store import FACT_COLUMNS, read_facts, read_table
from keyshift.sources.widened import read_widened


def write_clustered(spark: SparkSession, root: str) -> DataFrame:
    """The run log stored in ascending run-id order, files with disjoint ranges."""
    events = read_table(spark, root, "execution_event")
    return layout.write_clustered(events, work_path(spark, "write_clustered"), ["execution_event_id"])


EXECUTION_EVENT_SQL = "select * from execution_event"


def write_covering(spark: SparkSession, root: str) -> DataFrame:
    """The timeline copy of batch_log: keyed on process and start, carrying
    batch id, group and end."""
    log = read_table(spark, root, "batch_log")
    return layout.write_covering(log, work_path(spark, "write_covering"),
                                 ["batch_process_id", "batch_start_date"],
                                 ["batch_log_id", "stat_group_id", "batch_end_date"], compression="zstd")


TIMELINE_COPY_SQL = """
select batch_process_id, batch_start_date, batch_log_id, stat_group_id, batch_end_date from batch_log
"""


def write_modulus_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Money facts stored one folder per entity mod 256, partition ids recomputed."""
    facts = read_table(spark, root, "stat_decimal1602")
    return layout.write_modulus_partitioned(facts, work_path(spark, "write_modulus_partitioned"))


MODULUS_LAYOUT_SQL = """
select (((key_element_id % 256) + 256) % 256)::integer as partition_id, key_element_id, stat_id,
       stat_value, batch_log_id
from stat_decimal1602
"""


def read_widened_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """batch_log files written before and after widening, read at the wide type."""
    wide = "batch_log_id bigint, org_id int, stat_group_id int, batch_start_date timestamp_ntz, " \
           "batch_end_date timestamp_ntz, process_begin_date timestamp_ntz, " \
           "processing_end_date timestamp_ntz, date_activated timestamp_ntz, batch_uid string, " \
           "batch_process_id int, batch_process_uid string"
    return read_widened(spark, paths, wide)


# Copies of batch_log rebuilt after its key check, with the copy names a
# reader of the storage folder sees.
BATCH_LOG_COPIES = [
    SortedCopy("by_process", ("batch_process_id",),
               ("batch_log_id", "org_id", "batch_start_date", "batch_end_date"), "zstd"),
    SortedCopy("by_process_run", ("batch_process_id", "batch_process_uid"), (), "zstd"),
    SortedCopy("by_process_start", ("batch_process_id", "batch_start_date"),
               ("batch_log_id", "stat_group_id", "batch_end_date"), "zstd"),
    SortedCopy("by_group", ("stat_group_id",),
               ("batch_log_id", "org_id", "batch_start_date", "batch_end_date", "process_begin_date",
                "processing_end_date", "date_activated", "batch_uid", "batch_process_id",
                "batch_process_uid"), "zstd"),
]


def batch_log_rebuild_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Check batch_log's key, then write its clustered table and four sorted copies."""
    log = read_table(spark, root, "batch_log")
    return plans.rebuild_sorted_copies(spark, log, ["batch_log_id"], BATCH_LOG_COPIES,
                                       work_path(spark, "batch_log_rebuild_indexes"))


REBUILD_INDEXES_SQL = """
select 'clustered' as object, count(*)::bigint as n_rows,
       count(distinct batch_log_id) = count(*) and count(batch_log_id) = count(*) as key_valid
from batch_log
union all select 'by_process', count(*), true from batch_log
union all select 'by_process_run', count(*), true from batch_log
union all select 'by_process_start', count(*), true from batch_log
union all select 'by_group', count(*), true from batch_log
"""


def fact_tables_rebuild_layout(spark: SparkSession, root: str) -> DataFrame:
    """Every fact table rewritten by entity partition and as a batch-keyed copy."""
    return plans.rebuild_fact_layouts(spark, read_facts(spark, root),
                                      work_path(spark, "fact_tables_rebuild_layout"))


def _layout_sql() -> str:
    parts = []
    for t in ["stat_decimal1602", "stat_bigint", "stat_nchar100", "stat_date", "stat_bit"]:
        parts.append(
            f"select '{t}' as table_name, 'entity' as layout, count(*)::bigint as n_rows, "
            f"count(*) filter (where partition_id is distinct from "
            f"(((key_element_id % 256) + 256) % 256))::bigint as n_partition_fixed from {t}")
        parts.append(f"select '{t}', 'batch', count(*)::bigint, 0::bigint from {t}")
    return "\nunion all\n".join(parts)


FACT_LAYOUT_COUNTS_SQL = _layout_sql()


def fact_dedup_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Each fact table rewritten without exact repeats, clustered by batch;
    returns the money table read back."""
    out = work_path(spark, "fact_dedup_compaction")
    facts = read_facts(spark, root)

    def one(table: str) -> int:
        back = layout.write_clustered_distinct(facts[table], f"{out}/{table}",
                                               ["batch_log_id", "stat_id", "key_element_id"])
        return facts[table].count() - back.count()

    removed = plans.each_table(one, facts)
    spark.createDataFrame(list(removed.items()), "table_name string, n_removed bigint") \
        .write.parquet(f"{out}/_removed")
    return spark.read.parquet(f"{out}/stat_decimal1602").select(*FACT_COLUMNS)


DEDUP_MONEY_SQL = "select distinct * from stat_decimal1602"


def nchar_unpad_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """The string fact table rewritten with trailing padding removed."""
    df = read_table(spark, root, "stat_nchar100")
    out = work_path(spark, "nchar_unpad_rewrite")
    layout.write_clustered(fact_ops.unpad_text(df), out, ["batch_log_id"],
                           spread=["stat_id", "key_element_id"])
    return spark.read.parquet(out).select(*FACT_COLUMNS)


UNPADDED_TEXT_SQL = """
select partition_id, key_element_id, stat_id, rtrim(stat_value, ' ') as stat_value, batch_log_id
from stat_nchar100
"""

