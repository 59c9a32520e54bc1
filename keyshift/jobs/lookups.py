"""Lookup jobs: entity, batch, process, run, timeline and group queries,
plus batch attributes on facts, the typed union and group high-water marks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keyshift.operators import lookups, relate
from keyshift.session import work_path
from keyshift.sources.folders import FolderTable
from keyshift.sources.store import read_facts, read_table, value_type

# Entities an analyst asks for: the large entity and the placeholder and
# boundary ids around the partition rule.
LOOKUP_ENTITIES = [7000000000001, -1, 0, 256]
# Batch ids for a batch slice: two early batches and the first id assigned
# after the widening.
SLICE_BATCHES = [1, 2, 100001]
TIMELINE_PROCESSES = [0, 5]
TIMELINE_START = datetime(2024, 1, 1)
TIMELINE_END = datetime(2024, 7, 1)
PROCESSES = [0, 3, 17]
GROUPS = [7, 12]
HIGH_WATER_AS_OF = datetime(2025, 1, 1)


def entity_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every money fact of the lookup entities, five columns as stored, from a copy of the
    table in folders by entity, of which only the entities' own are read."""
    store = FolderTable.create(read_table(spark, root, "stat_decimal1602"), work_path(spark, "entity_lookup"))
    return lookups.entity_lookup(store.read(store.numbers_of(LOOKUP_ENTITIES)), LOOKUP_ENTITIES)


ENTITY_LOOKUP_SQL = """
select partition_id, key_element_id, stat_id, stat_value, batch_log_id
from stat_decimal1602 where key_element_id in (7000000000001, -1, 0, 256)
"""


def batch_slice(spark: SparkSession, root: str) -> DataFrame:
    """Every string fact written by the slice batches, text untouched."""
    return lookups.batch_slice(read_table(spark, root, "stat_nchar100"), SLICE_BATCHES)


BATCH_SLICE_SQL = """
select partition_id, key_element_id, stat_id, stat_value, batch_log_id
from stat_nchar100 where batch_log_id in (1, 2, 100001)
"""


def process_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches loaded by processes 0, 3 and 17."""
    return lookups.process_batches(read_table(spark, root, "batch_log"), PROCESSES)


PROCESS_BATCHES_SQL = """
select batch_process_id, batch_log_id, org_id, batch_start_date, batch_end_date
from batch_log where batch_process_id in (0, 3, 17)
"""


def process_run(spark: SparkSession, root: str) -> DataFrame:
    """Batches of the runs of the three earliest batches, plus an unknown run."""
    log = read_table(spark, root, "batch_log")
    # The three smallest ids name the runs asked for: a top-3, by design.
    first_runs = log.orderBy("batch_log_id").limit(3).select("batch_process_id", "batch_process_uid")
    unknown = spark.createDataFrame([(0, "no-such-run")], "batch_process_id int, batch_process_uid string")
    return lookups.process_run(log, first_runs.unionByName(unknown))


PROCESS_RUN_SQL = """
with runs as (
  select batch_process_id, batch_process_uid from (
    select * from batch_log order by batch_log_id limit 3)
  union all select 0, 'no-such-run')
select b.batch_process_id, b.batch_process_uid, b.batch_log_id
from batch_log b
where exists (select 1 from runs r where r.batch_process_id = b.batch_process_id
              and r.batch_process_uid = b.batch_process_uid)
"""


def process_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Batches of processes 0 and 5 started in the first half of 2024, in order."""
    return lookups.process_timeline(read_table(spark, root, "batch_log"), TIMELINE_PROCESSES,
                                    TIMELINE_START, TIMELINE_END)


PROCESS_TIMELINE_SQL = """
select batch_process_id, batch_start_date, batch_log_id, stat_group_id, batch_end_date
from batch_log
where batch_process_id in (0, 5)
  and batch_start_date >= timestamp '2024-01-01 00:00:00'
  and batch_start_date < timestamp '2024-07-01 00:00:00'
order by batch_process_id, batch_start_date, batch_log_id
"""


def group_history(spark: SparkSession, root: str) -> DataFrame:
    """The complete load history of groups 7 and 12."""
    return lookups.group_history(read_table(spark, root, "batch_log"), GROUPS)


GROUP_HISTORY_SQL = "select * from batch_log where stat_group_id in (7, 12)"


def attach_batch(spark: SparkSession, root: str) -> DataFrame:
    """Money facts with their batch's organisation and end date."""
    return relate.attach_batch(read_table(spark, root, "stat_decimal1602"),
                               read_table(spark, root, "batch_log"))


ATTACH_BATCH_SQL = """
select f.partition_id, f.key_element_id, f.stat_id, f.stat_value, f.batch_log_id,
       b.org_id, b.batch_end_date
from stat_decimal1602 f left join batch_log b on f.batch_log_id = b.batch_log_id
"""


def union_typed(spark: SparkSession, root: str) -> DataFrame:
    """The five typed fact tables as one, each type in its own value column."""
    facts = read_facts(spark, root)
    return relate.union_typed({value_type(t): df for t, df in facts.items()})


UNION_TYPED_SQL = """
select 'bigint' as value_type, partition_id, key_element_id, stat_id, batch_log_id,
       stat_value as value_bigint, null::boolean as value_bit, null::date as value_date,
       null::decimal(16,2) as value_decimal1602, null::varchar as value_nchar100 from stat_bigint
union all
select 'bit', partition_id, key_element_id, stat_id, batch_log_id, null, stat_value, null, null, null from stat_bit
union all
select 'date', partition_id, key_element_id, stat_id, batch_log_id, null, null, stat_value, null, null from stat_date
union all
select 'decimal1602', partition_id, key_element_id, stat_id, batch_log_id, null, null, null, stat_value, null
from stat_decimal1602
union all
select 'nchar100', partition_id, key_element_id, stat_id, batch_log_id, null, null, null, null, stat_value
from stat_nchar100
"""


def group_high_water(spark: SparkSession, root: str) -> DataFrame:
    """Each group's high-water mark as it stood at the start of 2025."""
    return relate.group_high_water(read_table(spark, root, "stat_group_max_batch"), HIGH_WATER_AS_OF)


GROUP_HIGH_WATER_SQL = """
select stat_group_id, stat_group_max_batch_id, max_batch_log_id, date_activated from (
  select *, row_number() over (partition by stat_group_id
      order by date_activated desc, stat_group_max_batch_id desc, max_batch_log_id desc) as rn
  from stat_group_max_batch
  where date_activated is not null and date_activated <= timestamp '2025-01-01 00:00:00')
where rn = 1
"""
