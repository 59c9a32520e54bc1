"""Jobs that change the whole store: renumber or withdraw batches, archive replaced facts,
and hand over and erase entities.  Each writes new tables and leaves the given ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.plans import archive, batch_ids, erasure
from keyshift.plans.catalog import BATCH_LINKS, BatchLink
from keyshift.plans.migration import each_table
from keyshift.session import work_path
from keyshift.sources.folders import FolderTable
from keyshift.sources.store import FACT_TABLES, read_facts, read_table, value_type

# The batches that a faulty default process loaded in 2024.
FAULTY_PROCESS = 0
FAULTY_FROM, FAULTY_TO = datetime(2024, 1, 1), datetime(2025, 1, 1)
# The entity with most facts, and the text statistics whose first entities are erased with it.
LARGEST_ENTITY = 7000000000001
TEXT_STATS = (7600, 7624)


def _linked(spark: SparkSession, root: str, links: list[BatchLink]) -> dict[str, DataFrame]:
    return {table: read_table(spark, root, table) for table in dict.fromkeys(link.table for link in links)}


def rekey_batches(spark: SparkSession, root: str) -> DataFrame:
    """Renumber all batches without gaps, the feed's included, so that their ids may fit a
    narrow type again; one row per renumbered column."""
    links = [*BATCH_LINKS, BatchLink("batch_log_feed", "batch_log_id")]
    return batch_ids.rekey_batches(spark, _linked(spark, root, links), work_path(spark, "rekey_batches"), links)


def _rekey_sql() -> str:
    links = [(link.table, link.column) for link in [*BATCH_LINKS, BatchLink("batch_log_feed", "batch_log_id")]]
    named = " union ".join(f"select {c} as id from {t}" for t, c in links)
    reports = "\nunion all\n".join(
        f"select '{t}' as table_name, '{c}' as column_name, count(*)::bigint as n_rows, "
        f"count(*) filter (where {c} is null)::bigint as n_null, min(new_id) as min_value, max(new_id) as max_value, "
        f"sum(new_id)::bigint as id_sum, coalesce(max(new_id) <= 32767, true) as fits_smallint "
        f"from {t} left join ids on {c} = id" for t, c in links)
    return f"with ids as (select id, row_number() over (order by id) as new_id from ({named}) where id is not null)\n{reports}"


REKEY_BATCHES_SQL = _rekey_sql()


def withdraw_batches(spark: SparkSession, root: str) -> DataFrame:
    """Take the faulty batches of 2024 out of the store: what they wrote and what names them."""
    tables = _linked(spark, root, BATCH_LINKS)
    start = F.col("batch_start_date")
    faulty = tables["batch_log"].filter(
        (F.col("batch_process_id") == FAULTY_PROCESS) & (start >= F.lit(FAULTY_FROM).cast("timestamp_ntz"))
        & (start < F.lit(FAULTY_TO).cast("timestamp_ntz"))).select("batch_log_id")
    return batch_ids.withdraw_batches(spark, tables, faulty, work_path(spark, "withdraw_batches"))


def _withdraw_sql() -> str:
    parts = []
    for table in dict.fromkeys(link.table for link in BATCH_LINKS):
        rules = {link.rule: f"coalesce({link.column} in (from w), false)" for link in BATCH_LINKS if link.table == table}
        gone = rules.get("delete", "false")
        parts.append(
            f"select '{table}' as table_name, count(*)::bigint as n_before, count_if({gone})::bigint as n_removed, "
            f"count_if(not {gone} and {rules.get('unlink', 'false')})::bigint as n_unlinked, "
            f"count_if(not {gone})::bigint as n_after from {table}")
    return ("with w as (select batch_log_id from batch_log where batch_process_id = 0 "
            "and batch_start_date >= timestamp '2024-01-01' and batch_start_date < timestamp '2025-01-01')\n"
            + "\nunion all\n".join(parts))


WITHDRAW_BATCHES_SQL = _withdraw_sql()


def archive_superseded_facts(spark: SparkSession, root: str) -> DataFrame:
    """Each fact table split into a live table and an archive of replaced values; one row per
    table and state."""
    return archive.archive_superseded(spark, read_facts(spark, root), read_table(spark, root, "batch_log"),
                                      work_path(spark, "archive_superseded_facts"))


def _archive_sql() -> str:
    states = "(values ('current'), ('superseded'), ('pending'), ('unattributed')) s(state)"
    return "\nunion all\n".join(f"""
select '{t}' as table_name, s.state, count(f.state)::bigint as n_rows, count(distinct key_element_id)::bigint as n_entities
from {states} left join (
  select key_element_id, case when known is null then 'unattributed' when date_activated is null then 'pending'
    when rank() over (partition by key_element_id, stat_id, known is null or date_activated is null
                      order by date_activated desc, batch_log_id desc) = 1 then 'current' else 'superseded' end as state
  from {t} left join (select *, true as known from batch_log) b using (batch_log_id)) f on f.state = s.state
group by s.state""" for t in FACT_TABLES)


ARCHIVE_FACTS_SQL = _archive_sql()


def _entities_to_erase(texts: DataFrame) -> DataFrame:
    first = texts.filter(F.col("stat_id").between(*TEXT_STATS) & (F.col("key_element_id") > 0)).groupBy(
        "stat_id").agg(F.min("key_element_id").alias("key_element_id"))
    largest = texts.sparkSession.createDataFrame([(LARGEST_ENTITY,)], "key_element_id bigint")
    return first.select("key_element_id").unionByName(largest).distinct()


def entity_export_and_erase(spark: SparkSession, root: str) -> DataFrame:
    """Everything the fact tables hold about the largest entity and the first entity of each
    text statistic, handed over and then erased from a copy of the tables that is stored in
    folders by entity."""
    out = work_path(spark, "entity_export_and_erase")
    facts = read_facts(spark, root)
    stores = each_table(lambda t: FolderTable.create(facts[t], f"{out}/{t}"), facts)
    _entities_to_erase(facts["stat_nchar100"]).write.parquet(f"{out}/ids")
    return erasure.export_and_erase({value_type(t): store for t, store in stores.items()},
                                    spark.read.parquet(f"{out}/ids"), read_table(spark, root, "batch_log"),
                                    f"{out}/export")


def _export_sql() -> str:
    types = {value_type(t): sql for t, sql in FACT_TABLES.items()}
    parts = []
    for t in FACT_TABLES:
        values = ", ".join(("stat_value" if u == value_type(t) else f"null::{types[u]}") + f" as value_{u}"
                           for u in sorted(types))
        parts.append(f"select '{value_type(t)}' as value_type, key_element_id, f.stat_id, f.batch_log_id, stat_group_id, "
                     f"date_activated, {values} from {t} f left join batch_log b on f.batch_log_id = b.batch_log_id "
                     f"where key_element_id in (from ids)")
    return ("with ids as (select min(key_element_id) from stat_nchar100 where stat_id between 7600 and 7624 "
            "and key_element_id > 0 group by stat_id union select 7000000000001)\n" + "\nunion all\n".join(parts))


EXPORT_ENTITIES_SQL = _export_sql()
