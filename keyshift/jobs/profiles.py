"""Profile jobs: densities, histograms, counts, skew and value summaries,
plus duplicate, conflict and text-form audits of the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyshift.operators import facts as fact_ops
from keyshift.operators import profile
from keyshift.plans import migration as plans
from keyshift.plans.catalog import STATISTICS_OBJECTS
from keyshift.sources.store import FACT_TABLES, read_facts, read_table, value_type

MONEY_DENSITY_COLUMNS = ["batch_log_id", "stat_id", "partition_id", "key_element_id"]
HISTOGRAM_STEPS = 200
TOP_K = 10


def prefix_density(spark: SparkSession, root: str) -> DataFrame:
    """Density of each leading prefix of the money table's statistics object."""
    return profile.prefix_density(read_table(spark, root, "stat_decimal1602"), MONEY_DENSITY_COLUMNS)


def _density_sql(table: str, cols, label: str = "prefix", with_table: bool = False) -> str:
    parts = []
    for i in range(len(cols)):
        pre = cols[: i + 1]
        tuple_ = ", ".join(pre)
        head = f"'{table}' as table_name, " if with_table else ""
        parts.append(
            f"select {head}'{','.join(pre)}' as {label}, (select count(*) from {table})::bigint as n_rows, "
            f"count(*)::bigint as n_distinct, "
            f"case when (select count(*) from {table}) > 0 then 1.0 / count(*) end::double as density "
            f"from (select distinct {tuple_} from {table})")
    return "\nunion all\n".join(parts)


MONEY_DENSITY_SQL = _density_sql("stat_decimal1602", MONEY_DENSITY_COLUMNS)


def column_histogram(spark: SparkSession, root: str) -> DataFrame:
    """200-step equal-depth histogram of the money table's batch ids."""
    return profile.column_histogram(read_table(spark, root, "stat_decimal1602"), "batch_log_id",
                                    HISTOGRAM_STEPS)


BATCH_HISTOGRAM_SQL = """
with v as (select batch_log_id as v, count(*) as n from stat_decimal1602
           where batch_log_id is not null group by 1),
c as (select v, n, sum(n) over (order by v) as c, sum(n) over () as total from v),
s as (select ceil(c * 200.0 / total)::integer as step, v, n from c)
select step, max(v)::bigint as upper_bound, sum(n)::bigint as n_rows, count(*)::bigint as n_distinct
from s group by step
union all
select 0, null, count(*)::bigint, 1::bigint from stat_decimal1602 where batch_log_id is null
having count(*) > 0
"""


def stats_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Which statistics each batch wrote, and how many rows, per value type."""
    facts = read_facts(spark, root)
    return profile.stats_by_batch({value_type(t): df for t, df in facts.items()})


STATS_BY_BATCH_SQL = "\nunion all\n".join(
    f"select '{value_type(t)}' as value_type, batch_log_id, stat_id, count(*)::bigint as n_rows "
    f"from {t} group by all" for t in FACT_TABLES)


def hot_entities_topk(spark: SparkSession, root: str) -> DataFrame:
    """The ten entities with most rows in each fact table, with their share."""
    return profile.hot_entities_topk(read_facts(spark, root), TOP_K)


HOT_ENTITIES_SQL = "\nunion all\n".join(
    f"""select * from (
  select '{t}' as table_name,
         (row_number() over (order by count(*) desc, key_element_id))::integer as rank,
         key_element_id, count(*)::bigint as n_rows,
         (count(*) / sum(count(*)) over ())::double as share
  from {t} group by key_element_id) where rank <= 10""" for t in FACT_TABLES)


def partition_skew(spark: SparkSession, root: str) -> DataFrame:
    """Rows per entity partition (mod 256) of the money table and its largest entity."""
    return profile.partition_skew(read_table(spark, root, "stat_decimal1602"))


PARTITION_SKEW_SQL = """
with e as (select (((key_element_id % 256) + 256) % 256)::integer as partition, key_element_id, count(*) as n
           from stat_decimal1602 group by all),
r as (select *, row_number() over (partition by partition order by n desc, key_element_id) as rn from e)
select partition, sum(n)::bigint as n_rows, count(*)::bigint as n_entities,
       (sum(n) / sum(sum(n)) over ())::double as share,
       max(key_element_id) filter (where rn = 1)::bigint as top_entity,
       max(n) filter (where rn = 1)::bigint as top_entity_rows
from r group by partition
"""


def partition_id_audit(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose stored partition id disagrees with entity mod 256."""
    return profile.partition_id_audit(read_facts(spark, root))


PARTITION_MISMATCH_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, key_element_id, partition_id, "
    f"(((key_element_id % 256) + 256) % 256)::integer as expected_partition_id, count(*)::bigint as n_rows "
    f"from {t} where partition_id is distinct from (((key_element_id % 256) + 256) % 256) group by all"
    for t in FACT_TABLES)


def stat_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per money statistic: values, entities, batches, range and total."""
    return profile.stat_value_summary(read_table(spark, root, "stat_decimal1602"))


STAT_SUMMARY_SQL = """
select stat_id, count(*)::bigint as n_rows, count(*) filter (where stat_value is null)::bigint as n_null,
       count(distinct key_element_id)::bigint as n_entities, count(distinct batch_log_id)::bigint as n_batches,
       min(stat_value) as min_value, max(stat_value) as max_value, sum(stat_value)::decimal(26,2) as total
from stat_decimal1602 group by stat_id
"""


def stat_value_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1/25/50/75/99 percentiles of each money statistic."""
    return profile.value_quantiles_approx(read_table(spark, root, "stat_decimal1602"))


def distinct_entities_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct entities per statistic over all fact tables."""
    return profile.distinct_entities_approx(read_facts(spark, root))


def statistics_objects_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Density half of every multi-column statistics object of the store."""
    names = {t for t, _ in STATISTICS_OBJECTS}
    tables = {t: read_table(spark, root, t) for t in names}
    return plans.statistics_objects(tables, STATISTICS_OBJECTS)


STATISTICS_OBJECTS_SQL = "\nunion all\n".join(
    _density_sql(t, list(cols), label="columns", with_table=True) for t, cols in STATISTICS_OBJECTS)


def duplicate_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per fact table."""
    return fact_ops.duplicate_fact_rows(read_facts(spark, root))


DUPLICATE_ROWS_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, (select count(*) from {t})::bigint as n_rows, "
    f"(select count(*) from (select distinct * from {t}))::bigint as n_distinct_rows, "
    f"((select count(*) from {t}) - (select count(*) from (select distinct * from {t})))::bigint as n_surplus"
    for t in FACT_TABLES)


def fact_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """(entity, statistic, batch) groups of the money table with several values."""
    return fact_ops.fact_key_conflicts(read_table(spark, root, "stat_decimal1602"))


KEY_CONFLICTS_SQL = """
select key_element_id, stat_id, batch_log_id, count(*)::bigint as n_rows,
       (count(distinct stat_value) + max(case when stat_value is null then 1 else 0 end))::bigint as n_values,
       min(stat_value) as min_value, max(stat_value) as max_value
from stat_decimal1602 group by all
having count(distinct stat_value) + max(case when stat_value is null then 1 else 0 end) >= 2
"""


def text_value_audit(spark: SparkSession, root: str) -> DataFrame:
    """String values that split one value by padding, case or accent form."""
    return fact_ops.text_value_audit(read_table(spark, root, "stat_nchar100"))


TEXT_FORMS_SQL = """
with raw as (select stat_value as raw, count(*) as n from stat_nchar100 where stat_value is not null group by 1),
norm as (select lower(trim(nfc_normalize(raw), ' ')) as normal_value, raw, n from raw)
select normal_value, count(*)::bigint as n_raw_values, sum(n)::bigint as n_rows,
       coalesce(sum(n) filter (where raw like '% '), 0)::bigint as n_padded,
       coalesce(sum(n) filter (where length(normal_value) = 0), 0)::bigint as n_blank
from norm group by normal_value having count(*) >= 2
"""
