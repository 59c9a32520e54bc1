"""Fact jobs: current and point-in-time values of entities and accounts,
pivots, value changes, per-batch counts and money totals, and statistics
loaded by a batch of another group."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.operators import facts as fact_ops
from keyshift.operators.relate import union_typed
from keyshift.sources.store import FACT_TABLES, read_facts, read_table, value_type

VALUES_AS_OF = datetime(2024, 1, 1)
DELTA_FROM, DELTA_TO = datetime(2024, 1, 1), datetime(2025, 1, 1)
PIVOT_STATS = [7400, 7401, 7402, 7403, 7404]


def _money(spark: SparkSession, root: str):
    return read_table(spark, root, "stat_decimal1602"), read_table(spark, root, "batch_log")


def entity_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's current value of each money statistic."""
    return fact_ops.entity_latest_values(*_money(spark, root))


def entity_values_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's money values as they stood at the start of 2024."""
    return fact_ops.entity_latest_values(*_money(spark, root), as_of=VALUES_AS_OF)


def _latest_sql(as_of: str | None) -> str:
    limit = f" and b.date_activated <= timestamp '{as_of}'" if as_of else ""
    return f"""
with pb as (
  select f.key_element_id, f.stat_id, f.batch_log_id, b.date_activated,
         max(f.stat_value) as stat_value,
         (count(distinct f.stat_value) + max(case when f.stat_value is null then 1 else 0 end))::bigint as n_values
  from stat_decimal1602 f join batch_log b on f.batch_log_id = b.batch_log_id
  where b.date_activated is not null{limit}
  group by all),
r as (select *, row_number() over (partition by key_element_id, stat_id
                                   order by date_activated desc, batch_log_id desc) as rn from pb)
select key_element_id, stat_id, batch_log_id, date_activated, stat_value, n_values from r where rn = 1
"""


LATEST_VALUES_SQL = _latest_sql(None)
VALUES_AS_OF_SQL = _latest_sql("2024-01-01 00:00:00")


def entity_profile_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per entity with its current values of statistics 7400-7404."""
    latest = fact_ops.entity_latest_values(*_money(spark, root))
    return fact_ops.entity_profile_pivot(latest, PIVOT_STATS)


PROFILE_PIVOT_SQL = f"""
with l as ({LATEST_VALUES_SQL})
select key_element_id,
       max(stat_value) filter (where stat_id = 7400) as s7400,
       max(stat_value) filter (where stat_id = 7401) as s7401,
       max(stat_value) filter (where stat_id = 7402) as s7402,
       max(stat_value) filter (where stat_id = 7403) as s7403,
       max(stat_value) filter (where stat_id = 7404) as s7404
from l where stat_id in (7400, 7401, 7402, 7403, 7404) group by key_element_id
"""


def value_changes_between_batches(spark: SparkSession, root: str) -> DataFrame:
    """Where an entity's money statistic changed between consecutive activated batches."""
    return fact_ops.value_changes_between_batches(*_money(spark, root))


VALUE_CHANGES_SQL = """
with pb as (
  select f.key_element_id, f.stat_id, f.batch_log_id, b.date_activated, max(f.stat_value) as stat_value
  from stat_decimal1602 f join batch_log b on f.batch_log_id = b.batch_log_id
  where b.date_activated is not null group by all),
s as (select *, lag(batch_log_id) over w as prev_batch_log_id, lag(stat_value) over w as prev_value,
             row_number() over w as rn
      from pb window w as (partition by key_element_id, stat_id order by date_activated, batch_log_id))
select key_element_id, stat_id, prev_batch_log_id, batch_log_id, prev_value, stat_value,
       (stat_value - prev_value)::decimal(17,2) as delta
from s where rn > 1 and stat_value is distinct from prev_value
"""


def batch_fact_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: fact rows in each value type, their total and distinct statistics."""
    facts = read_facts(spark, root)
    return fact_ops.batch_fact_counts(read_table(spark, root, "batch_log"),
                                      {value_type(t): df for t, df in facts.items()})


BATCH_FACT_COUNTS_SQL = """
with u as (
  select batch_log_id, stat_id, 'bigint' as t from stat_bigint
  union all select batch_log_id, stat_id, 'bit' from stat_bit
  union all select batch_log_id, stat_id, 'date' from stat_date
  union all select batch_log_id, stat_id, 'decimal1602' from stat_decimal1602
  union all select batch_log_id, stat_id, 'nchar100' from stat_nchar100),
c as (select batch_log_id,
             count(*) filter (where t = 'bigint') as n_bigint, count(*) filter (where t = 'bit') as n_bit,
             count(*) filter (where t = 'date') as n_date,
             count(*) filter (where t = 'decimal1602') as n_decimal1602,
             count(*) filter (where t = 'nchar100') as n_nchar100,
             count(*) as n_total, count(distinct stat_id) as n_stats
      from u where batch_log_id is not null group by batch_log_id)
select b.batch_log_id, b.stat_group_id,
       coalesce(n_bigint, 0)::bigint as n_bigint, coalesce(n_bit, 0)::bigint as n_bit,
       coalesce(n_date, 0)::bigint as n_date, coalesce(n_decimal1602, 0)::bigint as n_decimal1602,
       coalesce(n_nchar100, 0)::bigint as n_nchar100, coalesce(n_total, 0)::bigint as n_total,
       coalesce(n_stats, 0)::bigint as n_stats
from batch_log b left join c on b.batch_log_id = c.batch_log_id
"""


def money_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Money totals per batch and statistic, with the batch's organisation and end."""
    return fact_ops.money_by_batch(*_money(spark, root))


MONEY_BY_BATCH_SQL = """
select f.batch_log_id, f.stat_id, b.org_id, b.batch_end_date, count(*)::bigint as n_rows,
       count(*) filter (where stat_value is null)::bigint as n_null,
       sum(stat_value)::decimal(26,2) as total, min(stat_value) as min_value, max(stat_value) as max_value
from stat_decimal1602 f left join batch_log b on f.batch_log_id = b.batch_log_id
group by f.batch_log_id, f.stat_id, b.org_id, b.batch_end_date
"""


def stat_group_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of every value type whose statistic's group is not their batch's group."""
    return fact_ops.stat_group_mismatch(read_facts(spark, root), read_table(spark, root, "batch_log"))


STAT_GROUP_MISMATCH_SQL = "\nunion all\n".join(
    f"select '{t}' as table_name, f.batch_log_id, f.stat_id, b.stat_group_id as batch_group_id, "
    f"(f.stat_id // 1000)::integer as stat_group_id, count(*)::bigint as n_rows "
    f"from {t} f join batch_log b on f.batch_log_id = b.batch_log_id "
    f"where b.stat_group_id is distinct from f.stat_id // 1000 group by all"
    for t in ["stat_decimal1602", "stat_bigint", "stat_nchar100", "stat_date", "stat_bit"])


def account_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Each account's current value of each statistic: the value consolidated by
    its latest activated batch (ties to the higher batch id), as for entities."""
    accounts = read_table(spark, root, "account_stat_value").select(
        F.col("account_id").alias("key_element_id"), "stat_id", "stat_value", "batch_log_id")
    latest = fact_ops.entity_latest_values(accounts, read_table(spark, root, "batch_log"))
    return latest.withColumnRenamed("key_element_id", "account_id")


ACCOUNT_LATEST_VALUES_SQL = """
with pb as (
  select a.account_id, a.stat_id, a.batch_log_id, b.date_activated,
         max(a.stat_value) as stat_value,
         (count(distinct a.stat_value) + max(case when a.stat_value is null then 1 else 0 end))::bigint as n_values
  from account_stat_value a join batch_log b on a.batch_log_id = b.batch_log_id
  where b.date_activated is not null
  group by all),
r as (select *, row_number() over (partition by account_id, stat_id
                                   order by date_activated desc, batch_log_id desc) as rn from pb)
select account_id, stat_id, batch_log_id, date_activated, stat_value, n_values from r where rn = 1
"""


def current_value_delta_export(spark: SparkSession, root: str) -> DataFrame:
    """What a copy of the current values of 2024-01-01 must apply to get to 2025-01-01: new
    and changed values of every type."""
    log = read_table(spark, root, "batch_log")
    changes = {value_type(t): fact_ops.current_value_changes(df, log, DELTA_FROM, DELTA_TO)
               for t, df in read_facts(spark, root).items()}
    return union_typed(changes, ("key_element_id", "stat_id", "change", "batch_log_id"))


def _delta_sql() -> str:
    types = {value_type(t): sql for t, sql in FACT_TABLES.items()}

    def current(table: str, time: str) -> str:
        return f"""
  select key_element_id, stat_id, batch_log_id, max(stat_value) as v from (
    select f.*, rank() over (partition by key_element_id, f.stat_id order by date_activated desc, b.batch_log_id desc) as r
    from {table} f join batch_log b on f.batch_log_id = b.batch_log_id where date_activated <= timestamp '{time}')
  where r = 1 group by all"""
    parts = []
    for t in FACT_TABLES:
        values = ", ".join(("b.v" if u == value_type(t) else f"null::{types[u]}") + f" as value_{u}" for u in sorted(types))
        parts.append(f"""
select '{value_type(t)}' as value_type, b.key_element_id, b.stat_id,
       case when a.key_element_id is null then 'new' else 'changed' end as change, b.batch_log_id, {values}
from ({current(t, "2025-01-01")}) b left join ({current(t, "2024-01-01")}) a
  on a.key_element_id = b.key_element_id and a.stat_id = b.stat_id
where a.key_element_id is null or a.v is distinct from b.v""")
    return "\nunion all\n".join(parts)


VALUE_DELTA_SQL = _delta_sql()


def execution_event_batch_audit(spark: SparkSession, root: str) -> DataFrame:
    """External runs that started after their batch had finished, or whose row count is not
    the number of facts that the batch has."""
    return fact_ops.run_batch_audit(read_table(spark, root, "execution_event"), read_table(spark, root, "batch_log"),
                                    read_facts(spark, root))


RUN_BATCH_AUDIT_SQL = f"""
with n as (select batch_log_id, count(*) as n from ({" union all ".join(
    f"select batch_log_id from {t}" for t in FACT_TABLES)}) group by all),
a as (select execution_event_id, e.batch_log_id, started_at, processing_end_date, rows_written,
             coalesce(n, 0)::bigint as n_facts, coalesce(processing_end_date < started_at, false) as finished_before,
             coalesce(rows_written <> coalesce(n, 0), false) as rows_disagree
      from execution_event e left join batch_log b on e.batch_log_id = b.batch_log_id
      left join n on n.batch_log_id = e.batch_log_id where e.batch_log_id is not null)
select * from a where finished_before or rows_disagree
"""


def month_close_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Per money statistic and month, what batches activated after the close have changed."""
    return fact_ops.month_close_restatements(*_money(spark, root))


MONTH_CLOSE_SQL = """
with f as (
  select key_element_id, stat_id, date_trunc('month', batch_start_date)::date as month, date_activated, batch_log_id, stat_value
  from stat_decimal1602 join batch_log using (batch_log_id) where date_activated is not null),
final as (
  select key_element_id, stat_id, month, stat_value from f qualify row_number() over (
    partition by key_element_id, stat_id, month order by date_activated desc, batch_log_id desc, stat_value desc nulls last) = 1),
closed as (
  select key_element_id, stat_id, month, stat_value, true as found from f where date_activated < month + interval 2 month
  qualify row_number() over (
    partition by key_element_id, stat_id, month order by date_activated desc, batch_log_id desc, stat_value desc nulls last) = 1)
select stat_id, month, count(*)::bigint as n_values, count_if(found is null)::bigint as n_late,
       count_if(coalesce(found, false) and c.stat_value is distinct from f.stat_value)::bigint as n_restated,
       sum(c.stat_value)::decimal(26,2) as closed_total, sum(f.stat_value)::decimal(26,2) as final_total
from final f left join closed c using (key_element_id, stat_id, month) group by stat_id, month
"""


def statistic_drift(spark: SparkSession, root: str) -> DataFrame:
    """Numeric statistics whose values shifted from one quarter's batches to the next."""
    facts = read_facts(spark, root, ["stat_decimal1602", "stat_bigint"])
    return fact_ops.statistic_drift({value_type(t): df for t, df in facts.items()}, read_table(spark, root, "batch_log"))


STATISTIC_DRIFT_SQL = """
with v as (
  select t as value_type, stat_id, x, date_trunc('quarter', batch_start_date)::date as quarter
  from (select 'decimal1602' as t, stat_id, stat_value::decimal(38,2) as x, batch_log_id from stat_decimal1602
        union all select 'bigint', stat_id, stat_value::decimal(38,2), batch_log_id from stat_bigint)
  join batch_log using (batch_log_id) where x is not null),
n as (select value_type, stat_id, quarter, count(*) as n from v group by all),
p as (select a.value_type, a.stat_id, a.quarter, b.n as n_prev, a.n as n_values
      from n a join n b on a.value_type = b.value_type and a.stat_id = b.stat_id and b.quarter + interval 3 month = a.quarter),
c as (select p.*, x, count_if(v.quarter = p.quarter) as now, count_if(v.quarter < p.quarter) as before
      from p join v on v.value_type = p.value_type and v.stat_id = p.stat_id
                   and (v.quarter = p.quarter or v.quarter + interval 3 month = p.quarter) group by all),
g as (select *, abs(sum(now) over w / n_values - sum(before) over w / n_prev) as gap
      from c window w as (partition by value_type, stat_id, quarter order by x))
select value_type, stat_id, quarter, n_prev, n_values, max(gap) as distance,
       max(gap) > 1.63 * sqrt((n_prev + n_values) / (n_prev * n_values)) as shifted
from g group by value_type, stat_id, quarter, n_prev, n_values
"""
