"""Batch-log jobs: feed merge and history, uid and quarantine audits,
high-water marks, process timings, overlaps, cadence, volume anomalies,
run summaries and consolidation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.operators import batchlog, graph
from keyshift.operators.relate import group_high_water
from keyshift.session import work_path
from keyshift.sources.store import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "batch_log")


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "batch_log_feed")


def batch_log_feed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into batch_log: quarantine incomplete rows, default the
    process id, keep the latest received version per batch; returns the
    merged table as written."""
    out = work_path(spark, "batch_log_feed_upsert")
    feed = _feed(spark, root)
    _, bad = batchlog.split_feed(feed)
    bad.write.parquet(f"{out}/quarantine")
    batchlog.upsert_feed(_log(spark, root), feed).write.parquet(f"{out}/batch_log")
    return spark.read.parquet(f"{out}/batch_log")


FEED_UPSERT_SQL = """
with good as (
  select * from batch_log_feed
  where org_id is not null and stat_group_id is not null and batch_start_date is not null
    and process_begin_date is not null and batch_uid is not null and batch_process_uid is not null),
latest as (
  select * from (select *, row_number() over (partition by batch_log_id order by received_at desc,
      org_id desc, stat_group_id desc, batch_start_date desc, batch_end_date desc, process_begin_date desc,
      processing_end_date desc, date_activated desc, batch_uid desc, batch_process_uid desc) as rn
    from good) where rn = 1)
select coalesce(f.batch_log_id, l.batch_log_id) as batch_log_id,
       case when f.batch_log_id is not null then f.org_id else l.org_id end as org_id,
       case when f.batch_log_id is not null then f.stat_group_id else l.stat_group_id end as stat_group_id,
       case when f.batch_log_id is not null then f.batch_start_date else l.batch_start_date end as batch_start_date,
       case when f.batch_log_id is not null then f.batch_end_date else l.batch_end_date end as batch_end_date,
       case when f.batch_log_id is not null then f.process_begin_date else l.process_begin_date end
         as process_begin_date,
       case when f.batch_log_id is not null then f.processing_end_date else l.processing_end_date end
         as processing_end_date,
       case when f.batch_log_id is not null then f.date_activated else l.date_activated end as date_activated,
       case when f.batch_log_id is not null then f.batch_uid else l.batch_uid end as batch_uid,
       coalesce(l.batch_process_id, 0)::integer as batch_process_id,
       case when f.batch_log_id is not null then f.batch_process_uid else l.batch_process_uid end
         as batch_process_uid
from batch_log l full outer join latest f on l.batch_log_id = f.batch_log_id
"""


def batch_log_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each batch-log row from the log and feed re-sends,
    with validity intervals, written as a history table."""
    out = work_path(spark, "batch_log_version_history")
    batchlog.version_history(_log(spark, root), _feed(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


_COLS = ("org_id, stat_group_id, batch_start_date, batch_end_date, process_begin_date, processing_end_date, "
         "date_activated, batch_uid, batch_process_id, batch_process_uid")
_ORDER = ", ".join(f"{c.strip()} asc nulls first" for c in _COLS.split(","))

VERSION_HISTORY_SQL = f"""
with good as (
  select * from batch_log_feed
  where org_id is not null and stat_group_id is not null and batch_start_date is not null
    and process_begin_date is not null and batch_uid is not null and batch_process_uid is not null),
v as (
  select batch_log_id, {_COLS}, coalesce(processing_end_date, process_begin_date) as valid_from, 0 as src
  from batch_log
  union all
  select g.batch_log_id, g.org_id, g.stat_group_id, g.batch_start_date, g.batch_end_date, g.process_begin_date,
         g.processing_end_date, g.date_activated, g.batch_uid, coalesce(l.batch_process_id, 0),
         g.batch_process_uid, g.received_at, 1
  from good g left join batch_log l on g.batch_log_id = l.batch_log_id),
o as (select *, row({_COLS}) is not distinct from lag(row({_COLS})) over w
                and lag(batch_log_id) over w is not null as same_as_prev
      from v window w as (partition by batch_log_id order by valid_from asc nulls first, src, {_ORDER})),
k as (select * from o where not same_as_prev)
select batch_log_id, {_COLS}, valid_from,
       lead(valid_from) over w as valid_to, lead(valid_from) over w is null and
         row_number() over w = count(*) over (partition by batch_log_id) as is_current
from k window w as (partition by batch_log_id order by valid_from asc nulls first, src, {_ORDER})
"""


def uid_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Batch uids that clash between batch_log and the feed once case is ignored."""
    return batchlog.uid_conflicts(_log(spark, root), _feed(spark, root))


UID_CONFLICTS_SQL = """
with t as (select distinct upper(trim(batch_uid)) as u, batch_uid, batch_log_id from (
  select batch_uid, batch_log_id from batch_log union all select batch_uid, batch_log_id from batch_log_feed)
  where batch_uid is not null)
select u as batch_uid, count(distinct batch_log_id)::bigint as n_batch_ids,
       count(distinct batch_uid)::bigint as n_raw_forms,
       list_sort(list(distinct batch_log_id)) as batch_log_ids
from t group by u having count(distinct batch_log_id) > 1 or count(distinct batch_uid) > 1
"""


def feed_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Why feed rows would be refused by a load, per reason."""
    return batchlog.quarantine_report(_feed(spark, root), _log(spark, root))


QUARANTINE_SQL = """
select 'missing_required' as reason, count(*)::bigint as n_rows, count(distinct batch_log_id)::bigint as n_batch_ids
from batch_log_feed
where org_id is null or stat_group_id is null or batch_start_date is null or process_begin_date is null
   or batch_uid is null or batch_process_uid is null
union all
select 'exact_repeat', coalesce(sum(n - 1), 0)::bigint, count(distinct batch_log_id)::bigint
from (select *, count(*) as n from batch_log_feed group by all having count(*) > 1)
union all
select 'known_id', count(*)::bigint, count(distinct batch_log_id)::bigint from batch_log_feed
where batch_log_id in (select batch_log_id from batch_log)
union all
select 'window_reversed', count(*)::bigint, count(distinct batch_log_id)::bigint from batch_log_feed
where batch_end_date < batch_start_date
"""


def group_high_water_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Derive each group's current high-water batch from batch_log and append
    a mark (to a copy of the marks table) for each group whose batch changed."""
    log = _log(spark, root)
    marks = read_table(spark, root, "stat_group_max_batch")
    derived = batchlog.derive_high_water(log)
    out = work_path(spark, "group_high_water_refresh")
    marks.write.parquet(f"{out}/stat_group_max_batch")
    copy = spark.read.parquet(f"{out}/stat_group_max_batch")
    # One number: the largest mark id, to number the new marks after it.
    top = copy.agg(F.max("stat_group_max_batch_id")).first()[0] or 0
    new = batchlog.new_high_water_marks(derived, group_high_water(copy), top)
    new.write.mode("append").parquet(f"{out}/stat_group_max_batch")
    return derived


HIGH_WATER_REFRESH_SQL = """
select stat_group_id, arg_max(batch_log_id, (date_activated, batch_log_id)) as max_batch_log_id,
       max(date_activated) as date_activated, count(*)::bigint as n_batches
from batch_log where date_activated is not null and batch_process_id = 0 group by stat_group_id
"""


def high_water_audit(spark: SparkSession, root: str) -> DataFrame:
    """Groups whose recorded high-water mark disagrees with batch_log."""
    log = _log(spark, root)
    recorded = group_high_water(read_table(spark, root, "stat_group_max_batch"))
    return batchlog.high_water_audit(recorded, batchlog.derive_high_water(log), log)


HIGH_WATER_AUDIT_SQL = f"""
with r as (select stat_group_id, max_batch_log_id from (
    select *, row_number() over (partition by stat_group_id
      order by date_activated desc, stat_group_max_batch_id desc, max_batch_log_id desc) as rn
    from stat_group_max_batch where date_activated is not null) where rn = 1),
d as ({HIGH_WATER_REFRESH_SQL})
select coalesce(r.stat_group_id, d.stat_group_id) as stat_group_id, r.max_batch_log_id as recorded_batch_log_id,
       d.max_batch_log_id as derived_batch_log_id,
       case when r.max_batch_log_id is null then null
            else r.max_batch_log_id in (select batch_log_id from batch_log) end as recorded_known
from r full outer join d on r.stat_group_id = d.stat_group_id
where r.max_batch_log_id is distinct from d.max_batch_log_id
"""


def process_segment_timing(spark: SparkSession, root: str) -> DataFrame:
    """Per process run: waiting, processing and activation times."""
    return batchlog.process_segment_timing(_log(spark, root))


def _secs(a: str, b: str) -> str:
    return f"(epoch_us({b}) - epoch_us({a})) / 1e6"


SEGMENT_TIMING_SQL = f"""
select batch_process_id, batch_process_uid, count(*)::bigint as n_batches,
       min(batch_start_date) as first_start, max(processing_end_date) as last_end,
       avg({_secs('batch_end_date', 'process_begin_date')})::double as avg_wait_s,
       avg({_secs('process_begin_date', 'processing_end_date')})::double as avg_process_s,
       avg({_secs('processing_end_date', 'date_activated')})::double as avg_activation_s,
       max({_secs('process_begin_date', 'processing_end_date')})::double as max_process_s
from batch_log group by all
"""


def process_segment_timing_vertical(spark: SparkSession, root: str) -> DataFrame:
    """The run timings in long form, one row per run and segment."""
    return batchlog.process_segment_timing_long(_log(spark, root))


SEGMENT_TIMING_LONG_SQL = f"""
with s as (
  select batch_process_id, batch_process_uid, 'wait' as segment,
         {_secs('batch_end_date', 'process_begin_date')} as v from batch_log
  union all select batch_process_id, batch_process_uid, 'process',
         {_secs('process_begin_date', 'processing_end_date')} from batch_log
  union all select batch_process_id, batch_process_uid, 'activation',
         {_secs('processing_end_date', 'date_activated')} from batch_log)
select batch_process_id, batch_process_uid, segment, count(v)::bigint as n_measured,
       avg(v)::double as avg_s, min(v)::double as min_s, max(v)::double as max_s
from s group by all
"""


def batch_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of batches of one process and group with overlapping data windows."""
    return batchlog.batch_overlap(_log(spark, root))


BATCH_OVERLAP_SQL = f"""
select a.batch_process_id, a.stat_group_id, a.batch_log_id, b.batch_log_id as other_batch_log_id,
       {_secs('greatest(a.batch_start_date, b.batch_start_date)', 'least(a.batch_end_date, b.batch_end_date)')}
         ::double as overlap_s
from batch_log a join batch_log b
  on a.batch_process_id = b.batch_process_id and a.stat_group_id = b.stat_group_id
 and a.batch_log_id < b.batch_log_id
 and a.batch_start_date < b.batch_end_date and b.batch_start_date < a.batch_end_date
where a.batch_end_date is not null and b.batch_end_date is not null
"""


def late_activation_report(spark: SparkSession, root: str) -> DataFrame:
    """Finished batches activated more than a day late, or never."""
    return batchlog.late_activations(_log(spark, root))


def open_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose data window never closed or whose processing never
    finished, with their age at the newest batch start in the log."""
    return batchlog.open_batches(_log(spark, root))


OPEN_BATCHES_SQL = """
select batch_log_id, stat_group_id, batch_process_id, batch_start_date, process_begin_date,
       batch_end_date is null as open_window, processing_end_date is null as unfinished,
       ((epoch_us((select max(batch_start_date) from batch_log)) - epoch_us(batch_start_date)) / 3.6e9)::double
         as age_h
from batch_log
where batch_end_date is null or processing_end_date is null
"""


LATE_ACTIVATION_SQL = """
select batch_log_id, stat_group_id, batch_process_id, processing_end_date, date_activated,
       ((epoch_us(date_activated) - epoch_us(processing_end_date)) / 3.6e9)::double as delay_h,
       case when date_activated is null then 'never' else 'late' end as status
from batch_log
where processing_end_date is not null
  and (date_activated is null or epoch_us(date_activated) - epoch_us(processing_end_date) > 86400000000)
"""


def group_batch_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between consecutive batch starts of each statistic group."""
    return batchlog.group_batch_cadence(_log(spark, root))


CADENCE_SQL = """
with g as (select stat_group_id, batch_start_date,
              (epoch_us(batch_start_date) - epoch_us(lag(batch_start_date) over w)) / 3.6e9 as gap
           from batch_log window w as (partition by stat_group_id order by batch_start_date, batch_log_id)),
m as (select stat_group_id, gap, row_number() over (partition by stat_group_id order by gap) as rn,
             count(*) over (partition by stat_group_id) as n
      from g where gap is not null)
select g.stat_group_id, count(*)::bigint as n_batches, min(batch_start_date) as first_start,
       max(batch_start_date) as last_start, min(gap)::double as min_gap_h,
       (select m.gap from m where m.stat_group_id = g.stat_group_id and m.rn = (m.n - 1) // 2 + 1)::double
         as median_gap_h,
       max(gap)::double as max_gap_h, count(*) filter (where gap = 0)::bigint as n_same_start
from g group by g.stat_group_id
"""


def batch_volume_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose money fact count departs from their group's recent batches."""
    return batchlog.batch_volume_anomaly(_log(spark, root), read_table(spark, root, "stat_decimal1602"))


VOLUME_ANOMALY_SQL = """
with n as (select b.batch_log_id, b.stat_group_id, b.batch_start_date, count(f.batch_log_id)::bigint as n_rows
           from batch_log b left join stat_decimal1602 f on f.batch_log_id = b.batch_log_id group by all),
h as (select *, list(n_rows) over (partition by stat_group_id order by batch_start_date, batch_log_id
                                  rows between 20 preceding and 1 preceding) as hist from n),
b as (select *, list_sort(hist)[(len(hist) - 1) // 2 + 1]::double as baseline from h where len(hist) >= 5),
m as (select *, list_sort(list_transform(hist, lambda x: abs(x - baseline)))[(len(hist) - 1) // 2 + 1]::double
          as mad from b)
select batch_log_id, stat_group_id, n_rows, baseline, mad from m
where abs(n_rows - baseline) > 3 * greatest(1.0, mad)
"""


def execution_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """External job runs per type and normalised status."""
    return batchlog.execution_run_summary(read_table(spark, root, "execution_event"),
                                          read_table(spark, root, "batch_type"))


RUN_SUMMARY_SQL = """
select e.batch_type_id, lower(trim(status)) as status, any_value(t.type_name) as type_name,
       count(*)::bigint as n_runs, count(*) filter (where ended_at is null)::bigint as n_open,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 1e6)::double as avg_duration_s,
       sum(rows_written)::bigint as rows_written
from execution_event e left join batch_type t on e.batch_type_id = t.batch_type_id
group by e.batch_type_id, lower(trim(status))
"""


def account_consolidation_lag(spark: SparkSession, root: str) -> DataFrame:
    """How long account values waited between their atomic and consolidating batches."""
    return batchlog.account_consolidation_lag(read_table(spark, root, "account_stat_value"), _log(spark, root))


CONSOLIDATION_LAG_SQL = """
with x as (
  select a.stat_id, a.batch_log_id, a.atomic_stat_batch_log_id,
         (epoch_us(c.date_activated) - epoch_us(t.date_activated)) / 3.6e9 as lag
  from account_stat_value a
  left join batch_log c on a.batch_log_id = c.batch_log_id
  left join batch_log t on a.atomic_stat_batch_log_id = t.batch_log_id)
select stat_id, count(*)::bigint as n_rows,
       count(*) filter (where batch_log_id = atomic_stat_batch_log_id)::bigint as n_same_batch,
       count(lag)::bigint as n_lag, avg(lag)::double as avg_lag_h, max(lag)::double as max_lag_h
from x group by stat_id
"""


def consolidation_reach(spark: SparkSession, root: str) -> DataFrame:
    """For each atomic batch, every batch its account values flowed into."""
    acc = read_table(spark, root, "account_stat_value")
    edges = acc.filter(F.col("batch_log_id").isNotNull()
                       & (F.col("batch_log_id") != F.col("atomic_stat_batch_log_id"))).select(
        F.col("atomic_stat_batch_log_id").alias("src"), F.col("batch_log_id").alias("dst")).distinct()
    summary = graph.reach_summary(edges)
    return summary.select(F.col("src").alias("batch_log_id"), "n_reachable",
                          F.col("height").cast("int").alias("depth"),
                          F.col("last").alias("last_batch_log_id"))


CONSOLIDATION_REACH_SQL = """
with recursive e as (
  select distinct atomic_stat_batch_log_id as a, batch_log_id as b from account_stat_value
  where batch_log_id is not null and batch_log_id <> atomic_stat_batch_log_id),
p(src, dst, len) as (
  select a, b, 1 from e
  union
  select p.src, e.b, p.len + 1 from p join e on p.dst = e.a)
select src as batch_log_id, count(distinct dst)::bigint as n_reachable, max(len)::integer as depth,
       max(dst)::bigint as last_batch_log_id
from p group by src
"""
