"""Batch-log jobs: loading the feed, versions, high-water marks and run reports.

The batch log has one row per load batch.  Its feed delivers new batches and
re-sends of old ones, late, repeated or incomplete.  These operators merge
the feed, keep history, and report on how loads and process runs behave.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyshift.functions.columns import hours_between, seconds_between
from keyshift.operators.migrate import apply_defaults
from keyshift.operators.sequence import (
    lower_median_by_group,
    ordered_positions,
    previous_window,
    with_next,
    with_previous,
)
from keyshift.sources.store import BATCH_LOG_COLUMNS, BATCH_LOG_DEFAULTS, BATCH_LOG_NAMES, FEED_REQUIRED


# ---------------------------------------------------------------- feed rules

def missing_required(columns: Sequence[str] = FEED_REQUIRED) -> Column:
    """True when any required batch-log column is null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def missing_reason(columns: Sequence[str] = FEED_REQUIRED) -> Column:
    """Comma-joined names of the required columns that are null (empty if none)."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantined) feed rows.

    Good rows get the batch log's defaults for columns the feed omits
    (``batch_process_id`` 0).  Quarantined rows keep their columns plus
    ``reason`` naming the missing required columns.
    """
    good = apply_defaults(feed.filter(~missing_required()), BATCH_LOG_COLUMNS, BATCH_LOG_DEFAULTS)
    bad = feed.filter(missing_required()).withColumn(
        "reason", F.concat(F.lit("missing_required:"), missing_reason()))
    return good, bad


def latest_feed_rows(good: DataFrame) -> DataFrame:
    """Per batch id, the good feed row with the greatest ``received_at``.

    Ties on ``received_at`` go to the greatest row by column values, so the
    pick is deterministic; exact repeats collapse.  An aggregation, so a
    batch re-sent very often is combined map-side.
    """
    others = [c for c in BATCH_LOG_NAMES if c != "batch_log_id"]
    best = good.groupBy("batch_log_id").agg(
        F.max(F.struct("received_at", *others)).alias("_r"))
    return best.select("batch_log_id", *[F.col(f"_r.{c}").alias(c) for c in others], "_r.received_at")


def merge_latest(log: DataFrame, latest: DataFrame) -> DataFrame:
    """batch_log with ``latest`` (one feed row per batch id) merged in.

    A feed row replaces the log row with its id, keeping the log row's
    ``batch_process_id``; a new id is inserted with the feed row's default.
    A full outer join on the unique batch id, so no key is hot.
    """
    l = log.select(*BATCH_LOG_NAMES).alias("l")
    f = latest.alias("f")
    merged = l.join(f, F.col("l.batch_log_id") == F.col("f.batch_log_id"), "full_outer")
    has_feed = F.col("f.batch_log_id").isNotNull()
    cols = []
    for name in BATCH_LOG_NAMES:
        if name == "batch_process_id":
            value = F.coalesce(F.col("l.batch_process_id"), F.col("f.batch_process_id"))
        else:
            value = F.when(has_feed, F.col(f"f.{name}")).otherwise(F.col(f"l.{name}"))
        cols.append(value.alias(name))
    return merged.select(*cols)


def upsert_feed(log: DataFrame, feed: DataFrame) -> DataFrame:
    """batch_log after merging the feed's good rows, one row per batch id.

    The latest good feed row of an id replaces the log row with that id,
    keeping the log row's ``batch_process_id``; a new id is inserted with
    the default 0.  Text is taken as it arrives.  Deterministic, so running
    it again on its own output and the same feed gives the same table.
    """
    good, _ = split_feed(feed)
    return merge_latest(log, latest_feed_rows(good))


def quarantine_report(feed: DataFrame, log: DataFrame) -> DataFrame:
    """Rows a load would refuse, per reason: reason, n_rows, n_batch_ids.

    Reasons are counted independently: missing_required, exact_repeat (a
    copy beyond the first of a row equal in all columns), known_id (id
    already in the log), window_reversed (end before start).  All four
    reasons are always present.
    """
    missing = feed.filter(missing_required()).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("batch_log_id").alias("n_batch_ids"))
    copies = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    repeats = copies.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("n_rows"),
        F.count_distinct("batch_log_id").alias("n_batch_ids"))
    per_id = feed.groupBy("batch_log_id").agg(F.count(F.lit(1)).alias("_n"))
    known = per_id.join(log.select("batch_log_id"), "batch_log_id", "left_semi").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"),
        F.count(F.lit(1)).alias("n_batch_ids"))
    reversed_ = feed.filter(F.col("batch_end_date") < F.col("batch_start_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("batch_log_id").alias("n_batch_ids"))
    parts = [("missing_required", missing), ("exact_repeat", repeats), ("known_id", known),
             ("window_reversed", reversed_)]
    out = None
    for reason, df in parts:
        df = df.select(F.lit(reason).alias("reason"), F.col("n_rows").cast("bigint").alias("n_rows"),
                       F.col("n_batch_ids").cast("bigint").alias("n_batch_ids"))
        out = df if out is None else out.unionByName(df)
    return out


def version_history(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of each batch-log row, with validity intervals.

    Versions: each log row (valid from processing_end_date, else
    process_begin_date) and each good feed row (valid from received_at,
    batch_process_id inherited from the log, else 0).  Order per id:
    valid_from, the log row first, then feed rows by column values.
    Consecutive equal versions merge into the earlier; valid_to is the next
    version's valid_from, and the last version is current.  Neighbours are
    found by global position, so an id re-sent very often stays parallel.
    """
    good, _ = split_feed(feed)
    proc = log.select("batch_log_id", F.col("batch_process_id").alias("_log_proc"))
    feed_versions = good.join(proc, "batch_log_id", "left").withColumn(
        "batch_process_id", F.coalesce(F.col("_log_proc"), F.lit(0)).cast("int")).select(
        *BATCH_LOG_NAMES, F.col("received_at").alias("valid_from"), F.lit(1).alias("_src"))
    log_versions = log.select(
        *BATCH_LOG_NAMES,
        F.coalesce("processing_end_date", "process_begin_date").alias("valid_from"),
        F.lit(0).alias("_src"))
    versions = log_versions.unionByName(feed_versions)
    others = [c for c in BATCH_LOG_NAMES if c != "batch_log_id"]
    # Every column takes part in the order, so it is total (exact repeats
    # are equal and merge anyway).
    order = ["batch_log_id", "valid_from", "_src", *others]
    positioned = ordered_positions(versions, order)
    with_prev = with_previous(positioned, ["batch_log_id"], others, prefix="_p_")
    same = F.lit(True)
    for c in others:
        same = same & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    kept = with_prev.filter(~(F.col("_p_exists") & same)).select(*BATCH_LOG_NAMES, "valid_from", "_src")
    positioned2 = ordered_positions(kept, order)
    with_nxt = with_next(positioned2, ["batch_log_id"], ["valid_from"], prefix="_n_")
    return with_nxt.select(
        *BATCH_LOG_NAMES, "valid_from",
        F.col("_n_valid_from").alias("valid_to"),
        (~F.col("_n_exists")).alias("is_current"),
    )


def uid_conflicts(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Normalised batch uids (trimmed, upper case) carried by several batch ids,
    or by one id in differently written raw forms, across log and feed.

    Output: batch_uid, n_batch_ids, n_raw_forms, batch_log_ids (sorted,
    distinct).  Rows are reduced to distinct (uid, raw form, id) triples
    before grouping.
    """
    rows = log.select("batch_uid", "batch_log_id").unionByName(feed.select("batch_uid", "batch_log_id"))
    triples = rows.filter(F.col("batch_uid").isNotNull()).select(
        F.upper(F.trim("batch_uid")).alias("_norm"), "batch_uid", "batch_log_id").distinct()
    per_uid = triples.groupBy("_norm").agg(
        F.count_distinct("batch_log_id").cast("bigint").alias("n_batch_ids"),
        F.count_distinct("batch_uid").cast("bigint").alias("n_raw_forms"),
        F.array_sort(F.collect_set("batch_log_id")).alias("batch_log_ids"),
    )
    return per_uid.filter((F.col("n_batch_ids") > 1) | (F.col("n_raw_forms") > 1)).select(
        F.col("_norm").alias("batch_uid"), "n_batch_ids", "n_raw_forms", "batch_log_ids")


# ------------------------------------------------------------ high-water marks

def derive_high_water(log: DataFrame) -> DataFrame:
    """Per group, the latest activated batch loaded by the default process (0).

    Output: stat_group_id, max_batch_log_id (latest date_activated, ties to
    the higher id), date_activated, n_batches (candidates in the group).
    """
    cand = log.filter(F.col("date_activated").isNotNull() & (F.col("batch_process_id") == 0))
    best = cand.groupBy("stat_group_id").agg(
        F.max_by(F.struct("batch_log_id", "date_activated"),
                 F.struct("date_activated", "batch_log_id")).alias("_b"),
        F.count(F.lit(1)).cast("bigint").alias("n_batches"))
    return best.select("stat_group_id", F.col("_b.batch_log_id").alias("max_batch_log_id"),
                       "_b.date_activated", "n_batches")


def new_high_water_marks(derived: DataFrame, current: DataFrame, top_mark_id: int) -> DataFrame:
    """Marks to append for groups whose derived high-water batch differs from
    the current mark (or that have none), numbered after ``top_mark_id``.

    The numbering window runs over the changed groups only, at most one row
    per statistic group.
    """
    cur = current.select("stat_group_id", F.col("max_batch_log_id").alias("_cur"))
    changed = derived.join(cur, "stat_group_id", "left").filter(
        ~F.col("max_batch_log_id").eqNullSafe(F.col("_cur")))
    numbered = changed.withColumn(
        "stat_group_max_batch_id",
        F.lit(int(top_mark_id)) + F.row_number().over(Window.orderBy("stat_group_id")))
    return numbered.select(
        "stat_group_id", F.col("stat_group_max_batch_id").cast("bigint"),
        F.col("max_batch_log_id").cast("bigint"), "date_activated")


def high_water_audit(recorded: DataFrame, derived: DataFrame, log: DataFrame) -> DataFrame:
    """Groups whose recorded mark and derived high-water batch differ, or where
    only one exists: stat_group_id, recorded_batch_log_id,
    derived_batch_log_id, recorded_known (recorded id is in the log)."""
    r = recorded.select("stat_group_id", F.col("max_batch_log_id").alias("recorded_batch_log_id"))
    d = derived.select("stat_group_id", F.col("max_batch_log_id").alias("derived_batch_log_id"))
    both = r.join(d, "stat_group_id", "full_outer").filter(
        ~F.col("recorded_batch_log_id").eqNullSafe(F.col("derived_batch_log_id")))
    known = log.select(F.col("batch_log_id").alias("recorded_batch_log_id")).withColumn(
        "_known", F.lit(True))
    return both.join(known, "recorded_batch_log_id", "left").select(
        "stat_group_id", "recorded_batch_log_id", "derived_batch_log_id",
        F.when(F.col("recorded_batch_log_id").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.coalesce(F.col("_known"), F.lit(False))).alias("recorded_known"))


# ----------------------------------------------------------------- timing

def _segments(log: DataFrame) -> DataFrame:
    return log.withColumns({
        "_wait": seconds_between(F.col("batch_end_date"), F.col("process_begin_date")),
        "_process": seconds_between(F.col("process_begin_date"), F.col("processing_end_date")),
        "_activation": seconds_between(F.col("processing_end_date"), F.col("date_activated")),
    })


def process_segment_timing(log: DataFrame) -> DataFrame:
    """Per process run (process id, run uid): n_batches, first_start, last_end,
    average wait / process / activation seconds and the longest processing."""
    return _segments(log).groupBy("batch_process_id", "batch_process_uid").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_batches"),
        F.min("batch_start_date").alias("first_start"),
        F.max("processing_end_date").alias("last_end"),
        F.avg("_wait").alias("avg_wait_s"),
        F.avg("_process").alias("avg_process_s"),
        F.avg("_activation").alias("avg_activation_s"),
        F.max("_process").alias("max_process_s"),
    )


def process_segment_timing_long(log: DataFrame) -> DataFrame:
    """The run timings in long form: one row per run and segment ('wait',
    'process', 'activation') with n_measured, avg_s, min_s, max_s."""
    long = _segments(log).select(
        "batch_process_id", "batch_process_uid",
        F.inline(F.array(
            F.struct(F.lit("wait").alias("segment"), F.col("_wait").alias("_s")),
            F.struct(F.lit("process").alias("segment"), F.col("_process").alias("_s")),
            F.struct(F.lit("activation").alias("segment"), F.col("_activation").alias("_s")),
        )))
    return long.groupBy("batch_process_id", "batch_process_uid", "segment").agg(
        F.count("_s").cast("bigint").alias("n_measured"),
        F.avg("_s").alias("avg_s"),
        F.min("_s").alias("min_s"),
        F.max("_s").alias("max_s"),
    )


def late_activations(log: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Finished batches activated more than ``max_delay_hours`` after processing
    ended ('late') or never activated ('never'), with the delay in hours."""
    delay = hours_between(F.col("processing_end_date"), F.col("date_activated"))
    rows = log.filter(F.col("processing_end_date").isNotNull()).withColumn("delay_h", delay).filter(
        F.col("date_activated").isNull() | (F.col("delay_h") > F.lit(max_delay_hours)))
    return rows.select(
        "batch_log_id", "stat_group_id", "batch_process_id", "processing_end_date", "date_activated",
        "delay_h",
        F.when(F.col("date_activated").isNull(), F.lit("never")).otherwise(F.lit("late")).alias("status"))


def open_batches(log: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Batches still open: no end to their data window, or processing that never
    finished.  Output: batch_log_id, stat_group_id, batch_process_id,
    batch_start_date, process_begin_date, open_window, unfinished, age_h
    (hours from batch_start_date to ``as_of``; by default the newest batch
    start in the log, one aggregated value).
    """
    if as_of is None:
        as_of = log.agg(F.max("batch_start_date")).first()[0]
    ref = F.lit(as_of).cast("timestamp_ntz")
    rows = log.filter(F.col("batch_end_date").isNull() | F.col("processing_end_date").isNull())
    return rows.select(
        "batch_log_id", "stat_group_id", "batch_process_id", "batch_start_date", "process_begin_date",
        F.col("batch_end_date").isNull().alias("open_window"),
        F.col("processing_end_date").isNull().alias("unfinished"),
        hours_between(F.col("batch_start_date"), ref).alias("age_h"),
    )


def batch_overlap(log: DataFrame, bin_hours: int = 24) -> DataFrame:
    """Pairs of batches of one process and group whose data windows overlap.

    Window ``[batch_start_date, batch_end_date)``; open batches are left out.
    An interval join: each window is listed under every ``bin_hours`` time
    bin it touches, pairs meet only inside a shared bin, and each pair is
    kept only in the bin where its overlap begins, so no pair is emitted
    twice and batches that never share a bin are never compared.
    """
    bin_us = int(bin_hours) * 3600 * 1_000_000
    epoch = F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz")

    def bin_of(ts: Column) -> Column:
        return F.floor(F.timestamp_diff("MICROSECOND", epoch, ts) / F.lit(bin_us)).cast("bigint")

    closed = log.filter(F.col("batch_end_date").isNotNull()
                        & (F.col("batch_end_date") > F.col("batch_start_date")))
    # The last bin is the one holding the final instant before the end.
    binned = closed.select(
        "batch_process_id", "stat_group_id", "batch_log_id",
        F.col("batch_start_date").alias("_s"), F.col("batch_end_date").alias("_e"),
        F.explode(F.sequence(bin_of(F.col("batch_start_date")),
                             bin_of(F.col("batch_end_date") - F.expr("INTERVAL 1 MICROSECOND")))).alias("_bin"))
    a = binned.alias("a")
    b = binned.alias("b")
    cond = ((F.col("a.batch_process_id") == F.col("b.batch_process_id"))
            & (F.col("a.stat_group_id") == F.col("b.stat_group_id"))
            & (F.col("a._bin") == F.col("b._bin"))
            & (F.col("a.batch_log_id") < F.col("b.batch_log_id"))
            & (F.col("a._s") < F.col("b._e")) & (F.col("b._s") < F.col("a._e")))
    pairs = a.join(b, cond, "inner")
    overlap_start = F.greatest(F.col("a._s"), F.col("b._s"))
    overlap_end = F.least(F.col("a._e"), F.col("b._e"))
    return pairs.filter(bin_of(overlap_start) == F.col("a._bin")).select(
        F.col("a.batch_process_id").alias("batch_process_id"),
        F.col("a.stat_group_id").alias("stat_group_id"),
        F.col("a.batch_log_id").alias("batch_log_id"),
        F.col("b.batch_log_id").alias("other_batch_log_id"),
        seconds_between(overlap_start, overlap_end).alias("overlap_s"),
    )


def group_batch_cadence(log: DataFrame) -> DataFrame:
    """Per statistic group, gaps between consecutive batch starts (hours).

    Output: n_batches, first_start, last_start, min_gap_h, median_gap_h
    (lower median), max_gap_h, n_same_start.  Consecutive batches and the
    median are found by global position, so the busiest group is spread
    over many tasks like any other.
    """
    rows = log.select("stat_group_id", "batch_start_date", "batch_log_id")
    positioned = ordered_positions(rows, ["stat_group_id", "batch_start_date", "batch_log_id"])
    paired = with_previous(positioned, ["stat_group_id"], ["batch_start_date"])
    gaps = paired.withColumn("_gap", F.when(
        F.col("prev_exists"), hours_between(F.col("prev_batch_start_date"), F.col("batch_start_date"))))
    summary = gaps.groupBy("stat_group_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_batches"),
        F.min("batch_start_date").alias("first_start"),
        F.max("batch_start_date").alias("last_start"),
        F.min("_gap").alias("min_gap_h"),
        F.max("_gap").alias("max_gap_h"),
        F.count_if(F.col("_gap") == 0).cast("bigint").alias("n_same_start"),
    )
    medians = lower_median_by_group(gaps, ["stat_group_id"], "_gap", out="median_gap_h")
    return summary.join(medians, "stat_group_id", "left").select(
        "stat_group_id", "n_batches", "first_start", "last_start", "min_gap_h",
        F.col("median_gap_h").cast("double"), "max_gap_h", "n_same_start")


def batch_volume_anomaly(log: DataFrame, facts: DataFrame, lookback: int = 20, min_history: int = 5,
                         threshold: float = 3.0) -> DataFrame:
    """Batches whose fact count departs from the recent batches of their group.

    n = fact rows of the batch (0 if none).  Per group, batches ordered by
    start then id; baseline = lower median of n over the previous
    ``lookback`` batches (at least ``min_history``), MAD = lower median of
    their absolute deviations from it.  Flags |n - baseline| >
    ``threshold`` * max(1, MAD).  Each batch's history is fetched by
    position (at most ``lookback`` values per batch), never by gathering a
    whole group.
    """
    counts = facts.filter(F.col("batch_log_id").isNotNull()).groupBy("batch_log_id").agg(
        F.count(F.lit(1)).alias("_n"))
    per_batch = log.select("batch_log_id", "stat_group_id", "batch_start_date").join(
        counts, "batch_log_id", "left").withColumn("n_rows", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint"))
    positioned = ordered_positions(per_batch, ["stat_group_id", "batch_start_date", "batch_log_id"])
    hist = previous_window(positioned, ["stat_group_id"], "n_rows", lookback, out="_hist")

    def lower_median(arr: Column) -> Column:
        return F.element_at(F.array_sort(arr), F.floor((F.size(arr) - 1) / 2).cast("int") + 1)

    with_base = hist.filter(F.size("_hist") >= min_history).withColumn(
        "baseline", lower_median(F.col("_hist")).cast("double"))
    with_mad = with_base.withColumn(
        "mad", lower_median(F.transform("_hist", lambda x: F.abs(x.cast("double") - F.col("baseline")))))
    flagged = with_mad.filter(
        F.abs(F.col("n_rows") - F.col("baseline")) > F.lit(threshold) * F.greatest(F.lit(1.0), F.col("mad")))
    return flagged.select("batch_log_id", "stat_group_id", "n_rows", "baseline",
                          F.col("mad").cast("double"))


# ------------------------------------------------------- runs and accounts

def execution_run_summary(events: DataFrame, types: DataFrame) -> DataFrame:
    """Runs per (batch type, normalised status): type name, n_runs, n_open,
    average duration of closed runs (seconds) and rows written.

    Status is trimmed and lower-cased.  Runs are aggregated first; only the
    small result meets the type table.
    """
    norm = events.withColumn("status", F.lower(F.trim("status")))
    agg = norm.groupBy("batch_type_id", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_runs"),
        F.count_if(F.col("ended_at").isNull()).cast("bigint").alias("n_open"),
        F.avg(seconds_between(F.col("started_at"), F.col("ended_at"))).alias("avg_duration_s"),
        F.sum("rows_written").cast("bigint").alias("rows_written"),
    )
    return agg.join(types.select("batch_type_id", "type_name"), "batch_type_id", "left").select(
        "batch_type_id", "status", "type_name", "n_runs", "n_open", "avg_duration_s", "rows_written")


def account_consolidation_lag(accounts: DataFrame, log: DataFrame) -> DataFrame:
    """Per statistic, how long account values waited between their atomic batch
    and the batch that consolidated them (activation to activation, hours).

    Rows are first reduced to (statistic, batch, atomic batch) counts, so the
    two joins with the log move one row per distinct triple.
    """
    triples = accounts.groupBy("stat_id", "batch_log_id", "atomic_stat_batch_log_id").agg(
        F.count(F.lit(1)).alias("_n"))
    act = log.select("batch_log_id", "date_activated")
    joined = triples.join(
        act.withColumnRenamed("date_activated", "_d_cons"), "batch_log_id", "left").join(
        act.select(F.col("batch_log_id").alias("atomic_stat_batch_log_id"),
                   F.col("date_activated").alias("_d_atomic")),
        "atomic_stat_batch_log_id", "left")
    lag = hours_between(F.col("_d_atomic"), F.col("_d_cons"))
    with_lag = joined.withColumn("_lag", lag)
    return with_lag.groupBy("stat_id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("batch_log_id") == F.col("atomic_stat_batch_log_id"), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("n_same_batch"),
        F.coalesce(F.sum(F.when(F.col("_lag").isNotNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_lag"),
        (F.sum(F.col("_lag") * F.col("_n")) / F.sum(F.when(F.col("_lag").isNotNull(), F.col("_n"))))
        .cast("double").alias("avg_lag_h"),
        F.max("_lag").alias("max_lag_h"),
    )
