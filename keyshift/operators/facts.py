"""Reports and rewrites over the typed fact tables.

Facts have no enforced key: the same entity, statistic and batch may carry
several values and exact repeats occur.  The current value of a statistic is
the one from its latest activated batch.  Every job here is built from
aggregations that combine on each task before shuffling (so a hot entity or
batch shrinks early) and equi-joins on batch ids.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyshift.functions.tasks import tasks_for
from keyshift.operators.relate import attach_batch
from keyshift.operators.sequence import ordered_positions, with_previous

FACT_KEYS = ["key_element_id", "stat_id", "batch_log_id"]


def duplicate_fact_rows(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: n_rows, n_distinct_rows and n_surplus (exact repeats beyond the first).

    Rows are equal when every column is equal, null equal to null and text
    compared byte for byte.
    """
    parts = []
    for name, df in facts.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
        ).select(F.lit(name).alias("table_name"), "n_rows", "n_distinct_rows",
                 (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_surplus")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_key_conflicts(df: DataFrame) -> DataFrame:
    """(entity, statistic, batch) groups holding two or more distinct values.

    Null batch is its own group and a null value counts as a value.  Output:
    the three keys, n_rows, n_values, min_value, max_value (non-null).
    Two aggregation levels (per value, then per key) instead of a distinct
    count.  Both follow one shuffle by key.
    """
    per_value = df.repartition(tasks_for(df), *FACT_KEYS).groupBy(*FACT_KEYS, "stat_value").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_value.groupBy(*FACT_KEYS).agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_values"),
        F.min("stat_value").alias("min_value"),
        F.max("stat_value").alias("max_value"),
    )
    return per_key.filter(F.col("n_values") >= 2)


def text_value_audit(df: DataFrame, column: str = "stat_value") -> DataFrame:
    """Normal forms shared by two or more distinct raw values.

    Normal form: Unicode NFC, spaces trimmed from both ends, lower case.
    Output: normal_value, n_raw_values, n_rows, n_padded (rows ending in a
    space), n_blank (rows whose normal form is empty).  Rows are reduced to
    distinct raw values before the one Python step (NFC, which Spark lacks),
    so the UDF sees each raw value once per task, not once per row.
    """
    def nfc_values(values: pd.Series) -> pd.Series:
        # Nested so it travels to the Python workers by value.
        import unicodedata as ud
        return values.map(lambda s: None if s is None else ud.normalize("NFC", s))

    nfc = F.pandas_udf(nfc_values, "string")
    raw = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_raw")).agg(
        F.count(F.lit(1)).alias("_n"))
    normal = raw.withColumn("normal_value", F.lower(F.trim(nfc(F.col("_raw")))))
    grouped = normal.groupBy("normal_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_raw_values"),
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_raw").endswith(" "), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("n_padded"),
        F.coalesce(F.sum(F.when(F.length("normal_value") == 0, F.col("_n"))), F.lit(0))
        .cast("bigint").alias("n_blank"),
    )
    return grouped.filter(F.col("n_raw_values") >= 2)


def unpad_text(df: DataFrame, column: str = "stat_value") -> DataFrame:
    """Trailing spaces (U+0020 only) removed from ``column``; all else unchanged.

    An all-space value becomes the empty string and null stays null.
    """
    return df.withColumn(column, F.rtrim(F.col(column)))


def activated_batches(log: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """batch_log_id and date_activated of batches visible (at ``as_of``)."""
    rows = log.filter(F.col("date_activated").isNotNull())
    if as_of is not None:
        rows = rows.filter(F.col("date_activated") <= F.lit(as_of).cast("timestamp_ntz"))
    return rows.select("batch_log_id", "date_activated")


def values_per_batch(facts: DataFrame, log: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """One value per (entity, statistic, activated batch).

    value is the largest non-null value the batch wrote for the pair (null
    if all are null); n_values counts its distinct values, null included.
    Only batches in the log with an activation date (at or before
    ``as_of``) count.  Facts are aggregated before the join, and the join
    is on the batch id, so Spark can broadcast the activated batches or
    split a hot batch adaptively.
    """
    per_value = facts.filter(F.col("batch_log_id").isNotNull()).groupBy(
        *FACT_KEYS, "stat_value").agg(F.count(F.lit(1)).alias("_n"))
    per_batch = per_value.groupBy(*FACT_KEYS).agg(
        F.max("stat_value").alias("stat_value"),
        F.count(F.lit(1)).cast("bigint").alias("n_values"),
    )
    return per_batch.join(activated_batches(log, as_of), on="batch_log_id", how="inner")


def entity_latest_values(facts: DataFrame, log: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Each (entity, statistic)'s value from its latest activated batch.

    Latest by date_activated, ties to the higher batch id.  Output:
    key_element_id, stat_id, batch_log_id, date_activated, stat_value,
    n_values (as in :func:`values_per_batch`).  With ``as_of``, the value as
    it stood then.  The facts are shuffled once, by entity and statistic.
    """
    pair = ["key_element_id", "stat_id"]
    newest_first = Window.partitionBy(*pair).orderBy(F.desc("date_activated"), F.desc("batch_log_id"))
    visible = facts.select(*FACT_KEYS, "stat_value").join(activated_batches(log, as_of), "batch_log_id")
    latest = visible.repartition(tasks_for(facts), *pair).withColumn(
        "_rank", F.rank().over(newest_first)).filter("_rank = 1")
    batch = [*pair, "batch_log_id", "date_activated"]
    return latest.groupBy(*batch, "stat_value").agg(F.count(F.lit(1)).alias("_n")).groupBy(*batch).agg(
        F.max("stat_value").alias("stat_value"), F.count(F.lit(1)).cast("bigint").alias("n_values"))


def entity_profile_pivot(latest: DataFrame, stat_ids: Sequence[int], prefix: str = "s") -> DataFrame:
    """One row per entity with a current value of at least one of ``stat_ids``,
    one column ``<prefix><stat_id>`` per statistic (null where it has none).

    The statistic list is given, so the pivot needs no extra pass to find
    its values.
    """
    ids = [int(s) for s in stat_ids]
    wide = latest.filter(F.col("stat_id").isin(ids)).groupBy("key_element_id").pivot(
        "stat_id", ids).agg(F.first("stat_value"))
    return wide.select("key_element_id", *[F.col(str(s)).alias(f"{prefix}{s}") for s in ids])


def value_changes_between_batches(facts: DataFrame, log: DataFrame) -> DataFrame:
    """Consecutive activated batches of an (entity, statistic) whose values differ.

    One value per activated batch (as in :func:`entity_latest_values`),
    batches ordered by date_activated then id.  null differs from a value;
    two nulls are equal.  The predecessor is found by global position, so
    an (entity, statistic) with very many batches is not one task's work.
    """
    per_batch = values_per_batch(facts, log).select(
        "key_element_id", "stat_id", "batch_log_id", "date_activated", "stat_value")
    group = ["key_element_id", "stat_id"]
    positioned = ordered_positions(per_batch, [*group, "date_activated", "batch_log_id"])
    paired = with_previous(positioned, group, ["batch_log_id", "stat_value"])
    changed = paired.filter(F.col("prev_exists") & ~F.col("stat_value").eqNullSafe(F.col("prev_stat_value")))
    return changed.select(
        "key_element_id", "stat_id",
        F.col("prev_batch_log_id"), "batch_log_id",
        F.col("prev_stat_value").alias("prev_value"), "stat_value",
        (F.col("stat_value") - F.col("prev_stat_value")).cast("decimal(17,2)").alias("delta"),
    )


def batch_fact_counts(log: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Per batch-log row: rows written into each fact table, total and distinct stats.

    ``facts`` maps a value-type tag to its table; counts are ``n_<tag>``.
    Facts are reduced to (batch, statistic) counts before the join with the
    log, and batches that wrote nothing get zeros.
    """
    tags = list(facts)
    parts = [df.filter(F.col("batch_log_id").isNotNull()).select(
        "batch_log_id", "stat_id", F.lit(t).alias("_t")) for t, df in facts.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    per_stat = union.groupBy("batch_log_id", "stat_id").agg(
        *[F.count_if(F.col("_t") == t).alias(f"n_{t}") for t in tags])
    per_batch = per_stat.groupBy("batch_log_id").agg(
        *[F.sum(f"n_{t}").alias(f"n_{t}") for t in tags],
        F.count(F.lit(1)).alias("n_stats"))
    joined = log.select("batch_log_id", "stat_group_id").join(per_batch, "batch_log_id", "left")
    counts = {f"n_{t}": F.coalesce(F.col(f"n_{t}"), F.lit(0)).cast("bigint") for t in tags}
    total = sum((counts[f"n_{t}"] for t in tags), F.lit(0)).cast("bigint")
    return joined.select(
        "batch_log_id", "stat_group_id",
        *[counts[f"n_{t}"].alias(f"n_{t}") for t in sorted(tags)],
        total.alias("n_total"),
        F.coalesce(F.col("n_stats"), F.lit(0)).cast("bigint").alias("n_stats"),
    )


def money_by_batch(facts: DataFrame, log: DataFrame) -> DataFrame:
    """Per (batch, statistic): org and window of the batch, n_rows, n_null,
    total (decimal(26,2)), min and max.  A null batch is its own group with
    null batch attributes.  Aggregated before the join with the log."""
    agg = facts.groupBy("batch_log_id", "stat_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("stat_value").isNull()).cast("bigint").alias("n_null"),
        F.sum("stat_value").cast("decimal(26,2)").alias("total"),
        F.min("stat_value").alias("min_value"),
        F.max("stat_value").alias("max_value"),
    )
    attrs = log.select("batch_log_id", "org_id", "batch_end_date")
    return agg.join(attrs, "batch_log_id", "left").select(
        "batch_log_id", "stat_id", "org_id", "batch_end_date", "n_rows", "n_null", "total",
        "min_value", "max_value")


def stat_group_mismatch(facts: Mapping[str, DataFrame], log: DataFrame,
                        group_width: int = 1000) -> DataFrame:
    """Fact rows whose statistic belongs to another group than their batch.

    A statistic id carries its group (``stat_id div group_width``); a batch
    loads one statistic group.  One row per fact table, batch and statistic
    that disagree: table_name, batch_log_id, stat_id, batch_group_id (the
    batch's group), stat_group_id (the statistic's), n_rows.  Facts whose
    batch is null or not in the log are left to the orphan checks.  Facts
    are counted per (table, batch, statistic) before the join with the log.
    """
    parts = [df.filter(F.col("batch_log_id").isNotNull()).select(
        F.lit(name).alias("table_name"), "batch_log_id", "stat_id") for name, df in facts.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("table_name", "batch_log_id", "stat_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    groups = log.select("batch_log_id", F.col("stat_group_id").alias("batch_group_id"))
    stat_group = F.floor(F.col("stat_id") / F.lit(group_width)).cast("int")
    return counts.join(groups, "batch_log_id", "inner").filter(
        ~F.col("batch_group_id").eqNullSafe(stat_group)).select(
        "table_name", "batch_log_id", "stat_id", "batch_group_id", stat_group.alias("stat_group_id"), "n_rows")


STATES = ["current", "superseded", "pending", "unattributed"]


def with_state(facts: DataFrame, log: DataFrame, state: str = "state") -> DataFrame:
    """Each fact row with its state.

    ``unattributed``: its batch is null or not in the log.  ``pending``: its batch is not
    activated.  ``current``: of the activated batches with rows for the same entity and
    statistic, its batch was activated last (ties to the higher id).  ``superseded``: any
    other row.  The latest batch per entity and statistic comes from an aggregation that
    combines on every task, and is then joined back, so that a frequent pair can be split.
    """
    # Null equals null.  Grouped by the very keys of the join, the latest batches need no second shuffle.
    keys = {f"_{c}_{part}": key for c in ("key_element_id", "stat_id")
            for part, key in (("value", F.coalesce(c, F.lit(0))), ("null", F.col(c).isNull()))}
    known = attach_batch(facts, log.select("batch_log_id", "date_activated", F.lit(True).alias("_known")),
                         ["date_activated", "_known"])
    order = F.struct("date_activated", "batch_log_id")
    latest = facts.select(*FACT_KEYS).join(activated_batches(log), "batch_log_id").groupBy(
        *[key.alias(name) for name, key in keys.items()]).agg(F.max(order).alias("_latest"))
    return known.join(latest, [key == F.col(name) for name, key in keys.items()], "left").select(
        *facts.columns,
        F.when(F.col("_known").isNull(), "unattributed").when(F.col("date_activated").isNull(), "pending")
        .when(order == F.col("_latest"), "current").otherwise("superseded").alias(state))


def current_value_changes(facts: DataFrame, log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Entities' statistics whose current value at ``end`` is new or another than at ``start``.

    The current value at a time comes from the batch activated last by then (ties to the
    higher id): its largest non-null value, or null.  Output: key_element_id, stat_id,
    change (``new``, or ``changed`` where null and a value differ too), batch_log_id and
    stat_value at ``end``.  Both times come from one aggregation, so the facts are shuffled
    once after they met the log.
    """
    pair = ["key_element_id", "stat_id"]
    # Nulls sort lowest, so the greatest row is the latest batch with its largest value.
    row = F.struct("date_activated", "batch_log_id", "stat_value")
    before = F.col("date_activated") <= F.lit(start).cast("timestamp_ntz")
    both = facts.select(*FACT_KEYS, "stat_value").join(activated_batches(log, end), "batch_log_id").groupBy(*pair).agg(
        F.max(F.when(before, row)).alias("old"), F.max(row).alias("new"))
    return both.filter(~F.col("old.stat_value").eqNullSafe(F.col("new.stat_value")) | F.col("old").isNull()).select(
        *pair, F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change"),
        "new.batch_log_id", "new.stat_value")


def run_batch_audit(runs: DataFrame, log: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """External runs that don't agree with the batch they served.

    ``finished_before``: the batch had finished processing before the run started.
    ``rows_disagree``: the run states another number of rows than the batch has facts of
    all types (n_facts, 0 if none).  Runs without a batch, and those where neither holds,
    are left out.  Facts are counted per batch before they meet the runs.
    """
    batches = None
    for df in facts.values():
        part = df.select("batch_log_id")
        batches = part if batches is None else batches.unionByName(part)
    counts = batches.filter("batch_log_id is not null").groupBy("batch_log_id").agg(F.count(F.lit(1)).alias("n_facts"))
    known = runs.filter("batch_log_id is not null").select(
        "execution_event_id", "batch_log_id", "started_at", "rows_written").join(
        log.select("batch_log_id", "processing_end_date"), "batch_log_id", "left").join(counts, "batch_log_id", "left")
    n_facts = F.coalesce("n_facts", F.lit(0))
    audited = known.select(
        "execution_event_id", "batch_log_id", "started_at", "processing_end_date", "rows_written", n_facts.alias("n_facts"),
        F.coalesce(F.col("processing_end_date") < F.col("started_at"), F.lit(False)).alias("finished_before"),
        F.coalesce(F.col("rows_written") != n_facts, F.lit(False)).alias("rows_disagree"))
    return audited.filter("finished_before or rows_disagree")


def month_close_restatements(facts: DataFrame, log: DataFrame) -> DataFrame:
    """How far the values reported at month close were changed by batches activated later.

    A fact belongs to the month in which its batch starts, and a month closes one month after
    its end.  Per entity, statistic and month, the final value is that of the batch activated
    last, and the closed value that of the last one activated before the close (ties go to
    the higher batch id, several values of a batch to the largest).  One row per stat_id and
    month: n_values (entities), n_late (those without a closed value's batch), n_restated
    (the others whose values differ), closed_total and final_total.
    """
    start, activated = F.col("batch_start_date"), F.col("date_activated")
    month = F.trunc(start, "month")
    value = F.struct("date_activated", "batch_log_id", "stat_value")
    in_time = activated < F.add_months(month, 2).cast("timestamp_ntz")
    per_entity = attach_batch(facts, log, ["batch_start_date", "date_activated"]).filter(activated.isNotNull()).groupBy(
        "key_element_id", "stat_id", month.alias("month")).agg(
        F.max(value).alias("final"), F.max(F.when(in_time, value)).alias("closed"))
    final, closed = F.col("final.stat_value"), F.col("closed.stat_value")
    return per_entity.groupBy("stat_id", "month").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_if(F.col("closed").isNull()).alias("n_late"),
        F.count_if(F.col("closed").isNotNull() & ~closed.eqNullSafe(final)).alias("n_restated"),
        F.sum(closed).alias("closed_total"), F.sum(final).alias("final_total"))


def statistic_drift(facts: Mapping[str, DataFrame], log: DataFrame) -> DataFrame:
    """Statistics whose values are distributed differently than in the quarter before.

    Values count for the quarter in which their batch starts; nulls and unknown batches don't
    count.  One row per value_type (the key in ``facts``), stat_id and quarter that follows
    one with values: n_prev, n_values, distance (Kolmogorov-Smirnov: the largest difference
    between the shares of values up to any number) and shifted (the distance is significant
    at the 1% level).
    """
    parts = [_drift(df, log).select(F.lit(name).alias("value_type"), "*") for name, df in facts.items()]
    return reduce(DataFrame.unionByName, parts)


def _drift(facts: DataFrame, log: DataFrame) -> DataFrame:
    value, pair = F.col("stat_value"), ["stat_id", "quarter"]
    known = facts.select("stat_id", "stat_value", "batch_log_id").filter(value.isNotNull() & F.col("batch_log_id").isNotNull())
    counts = attach_batch(known, log, ["batch_start_date"]).filter("batch_start_date is not null").groupBy(
        "stat_id", F.trunc("batch_start_date", "quarter").alias("quarter"), "stat_value").agg(F.count(F.lit(1)).alias("n"))
    # One row per statistic and quarter: how many values it and its neighbours have, and where
    # the statistic's values are cut into ranges.  Where the cuts lie doesn't change the result.
    by_quarter = Window.partitionBy("stat_id").orderBy(F.year("quarter") * 4 + F.quarter("quarter"))
    near = {name: F.sum("size").over(by_quarter.rangeBetween(step, step)) for name, step in (("earlier", -1), ("later", 1))}
    cuts = counts.groupBy("stat_id").agg(F.percentile_approx(value, [i / 64 for i in range(1, 64)], 1_000).alias("cuts"))
    sizes = counts.groupBy(*pair).agg(F.sum("n").alias("size")).withColumns(near).join(cuts, "stat_id")
    # Ranges are dealt to tasks by their number of rows, so that a statistic with most values is
    # shared by many tasks.  Rows are doubled, once for their quarter and once for the next, only then.
    dealt = counts.join(sizes.hint("shuffle_hash"), pair).withColumn(
        "range", F.size(F.filter("cuts", lambda cut: cut < value))).drop("cuts").repartition(tasks_for(facts), "stat_id", "range")
    zero = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct("quarter", F.col("n").alias("now"), zero.alias("before"), F.col("size").alias("n_values"), F.col("earlier").alias("n_prev")),
        F.struct(F.add_months("quarter", 3).alias("quarter"), zero.alias("now"), F.col("n").alias("before"),
                 F.col("later").alias("n_values"), F.col("size").alias("n_prev")))
    rows = dealt.select("stat_id", "stat_value", "range", F.inline(sides)).filter("n_values is not null and n_prev is not null")

    def gap(window: Window) -> Column:
        now, before = (F.coalesce(F.sum(side).over(window), F.lit(0)) for side in ("now", "before"))
        return now / F.col("n_values") - before / F.col("n_prev")

    within = Window.partitionBy(*pair, "range").orderBy("stat_value")
    ranges = rows.withColumn("gap", gap(within)).groupBy(*pair, "range", "n_prev", "n_values").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"), F.max("gap").alias("high"), F.min("gap").alias("low"))
    # At most 64 ranges per statistic and quarter.
    earlier = Window.partitionBy(*pair).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("start")
    distance = F.max(F.greatest(F.abs(start + F.col("high")), F.abs(start + F.col("low"))))
    n, m = F.col("n_prev"), F.col("n_values")
    return ranges.withColumn("start", gap(earlier)).groupBy(*pair, "n_prev", "n_values").agg(distance.alias("distance")).withColumn(
        "shifted", F.col("distance") > 1.63 * F.sqrt((n + m) / (n.cast("double") * m)))
