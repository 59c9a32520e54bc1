"""Relations between store tables: batch attributes on facts, high-water
marks, the typed-fact union and before/after reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.functions.columns import INTEGER_TYPES, integer_type_name, type_width
from keyshift.operators.fingerprint import differing_buckets, row_hash


def attach_batch(facts: DataFrame, log: DataFrame, columns=("org_id", "batch_end_date"),
                 on: str = "batch_log_id", null_spread: int = 1024) -> DataFrame:
    """Each fact row plus the given batch-log columns; facts with a null or
    unknown batch are kept with nulls.

    One scan of the facts.  The join key is one struct (batch id, salt), so
    the optimizer cannot drop the salt from the shuffle key: the salt is 0
    for rows with a batch id, and for rows without one a hash of the row
    spread over ``null_spread`` values, so under a sort-merge join the
    null-batch rows (which never match) are spread over many partitions
    instead of all hashing to the partition of the null key.  Spark picks
    broadcast or sort-merge from the batch log's size, and adaptive
    execution splits a batch that holds a large share of the facts.
    """
    cols = list(columns)
    salt = F.when(F.col(on).isNull(), F.pmod(F.xxhash64(*facts.columns), F.lit(null_spread)) + 1) \
        .otherwise(F.lit(0)).cast("int")
    keyed = facts.withColumn("_batch_key", F.struct(F.col(on).cast("bigint").alias("id"), salt.alias("salt")))
    attrs = log.filter(F.col(on).isNotNull()).select(
        F.struct(F.col(on).cast("bigint").alias("id"), F.lit(0).alias("salt")).alias("_batch_key"), *cols)
    joined = keyed.join(attrs, on="_batch_key", how="left")
    return joined.select(*facts.columns, *cols)


def group_high_water(marks: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Each group's latest mark activated at or before ``as_of`` (no limit if None).

    Marks with a null activation date are ignored; ties on the date go to
    the higher ``stat_group_max_batch_id`` (then the higher batch id).  An
    aggregation (``max_by``), so a group with many marks is combined on
    every task before the shuffle.
    """
    rows = marks.filter(F.col("date_activated").isNotNull())
    if as_of is not None:
        rows = rows.filter(F.col("date_activated") <= F.lit(as_of).cast("timestamp_ntz"))
    best = rows.groupBy("stat_group_id").agg(F.max_by(
        F.struct("stat_group_max_batch_id", "max_batch_log_id", "date_activated"),
        F.struct("date_activated", "stat_group_max_batch_id", "max_batch_log_id"),
    ).alias("_m"))
    return best.select("stat_group_id", "_m.stat_group_max_batch_id", "_m.max_batch_log_id",
                       "_m.date_activated")


def union_typed(tables: Mapping[str, DataFrame],
                key_columns=("partition_id", "key_element_id", "stat_id", "batch_log_id")) -> DataFrame:
    """The typed fact tables as one, tagged with ``value_type``.

    ``tables`` maps a value-type tag (``bigint``, ``decimal1602``...) to its
    table.  Each type keeps its own ``value_<tag>`` column, so nothing is
    converted; the other value columns are null.
    """
    tags = sorted(tables)
    value_types = {t: tables[t].schema["stat_value"].dataType for t in tags}
    value_cols = [f"value_{t}" for t in tags]
    parts = []
    for t in tags:
        parts.append(tables[t].select(
            F.lit(t).alias("value_type"), *key_columns,
            *[(F.col("stat_value") if u == t else F.lit(None).cast(value_types[u])).alias(f"value_{u}")
              for u in tags]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("value_type", *key_columns, *value_cols)


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    try:
        return INTEGER_TYPES[integer_type_name(a if type_width(a) >= type_width(b) else b)]
    except TypeError:
        raise TypeError(f"cannot compare {a.simpleString()} with {b.simpleString()}") from None


def reconcile(before: DataFrame, after: DataFrame, buckets: int = 1024) -> DataFrame:
    """Rows on only one side, as multisets: ``side`` plus the row, once per surplus copy.

    Integer columns whose widths differ are compared at the wider type, and null equals
    null.  Both sides are first compared by the fingerprints of ``buckets`` parts, which
    shuffles no rows: equal tables end there.  Only rows of parts that differ are then
    counted, +1 and -1 per side, and each balance is expanded back into that many rows.
    Both tables are read more than once, so they should be stored.  Empty output means
    nothing was lost or changed.
    """
    cols = before.columns
    if sorted(cols) != sorted(after.columns):
        raise ValueError(f"column sets differ: {before.columns} vs {after.columns}")
    bt = {f.name: f.dataType for f in before.schema.fields}
    at = {f.name: f.dataType for f in after.schema.fields}
    target = {c: _wider(bt[c], at[c]) for c in cols}
    b, a = (df.select(*[F.col(c).cast(target[c]).alias(c) for c in cols]) for df in (before, after))
    differing = differing_buckets(b, a, buckets)
    b, a = (df.filter(F.pmod(row_hash(df), F.lit(buckets)).isin(differing)).withColumn("_d", F.lit(sign))
            for df, sign in ((b, 1), (a, -1)))
    bal = b.unionByName(a).groupBy(*cols).agg(F.sum("_d").alias("_bal")).filter(F.col("_bal") != 0)
    return bal.select(
        F.when(F.col("_bal") > 0, F.lit("before")).otherwise(F.lit("after")).alias("side"),
        *cols, F.explode(F.sequence(F.lit(1), F.abs(F.col("_bal")))).alias("_copy"),
    ).drop("_copy")
