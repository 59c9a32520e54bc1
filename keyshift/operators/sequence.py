"""Ordered operations that stay parallel when one group holds most rows.

A window ``partitionBy(group).orderBy(...)`` sends each group to one task,
so a group holding a third of the table becomes one task holding a third of
the table.  These helpers instead give every row its global position in a
total order (range-partitioned sort, then per-partition offsets from a table
with one row per partition), and express "previous row in the group" or
"k-th value of the group" as equi-joins on that position.  A position is
unique, so those joins spread evenly whatever the group sizes.

The order columns passed to :func:`ordered_positions` must form a total
order (end them with a unique column).  The range-partitioned, numbered rows
are checkpointed before they are used twice (for the per-partition totals
and for the rows themselves): a shuffle delivers rows in varying order, so a
second evaluation, or the recomputation of a lost partition, could sample
other range boundaries and number the rows differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.session import scratch_root

_LOW_BITS = (1 << 33) - 1


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def ordered_positions(df: DataFrame, order: Sequence[Column | str], weight: str | None = None,
                      pos: str = "_pos", total: str | None = None) -> DataFrame:
    """Add the inclusive running total of ``weight`` (1 per row by default) in ``order``.

    With no weight, ``pos`` is the row's 1-based position in the total order.
    ``total`` optionally names a column with the grand total.  Weights must
    not be negative.  Cost: one range shuffle of ``df`` plus an aggregate and
    a broadcast of one row per partition.
    """
    sorted_df = (
        df.repartitionByRange(_partitions(df), *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
    )
    if weight is None:
        # Rows reach this projection in sorted order; the id's low bits
        # count rows within the partition.
        local = sorted_df.withColumn(
            "_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)
        )
    else:
        # Defined here so it travels to the Python workers by value.
        def _local_cumsum(batches):
            run = 0
            for pdf in batches:
                cs = pdf["_w"].cumsum() + run
                if len(cs):
                    run = int(cs.iloc[-1])
                pdf["_local"] = cs.astype("int64")
                yield pdf

        with_w = sorted_df.withColumn("_w", F.col(weight).cast("bigint"))
        schema = T.StructType(with_w.schema.fields + [T.StructField("_local", T.LongType())])
        local = with_w.mapInPandas(_local_cumsum, schema).drop("_w")
    # Materialise once in the shared checkpoint folder; both uses below
    # then see the same partitions and numbers.
    scratch_root(df.sparkSession)
    local = local.checkpoint(eager=True)
    per_part = local.groupBy("_part").agg(F.max("_local").alias("_ptotal"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_ptotal").over(before), F.lit(0)).alias("_offset"),
        F.sum("_ptotal").over(Window.partitionBy()).alias("_grand"),
    )
    # One row per shuffle partition: a proven, small broadcast.
    out = local.join(F.broadcast(offsets), on="_part").withColumn(
        pos, (F.col("_offset") + F.col("_local")).cast("bigint"))
    if total:
        out = out.withColumn(total, F.col("_grand").cast("bigint"))
    return out.drop("_part", "_local", "_offset", "_grand", "_ptotal")


def _same_group(group: Sequence[str], prefix: str) -> Column:
    cond = F.lit(True)
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"{prefix}{g}"))
    return cond


def with_previous(positioned: DataFrame, group: Sequence[str], columns: Sequence[str],
                  pos: str = "_pos", prefix: str = "prev_", offset: int = 1) -> DataFrame:
    """Add ``prev_<c>``: ``c`` of the row ``offset`` places earlier in the same group.

    ``positioned`` must come from :func:`ordered_positions` ordered by the
    group columns first.  Rows with no such predecessor get nulls, and a
    boolean ``<prefix>exists`` column tells them apart from null values.
    """
    gp = "_g_"
    prev = positioned.select(
        (F.col(pos) + F.lit(offset)).alias(pos),
        *[F.col(g).alias(f"{gp}{g}") for g in group],
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    joined = positioned.join(prev, on=pos, how="left")
    same = F.coalesce(_same_group(group, gp), F.lit(False))
    return joined.withColumns({
        **{f"{prefix}{c}": F.when(same, F.col(f"{prefix}{c}")) for c in columns},
        f"{prefix}exists": same,
    }).drop(*[f"{gp}{g}" for g in group])


def with_next(positioned: DataFrame, group: Sequence[str], columns: Sequence[str],
              pos: str = "_pos", prefix: str = "next_") -> DataFrame:
    """Add ``next_<c>`` from the following row of the same group (see :func:`with_previous`)."""
    return with_previous(positioned, group, columns, pos=pos, prefix=prefix, offset=-1)


def previous_window(positioned: DataFrame, group: Sequence[str], column: str, k: int,
                    pos: str = "_pos", out: str = "_window") -> DataFrame:
    """Add ``out``: array of ``column`` over the up-to-``k`` previous rows of the group.

    Each row asks for positions ``pos-1 .. pos-k`` (k small and fixed), one
    equi-join on position answers, and the matches are regrouped per row.
    Every regrouped set holds at most ``k`` values.
    """
    asks = positioned.select(
        F.col(pos).alias("_self"),
        *[F.col(g).alias(f"_ask_{g}") for g in group],
        F.explode(F.sequence(F.lit(1), F.lit(k))).alias("_back"),
    ).withColumn(pos, F.col("_self") - F.col("_back"))
    gp = "_ask_"
    answers = positioned.select(pos, *group, F.col(column).alias("_val"))
    matched = asks.join(answers, on=pos, how="inner").filter(_same_group(group, gp))
    windows = matched.groupBy("_self").agg(
        F.collect_list(F.struct(F.col("_back"), F.col("_val"))).alias("_pairs"))
    windows = windows.select(
        F.col("_self").alias(pos),
        F.transform(F.array_sort("_pairs"), lambda s: s["_val"]).alias(out),
    )
    return positioned.join(windows, on=pos, how="left").withColumn(
        out, F.coalesce(F.col(out), F.array().cast(T.ArrayType(positioned.schema[column].dataType))))


def lower_median_by_group(df: DataFrame, group: Sequence[str], value: str,
                          out: str = "median") -> DataFrame:
    """Per group, the lower median of non-null ``value``: element ``(n-1)//2`` in ascending order.

    Groups whose values are all null are left out.  No group is gathered in
    one task: values are ranked globally and the median is fetched by
    position.
    """
    vals = df.filter(F.col(value).isNotNull()).select(*group, value)
    positioned = ordered_positions(vals, [*group, value])
    targets = positioned.groupBy(*group).agg(
        (F.min("_pos") + F.floor((F.count(F.lit(1)) - 1) / 2)).cast("bigint").alias("_pos"))
    picked = positioned.select("_pos", F.col(value).alias(out))
    return targets.join(picked, on="_pos", how="inner").drop("_pos")
