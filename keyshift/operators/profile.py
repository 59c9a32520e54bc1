"""Column profiles: densities, equal-depth histograms, counts and skew reports.

These replace a database's statistics objects with DataFrames a team can
read.  Exact modes are aggregations with map-side combining; approximate
modes use Spark's sketches (HyperLogLog++, the quantile summary).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyshift.functions.columns import modulus_partition
from keyshift.functions.tasks import tasks_for
from keyshift.operators.sequence import ordered_positions


def prefix_density(df: DataFrame, columns: Sequence[str], approx: bool = False,
                   lg_config_k: int = 14) -> DataFrame:
    """For each leading prefix of ``columns``: prefix, n_rows, n_distinct, density.

    A null is a value equal to other nulls.  density = 1 / n_distinct, null
    on an empty table.  Exact mode groups by all columns and then derives each
    shorter prefix from the groups of the longer one, so rows are read and
    shuffled once and every further step has fewer rows.  Each step deals them to as
    many tasks as the table's rows need.  Approximate
    mode sketches a hash of each prefix tuple (DataSketches HLL, exact while
    small, standard error 1.04 / sqrt(2^lg_config_k) beyond) in one pass.
    """
    columns = list(columns)
    names = [",".join(columns[: i + 1]) for i in range(len(columns))]
    if approx:
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for i in range(len(columns)):
            tuple_hash = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null"))
                                      for c in columns[: i + 1]])
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(tuple_hash, lg_config_k)).alias(f"d{i}"))
        one = df.agg(*aggs)
    else:
        tasks = tasks_for(df)
        level = df.repartition(tasks, *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows"))
        known: list[str] = []
        for i in range(len(columns) - 1, -1, -1):
            sums = [F.sum(c).alias(c) for c in ["n_rows", *known]]
            # One row per tuple of i + 1 columns comes in, one per tuple of i goes out.
            if i > 1:  # a single column may have few values, whose rows are better added up before the shuffle
                level = level.repartition(tasks, *columns[:i])
            level = level.groupBy(*columns[:i]).agg(F.count(F.lit(1)).alias(f"d{i}"), *sums)
            known.append(f"d{i}")
        one = level.select(*[F.coalesce(c, F.lit(0)).alias(c) for c in ["n_rows", *known]])
    rows = F.array(*[F.struct(F.lit(n).alias("prefix"), F.col(f"d{i}").cast("bigint").alias("n_distinct"))
                     for i, n in enumerate(names)])
    out = one.select(F.col("n_rows").cast("bigint").alias("n_rows"), F.inline(rows))
    return out.select(
        "prefix", "n_rows", "n_distinct",
        F.when(F.col("n_rows") > 0, F.lit(1.0) / F.col("n_distinct")).cast("double").alias("density"),
    )


def column_histogram(df: DataFrame, column: str, steps: int = 200, approx: bool = False,
                     accuracy: int = 10000) -> DataFrame:
    """Equal-depth histogram: step, upper_bound, n_rows, n_distinct.

    With N non-null rows and c(v) the non-null rows at or below v, value v
    falls in step ``ceil(c(v) * steps / N)``.  Nulls form step 0 with a null
    bound.  Values are counted per distinct value first, and the running
    count over the sorted distinct values is computed without gathering
    them in one task.

    ``approx=True`` suits columns with very many distinct values: the step
    bounds are the column's approximate quantiles (one mergeable summary,
    rank error ``N / accuracy``), each row goes to the first step whose
    bound is at or above it, and ``n_distinct`` is a DataSketches HLL estimate
    (exact while a step holds few values).
    Steps whose bounds coincide merge, so fewer than ``steps`` may appear.
    """
    if approx:
        return _approx_histogram(df, column, steps, accuracy)
    counts = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    nulls = counts.filter(F.col("_v").isNull()).select(
        F.lit(0).alias("step"), F.lit(None).cast(df.schema[column].dataType).alias("upper_bound"),
        F.col("_n").cast("bigint").alias("n_rows"), F.lit(1).cast("bigint").alias("n_distinct"))
    values = counts.filter(F.col("_v").isNotNull())
    running = ordered_positions(values, ["_v"], weight="_n", pos="_cum", total="_nonnull")
    stepped = running.withColumn(
        "step", F.ceil(F.col("_cum") * F.lit(steps) / F.col("_nonnull")).cast("int"))
    hist = stepped.groupBy("step").agg(
        F.max("_v").alias("upper_bound"),
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    )
    return hist.unionByName(nulls)


def _approx_histogram(df: DataFrame, column: str, steps: int, accuracy: int) -> DataFrame:
    dtype = df.schema[column].dataType
    probs = [i / steps for i in range(1, steps + 1)]
    # One row holding ``steps`` bounds: a list the size of the step count.
    row = df.agg(F.percentile_approx(F.col(column), probs, accuracy).alias("b")).first()
    nulls = df.filter(F.col(column).isNull()).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")) \
        .filter(F.col("n_rows") > 0).select(
            F.lit(0).alias("step"), F.lit(None).cast(dtype).alias("upper_bound"), "n_rows",
            F.lit(1).cast("bigint").alias("n_distinct"))
    if row is None or row["b"] is None:
        return nulls
    bounds = F.array(*[F.lit(b).cast(dtype) for b in row["b"]])
    # Step = 1 + number of bounds strictly below the value, capped at steps.
    step = F.least(F.size(F.filter(bounds, lambda b: b < F.col(column))) + 1, F.lit(steps)).cast("int")
    hist = df.filter(F.col(column).isNotNull()).groupBy(step.alias("step")).agg(
        F.max(column).alias("upper_bound"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), 14)).cast("bigint").alias("n_distinct"),
    )
    return hist.unionByName(nulls)


def stats_by_batch(facts: Mapping[str, DataFrame], batch_ids=None) -> DataFrame:
    """value_type, batch_log_id, stat_id, n_rows over every typed fact table.

    ``facts`` maps a value-type tag to its table.  The tables are projected
    to the two keys, unioned, and counted in one aggregation.  ``batch_ids``
    (a list, or a DataFrame whose first column holds ids) limits the report
    to those batches; the filter reaches each table's scan.
    """
    parts = []
    for vt, df in facts.items():
        if batch_ids is not None:
            df = _only_batches(df, batch_ids)
        parts.append(df.select(F.lit(vt).alias("value_type"), "batch_log_id", "stat_id"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("value_type", "batch_log_id", "stat_id").agg(
        F.count(F.lit(1)).alias("n_rows"))


def _only_batches(df: DataFrame, batch_ids) -> DataFrame:
    if isinstance(batch_ids, DataFrame):
        ids = batch_ids.select(F.col(batch_ids.columns[0]).alias("batch_log_id")).filter(
            F.col("batch_log_id").isNotNull())
        return df.join(ids, "batch_log_id", "left_semi")
    return df.filter(F.col("batch_log_id").isin([b for b in batch_ids if b is not None]))


def hot_entities_topk(facts: Mapping[str, DataFrame], k: int = 10,
                      key: str = "key_element_id") -> DataFrame:
    """Per table, the k entities with most rows: table_name, rank, key, n_rows, share.

    Ties go to the smaller key.  The rank filter lets Spark cut each
    partition to its own top k before the shuffle (window group limit).
    """
    parts = [df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
             .withColumn("table_name", F.lit(t)) for t, df in facts.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    w = Window.partitionBy("table_name").orderBy(F.desc("n_rows"), F.asc(key))
    top = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    totals = counts.groupBy("table_name").agg(F.sum("n_rows").alias("_total"))
    return top.join(totals, on="table_name").select(
        "table_name", F.col("rank").cast("int").alias("rank"), key,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") / F.col("_total")).cast("double").alias("share"),
    )


def partition_skew(df: DataFrame, key: str = "key_element_id", n: int = 256) -> DataFrame:
    """Rows per ``key mod n`` partition: partition, n_rows, n_entities, share,
    top_entity (most rows; ties to the smaller key), top_entity_rows."""
    per_entity = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "partition", modulus_partition(F.col(key), n))
    per_part = per_entity.groupBy("partition").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_entities"),
        F.max_by(F.struct(F.col(key).alias("k"), F.col("_n").alias("n")),
                 F.struct(F.col("_n"), -F.col(key))).alias("_top"),
    )
    # At most n rows: the share's denominator is a window over all of them.
    return per_part.select(
        "partition", "n_rows", "n_entities",
        (F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).cast("double").alias("share"),
        F.col("_top.k").cast("bigint").alias("top_entity"),
        F.col("_top.n").cast("bigint").alias("top_entity_rows"),
    )


def stat_value_summary(df: DataFrame) -> DataFrame:
    """Per stat_id: n_rows, n_null, n_entities, n_batches, min_value, max_value, total.

    Distinct entities and batches are counted from per-(stat, entity) and
    per-(stat, batch) pre-aggregates, so the hot entity collapses to one row
    per task before any shuffle.
    """
    base = df.groupBy("stat_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("stat_value").isNull()).cast("bigint").alias("n_null"),
        F.min("stat_value").alias("min_value"),
        F.max("stat_value").alias("max_value"),
        F.sum("stat_value").cast("decimal(26,2)").alias("total"),
    )
    entities = df.groupBy("stat_id", "key_element_id").agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy("stat_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_entities"))
    batches = df.filter(F.col("batch_log_id").isNotNull()) \
        .groupBy("stat_id", "batch_log_id").agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy("stat_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_batches"))
    return base.join(entities, "stat_id", "left").join(batches, "stat_id", "left").select(
        "stat_id", "n_rows", "n_null", "n_entities",
        F.coalesce("n_batches", F.lit(0)).cast("bigint").alias("n_batches"),
        "min_value", "max_value", "total")


def value_quantiles_approx(df: DataFrame, group: str = "stat_id", value: str = "stat_value",
                           probs: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
                           accuracy: int = 1000) -> DataFrame:
    """Per group: n_values and approximate quantiles ``q01``... of non-null values.

    The quantile summary is mergeable, so each task summarises its rows and
    only summaries cross the shuffle.  Rank error is at most
    ``n_values / accuracy``: 0.1% by default, a tenth of a 1% tolerance,
    with summaries small enough for thousands of groups per task.
    """
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    v = F.col(value).cast("double")
    agg = df.groupBy(group).agg(
        F.count(F.col(value)).cast("bigint").alias("n_values"),
        F.percentile_approx(v, list(probs), accuracy).alias("_q"),
    )
    return agg.select(group, "n_values",
                      *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def distinct_entities_approx(facts: Mapping[str, DataFrame], lg_config_k: int = 14,
                             key: str = "key_element_id") -> DataFrame:
    """Per stat_id over all fact tables: n_rows and n_entities_approx.

    One pass with a DataSketches HLL sketch per statistic (mergeable, so
    each task sketches its rows and only sketches cross the shuffle).  While
    a statistic has few entities the sketch keeps their hash coupons, so
    small counts come out exact; from there on the standard error is
    1.04 / sqrt(2^lg_config_k), 0.8% at the default 14 (at most 16 KB per
    statistic and task).
    """
    parts = [df.select("stat_id", key) for df in facts.values()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("stat_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).cast("bigint").alias("n_entities_approx"),
    )


def partition_id_audit(facts: Mapping[str, DataFrame], key: str = "key_element_id",
                       partition_col: str = "partition_id", n: int = 256) -> DataFrame:
    """Rows whose stored partition id disagrees with ``key mod n`` (non-negative).

    One row per table, entity and stored partition id: table_name, key,
    partition_id, expected_partition_id, n_rows.  A filter then a grouped
    count, combined on every task.
    """
    parts = []
    for name, df in facts.items():
        expected = modulus_partition(F.col(key), n)
        bad = df.filter(~F.col(partition_col).eqNullSafe(expected)).groupBy(key, partition_col).agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        parts.append(bad.select(F.lit(name).alias("table_name"), key, partition_col,
                                modulus_partition(F.col(key), n).alias("expected_partition_id"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
