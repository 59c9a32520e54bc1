"""Row fingerprints, the comparisons built on them, and profiles that read their table once."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from keyshift.operators.fingerprint import added, fingerprint_of
from keyshift.operators.profile import prefix_density
from keyshift.operators.relate import reconcile

SCHEMA = "id bigint, place int, name string, value double"
ROWS = [(1, None, "a", 1.0), (1, None, "a", 1.0), (None, 1, "a", 2.0), (2, 3, None, None), (2, 3, "", None)]


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_fingerprints_tell_multisets_apart(spark):
    whole = fingerprint_of(spark.createDataFrame(ROWS, SCHEMA))
    shuffled = spark.createDataFrame(random.sample(ROWS, len(ROWS)), SCHEMA).repartition(3)
    assert fingerprint_of(shuffled.select("value", "name", F.col("place").cast("bigint"), "id")) == whole
    assert added(*(fingerprint_of(spark.createDataFrame([r], SCHEMA)) for r in ROWS)) == whole
    others = [ROWS[1:], [*ROWS, ROWS[0]], [*ROWS[1:], ROWS[2]], [(None, 1, "a", 1.0), *ROWS[1:]],
              [*ROWS[:3], (2, 3, "", None), (2, 3, "", None)]]
    assert all(fingerprint_of(spark.createDataFrame(rows, SCHEMA)) != whole for rows in others)
    assert set(fingerprint_of(spark.createDataFrame([], SCHEMA))) == {0}


def test_reconcile_counts_only_what_differs(spark, scratch):
    spark.range(5_000).selectExpr("id % 1000 as id", "cast(id % 7 as int) as n").write.parquet(f"{scratch}/a")
    before = spark.read.parquet(f"{scratch}/a")
    same = reconcile(before, before.withColumn("n", F.col("n").cast("bigint")))
    assert same.count() == 0 and "Scan parquet" not in same._jdf.queryExecution().optimizedPlan().toString()
    after = before.filter("id <> 17").union(spark.createDataFrame([(17, 1), (17, None)], "id bigint, n int"))
    got = {(r["side"], r["id"], r["n"]) for r in reconcile(before, after).collect()}
    assert got == {("after", 17, None), *(("before", 17, n) for n in (0, 2, 3, 6))}


def test_density_reads_and_groups_its_rows_once(spark):
    df = spark.createDataFrame([(1, 1, 1), (1, 1, 2), (1, None, 2), (2, None, 2), (2, None, 2)], "a int, b int, c int")
    profile = prefix_density(df, ["a", "b", "c"])
    assert [tuple(r)[:3] for r in profile.collect()] == [("a", 5, 2), ("a,b", 5, 3), ("a,b,c", 5, 4)]
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and _shuffles(prefix_density(df, ["a", "b", "c"])) == 3
    empty = prefix_density(df.limit(0), ["a", "b"]).collect()
    assert [tuple(r) for r in empty] == [("a", 0, 0, None), ("a,b", 0, 0, None)]
