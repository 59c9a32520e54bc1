"""Rules the SQL comparisons cannot show: failures that must stop a job and
leave data untouched, round trips, and the written layouts themselves.

Inputs are small tables built here, with nulls, repeats and boundary values.
"""

from __future__ import annotations

import glob
import os
from datetime import datetime
from decimal import Decimal
from random import Random

import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyshift.operators import facts, graph, relate
from keyshift.operators.keys import append_unique, check_primary_key, check_unique
from keyshift.operators.lookups import entity_lookup
from keyshift.operators.migrate import NarrowingError, enforce_not_null, narrow_columns, widen_columns
from keyshift.operators.profile import column_histogram, prefix_density, stats_by_batch
from keyshift.operators.relate import reconcile
from keyshift.sources.layout import (
    write_clustered,
    write_clustered_distinct,
    write_covering,
    write_modulus_partitioned,
)
from keyshift.sources.widened import SchemaNarrowerThanFiles, read_widened

FACTS = "partition_id int, key_element_id bigint, stat_id int, stat_value decimal(16,2), batch_log_id bigint"


def _facts(spark):
    rows = [
        (255, -1, 4400, 1.00, 1),
        (0, 0, 4400, None, 1),
        (0, 256, 4401, 2.50, None),
        (0, 256, 4401, 2.50, None),      # exact repeat, null batch
        (1, 7000000000001, 4400, -3.25, 40000),
        (7, 7000000000001, 4400, 9.99, 40000),  # stored partition id disagrees
        (2, 2, 4402, 0.00, 32767),
    ]
    return spark.createDataFrame([(p, k, s, None if v is None else Decimal(str(v)), b)
                                  for p, k, s, v, b in rows], FACTS)


# ------------------------------------------------------------------ casts

@pytest.mark.parametrize("ansi", ["true", "false"])
def test_narrowing_fails_instead_of_wrapping(spark, scratch, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        out = os.path.join(scratch, "narrow")
        with pytest.raises(Exception, match="batch_log_id"):
            narrow_columns(_facts(spark), {"batch_log_id": "smallint"}).write.parquet(out)
        assert not glob.glob(os.path.join(out, "*.parquet"))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_widening_refuses_a_narrower_target(spark):
    with pytest.raises(NarrowingError):
        widen_columns(_facts(spark), {"batch_log_id": "int"})


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-32768, 32767)), min_size=0, max_size=30))
def test_widen_then_narrow_is_identity(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v smallint")
    trip = narrow_columns(widen_columns(df, {"v": "bigint"}), {"v": "smallint"})
    assert trip.schema == df.schema
    assert reconcile(df, trip).isEmpty()


def test_not_null_rule_fails_the_write(spark, scratch):
    out = os.path.join(scratch, "required")
    with pytest.raises(Exception, match="batch_log_id"):
        enforce_not_null(_facts(spark), ["batch_log_id"]).write.parquet(out)
    assert not glob.glob(os.path.join(out, "*.parquet"))


# ------------------------------------------------------------------- keys

def test_primary_key_reports_nulls_and_repeats(spark):
    got = {(r.key_element_id, r.batch_log_id): (r.n_rows, r.reason)
           for r in check_primary_key(_facts(spark), ["key_element_id", "stat_id", "batch_log_id"]).collect()}
    assert got == {(256, None): (2, "null_key"), (7000000000001, 40000): (2, "duplicate")}


def test_unique_key_treats_nulls_as_equal(spark):
    got = {(r.key_element_id, r.batch_log_id, r.n_rows)
           for r in check_unique(_facts(spark), ["key_element_id", "stat_id", "batch_log_id"]).collect()}
    assert got == {(256, None, 2), (7000000000001, 40000, 2)}


def test_refused_append_changes_nothing(spark, scratch):
    table = os.path.join(scratch, "log")
    spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string").write.parquet(table)
    before = sorted(spark.read.parquet(table).collect())
    clash = spark.createDataFrame([(3, "c"), (2, "again")], "id bigint, v string")
    result = append_unique(clash, table, ["id"], os.path.join(scratch, "staging1"))
    assert not result.appended
    assert [(r.id, r.reason) for r in result.clashes.collect()] == [(2, "exists")]
    assert sorted(spark.read.parquet(table).collect()) == before
    repeated = spark.createDataFrame([(4, "d"), (4, "d")], "id bigint, v string")
    again = append_unique(repeated, table, ["id"], os.path.join(scratch, "staging2"))
    assert not again.appended and sorted(spark.read.parquet(table).collect()) == before
    fine = spark.createDataFrame([(5, "e")], "id bigint, v string")
    assert append_unique(fine, table, ["id"], os.path.join(scratch, "staging3")).appended
    assert spark.read.parquet(table).count() == 3


# --------------------------------------------------------------- reading

def test_read_widened_keeps_large_ids_and_refuses_narrow_schema(spark, scratch):
    small = os.path.join(scratch, "before")
    large = os.path.join(scratch, "after")
    spark.createDataFrame([(1, 10), (32767, None)], "id smallint, v int").write.parquet(small)
    spark.createDataFrame([(40000, 20)], "id bigint, v int").write.parquet(large)
    got = sorted(r.id for r in read_widened(spark, [small, large], "id bigint, v int").collect())
    assert got == [1, 32767, 40000]
    with pytest.raises(SchemaNarrowerThanFiles):
        read_widened(spark, [small, large], "id smallint, v int")


# ---------------------------------------------------------------- layouts

def _file_ranges(path, column):
    ranges = []
    for f in sorted(glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True)):
        values = pq.read_table(f, columns=[column]).column(column).to_pylist()
        if values:
            assert values == sorted(values), f
            ranges.append((values[0], values[-1]))
    return sorted(ranges)


def test_clustered_files_hold_disjoint_sorted_ranges(spark, scratch):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"), F.lit("x").alias("v"))
    # Small data: keep adaptive execution from merging the ranges into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        back = write_clustered(df.repartition(5), os.path.join(scratch, "clustered"), ["k"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert back.count() == 5000
    ranges = _file_ranges(os.path.join(scratch, "clustered"), "k")
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_clustered_distinct_keeps_one_copy_in_sorted_files(spark, scratch):
    base = spark.range(0, 3000).select((F.col("id") % 700).alias("k"), (F.col("id") % 3).alias("v"))
    with_nulls = base.unionByName(spark.createDataFrame([(None, 1), (None, 1), (5, None)], "k bigint, v bigint"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        back = write_clustered_distinct(with_nulls, os.path.join(scratch, "distinct"), ["k"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert back.count() == with_nulls.distinct().count()
    assert reconcile(with_nulls.distinct(), back).isEmpty()
    ranges = []
    for f in glob.glob(os.path.join(scratch, "distinct", "*.parquet")):
        keys = [k for k in pq.read_table(f, columns=["k"]).column("k").to_pylist() if k is not None]
        if keys:
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert len(ranges) > 1 and all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_covering_copy_is_compressed_and_keeps_every_row(spark, scratch):
    df = _facts(spark)
    path = os.path.join(scratch, "covering")
    back = write_covering(df, path, ["batch_log_id"], ["stat_id"], compression="zstd")
    assert back.columns == ["batch_log_id", "stat_id"] and back.count() == df.count()
    files = glob.glob(os.path.join(path, "*.parquet"))
    assert files and all(pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "ZSTD"
                         for f in files if pq.ParquetFile(f).metadata.num_rows)


@pytest.mark.parametrize("spread", [False, True])
def test_covering_files_share_no_key_unless_spread(spark, scratch, spread):
    df = spark.range(6_000).selectExpr("id % 5 as k", "id as v")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_covering(df, scratch + "/copy", ["k"], ["v"], spread=spread)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = _file_ranges(scratch + "/copy", "k")
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:])) != spread


def test_covering_copy_is_cut_by_its_number_of_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr("keyshift.functions.tasks.TASK_ROWS", 100)
    write_covering(spark.range(2_000), f"{scratch}/many", ["id"])
    assert len(glob.glob(f"{scratch}/many/*.parquet")) > 15


def test_modulus_layout_recomputes_partition_and_prunes_lookups(spark, scratch):
    path = os.path.join(scratch, "modulus")
    back = write_modulus_partitioned(_facts(spark), path, n=256)
    got = {(r.key_element_id, r.partition_id) for r in back.collect()}
    assert got == {(-1, 255), (0, 0), (256, 0), (7000000000001, 7000000000001 % 256), (2, 2)}
    assert back.count() == 7
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(path, "partition_id=*")))
    assert folders == sorted({f"partition_id={p}" for _, p in got})
    layout = spark.read.parquet(path)
    lookup = entity_lookup(layout, [256, -1], partitioned=True)
    utils = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    plan = utils.explainString(lookup._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [partition_id" in plan and "IN (0,255)]" in plan
    assert "PushedFilters: [In(key_element_id, [-1,256])]" in plan
    assert sorted(r.key_element_id for r in lookup.collect()) == [-1, 256, 256]


# --------------------------------------------------------------- profiles

@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 40)), min_size=1, max_size=60))
def test_histogram_counts_add_up(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    rows = column_histogram(df, "v", steps=7).collect()
    assert sum(r.n_rows for r in rows) == len(values)
    assert all(1 <= r.step <= 7 for r in rows if r.upper_bound is not None)
    assert sum(r.n_distinct for r in rows if r.upper_bound is not None) == len({v for v in values if v is not None})


def test_approximate_histogram_is_close_to_exact(spark):
    # 20,000 values with repeats and a null share: bounds of the two modes
    # lie within one step's width of each other.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 50 == 0, F.lit(None)).otherwise((F.col("id") * 7) % 9973).alias("v"))
    exact = {r.step: r for r in column_histogram(df, "v", steps=20).collect()}
    approx = {r.step: r for r in column_histogram(df, "v", steps=20, approx=True).collect()}
    assert sum(r.n_rows for r in approx.values()) == 20000
    assert approx[0].n_rows == exact[0].n_rows == 400 and approx[0].upper_bound is None
    assert set(approx) <= set(range(0, 21))
    for step in range(1, 21):
        assert abs(approx[step].upper_bound - exact[step].upper_bound) <= 9973 / 20
        assert abs(approx[step].n_rows - exact[step].n_rows) <= 0.1 * exact[step].n_rows


def test_stats_by_batch_limits_to_given_batches(spark):
    facts = {"decimal1602": _facts(spark), "other": _facts(spark).limit(2)}
    whole = {(r.value_type, r.batch_log_id, r.stat_id): r.n_rows for r in stats_by_batch(facts).collect()}
    for ids in ([1, 40000, None], spark.createDataFrame([(1,), (40000,), (None,)], "b bigint")):
        got = {(r.value_type, r.batch_log_id, r.stat_id): r.n_rows for r in stats_by_batch(facts, ids).collect()}
        assert got == {k: v for k, v in whole.items() if k[1] in (1, 40000)}


def test_approximate_density_is_close_to_exact(spark):
    df = spark.range(0, 30000).select(
        (F.col("id") % 997).alias("a"),
        F.when(F.col("id") % 13 == 0, F.lit(None)).otherwise(F.col("id") % 7).alias("b"))
    exact = {r.prefix: r for r in prefix_density(df, ["a", "b"]).collect()}
    approx = {r.prefix: r for r in prefix_density(df, ["a", "b"], approx=True).collect()}
    assert set(approx) == set(exact) == {"a", "a,b"}
    for prefix, row in exact.items():
        assert approx[prefix].n_rows == row.n_rows == 30000
        assert abs(approx[prefix].n_distinct - row.n_distinct) <= 0.05 * row.n_distinct


def test_density_counts_null_as_a_value(spark):
    rows = {r.prefix: r for r in prefix_density(_facts(spark), ["batch_log_id", "stat_id"]).collect()}
    assert rows["batch_log_id"].n_distinct == 4   # 1, null, 40000, 32767
    assert rows["batch_log_id,stat_id"].n_distinct == 4
    assert rows["batch_log_id"].n_rows == 7
    empty = prefix_density(_facts(spark).limit(0), ["stat_id"]).collect()
    assert [(r.n_rows, r.n_distinct, r.density) for r in empty] == [(0, 0, None)]


# ----------------------------------------------------------- reachability

def _brute_reach(edges):
    out = {}
    succ = {}
    for a, b in edges:
        succ.setdefault(a, set()).add(b)

    def longest(n, seen=()):
        return max([1 + longest(m, seen + (n,)) for m in succ.get(n, ())] or [0])

    for a in succ:
        reach, todo = set(), list(succ[a])
        while todo:
            n = todo.pop()
            if n not in reach:
                reach.add(n)
                todo.extend(succ.get(n, ()))
        out[a] = (len(reach), longest(a), max(reach))
    return out


def _reach(df, **options):
    return {r.src: (r.n_reachable, r.height, r.last) for r in graph.reach_summary(df, **options).collect()}


def test_reach_matches_brute_force(spark):
    # A diamond, a long chain, repeated and null links, and a node with a
    # lower id downstream.
    edges = [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (5, 6), (6, 7), (7, 8), (1, 8), (1, 2),
             (10, 4), (20, 9), (9, 3), (30, None), (None, 31)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    assert _reach(df) == _brute_reach([(a, b) for a, b in edges if a is not None and b is not None])
    assert _reach(df.limit(0)) == {}


def test_reach_adds_up_over_blocks_of_targets(spark):
    random = Random(1)
    edges = [(a, random.randrange(a + 1, min(a + 40, 301))) for a in range(300) for _ in range(2)]
    ids = {n: n * 7919 % 1009 for n in range(301)}  # ids in no order along the paths
    edges = [(ids[a], ids[b]) for a, b in edges]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = _reach(df, block=64)
    assert got == _reach(df)
    succ = {}
    for a, b in edges:
        succ.setdefault(a, set()).add(b)
    for start in list(succ)[::29]:
        reach, todo = set(), [start]
        while todo:
            new = succ.get(todo.pop(), set()) - reach
            reach |= new
            todo += new
        assert got[start][0] == len(reach) and got[start][2] == max(reach)


def test_reach_hands_links_to_few_tasks():
    # A long band of links to near nodes in two separate parts, with ids in no order.
    random = Random(2)
    ids = random.sample(range(10**6), 6_000)
    edges = {(a, random.randrange(a + 1, min(a + 30, a // 3_000 * 3_000 + 3_000)))
             for a in range(6_000) if a % 3_000 != 2_999 for _ in range(6)}
    along_trunks, beside_trunks = graph._tasks(64)
    found = along_trunks(pd.DataFrame([(ids[a], ids[b]) for a, b in edges], columns=["src", "dst"]))
    beside = found[found["first"] >= 0]
    tasks = [range(a, b + 1) for a, b in zip(beside["first"], beside["until"])]
    assert sum(map(len, tasks)) < len(edges) and max(map(max, tasks)) > 5
    got = found[found["first"] < 0].set_index("src")["n_reachable"]
    for _, edges_of_task in beside.assign(block=tasks).explode("block").groupby("block"):
        got = got.add(beside_trunks(edges_of_task).set_index("src")["n_reachable"], fill_value=0)
    reach = [0] * 6_000  # as bits
    for a, b in sorted(edges, reverse=True):
        reach[a] |= reach[b] | 1 << b
    assert got.to_dict() == {ids[a]: reach[a].bit_count() for a, _ in edges}


def test_reach_of_many_nodes(spark):
    # Every node links to its half, so it reaches one node per binary digit after the first.
    df = spark.range(2, 40_001).select(F.col("id").alias("src"), F.expr("id div 2").alias("dst"))
    assert _reach(df) == {n: (n.bit_length() - 1, n.bit_length() - 1, n // 2) for n in range(2, 40_001)}


def test_reach_refuses_a_cycle(spark):
    df = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src bigint, dst bigint")
    with pytest.raises(Exception, match="reaches itself"):
        graph.reach_summary(df).collect()


def test_unpad_keeps_spaces_before_a_final_line_break(spark):
    df = spark.createDataFrame([("abc  \n",), ("abc  ",), ("  ",), (None,)], "stat_value string")
    assert [r[0] for r in facts.unpad_text(df).collect()] == ["abc  \n", "abc", "", None]


def test_attach_batch_keeps_the_salt_in_the_shuffle_key(spark):
    joined = relate.attach_batch(
        spark.createDataFrame([(1, 5), (2, None)], "row_id bigint, batch_log_id bigint"),
        spark.createDataFrame([(5, 9, None)], "batch_log_id bigint, org_id int, batch_end_date timestamp_ntz"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(_batch_key" in plan
        assert sorted(tuple(r)[:3] for r in joined.collect()) == [(1, 5, 9), (2, None, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_latest_values_shuffle_the_facts_once_after_the_join(spark):
    money = spark.createDataFrame([(1, 1, 1, Decimal("2.00"))],
                                  "key_element_id bigint, stat_id int, batch_log_id int, stat_value decimal(16,2)")
    log = spark.createDataFrame([(1, datetime(2020, 1, 1))], "batch_log_id int, date_activated timestamp_ntz")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = facts.entity_latest_values(money, log)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 3  # the join's two sides, then the facts
    assert "WindowGroupLimit" in plan


def test_tasks_share_a_table_by_its_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr("keyshift.functions.tasks.TASK_ROWS", 1_000)
    money = spark.range(40_000).selectExpr("id % 20000 as key_element_id", "id % 5 as stat_id", "id % 2 as batch_log_id",
                                           "cast(id as decimal(16,2)) as stat_value")
    log = spark.createDataFrame([(i, datetime(2020, 1, 1)) for i in (0, 1)], "batch_log_id bigint, date_activated timestamp_ntz")
    for result in (facts.fact_key_conflicts(money), facts.entity_latest_values(money, log)):
        sizes = [r["count"] for r in result.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 20_000 and max(sizes) < 1_000
    plan = prefix_density(money, ["stat_id", "key_element_id"])._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and ", 41)" in plan
    write_clustered_distinct(money, f"{scratch}/distinct", ["key_element_id"])
    assert len([f for f in os.listdir(f"{scratch}/distinct") if f.endswith(".parquet")]) > 30
