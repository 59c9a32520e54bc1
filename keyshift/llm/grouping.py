"""Comparing the members of candidate groups, and joining links into components."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.llm.common import join_small, settled

# Members of a group that one task compares with each other, or with as many others.
BLOCK_ROWS = 512
# Rows that a task gathers from several small groups.
TASK_ROWS = 20_000


def shared_keys(rows: DataFrame, key: str, member: str) -> DataFrame:
    """The rows (``key``, ``member``) whose key has several members, with n, their number."""
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return join_small(rows, sizes, [key], "inner")


def compare_groups(rows: DataFrame, key: str, member: str, schema: str,
                   compare: Callable[[pd.DataFrame, np.ndarray | None], pd.DataFrame],
                   task_rows: int = TASK_ROWS, details: DataFrame | None = None) -> DataFrame:
    """``compare`` applied to every group of rows with one ``key``.

    ``rows`` carries n, the size of its group.  A group above BLOCK_ROWS is cut into
    blocks by a hash of ``member``, and each pair of blocks is compared by its own task,
    so every two members meet once, however large the group, and no task holds more than
    two blocks of it.  ``compare`` gets the members and, for two different blocks, a
    mask of those in the first; without a mask it compares all with all.  A task gathers
    about ``task_rows`` rows.  ``details`` has more columns by ``member``, which join the
    rows on their way to the tasks.
    """
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    dealt = rows.withColumn("_own", F.pmod(F.xxhash64(F.lit(7), member), blocks).cast("int")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumn(
        "_meeting", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop("_other", "n")
    dealt = settled(dealt)
    tasks = max(1, -(-dealt.count() // task_rows))
    if details is not None:
        dealt = dealt.join(details, member)

    def run(gathered: pd.DataFrame) -> pd.DataFrame:
        gathered = gathered.sort_values(["_meeting", member], kind="stable", ignore_index=True)
        meetings = gathered["_meeting"].to_numpy()
        edges = [0, *(np.flatnonzero(meetings[1:] != meetings[:-1]) + 1), len(meetings)]
        found = []
        for start, end in zip(edges, edges[1:]):
            if end - start > 1:
                group = gathered.iloc[start:end]
                own = group["_own"].to_numpy()
                first = own == own.min()
                found.append(compare(group, None if first.all() else first))
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame(columns=names)

    names = [part.split()[0] for part in schema.split(",")]
    return dealt.groupBy(F.pmod("_meeting", F.lit(tasks)).alias("_task")).applyInPandas(run, schema)


def components(links: DataFrame) -> DataFrame:
    """The connected components of links (a, b): one row per linked node, with node and
    component, its smallest member.  Links of a node with itself count for nothing.

    Rounds alternate between two steps until no link changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones.  What is left are
    stars around the smallest members.  The driver reads two numbers a round.
    """
    def with_least(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return join_small(edges, least, ["a"], "inner")

    edges = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a > b").distinct())
    before, now = None, ()
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = settled(with_least(both).filter("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = with_least(large)
        edges = settled(small.select("a", F.col("least").alias("b")).unionByName(
            small.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct())
        total = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
        before, now = now, tuple(edges.agg(F.count(F.lit(1)), total).first())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
