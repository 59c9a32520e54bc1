"""Reachability over batch-to-batch links.

Consolidation moves values from an atomic batch into later batches; those
moves form a directed graph of batch ids, far smaller than the rows that
define it (one edge per distinct pair of batches).

Each connected part of the graph has a trunk, its longest path.  A node that
reaches the trunk reaches all that hangs from there on, so one pass over the
edges finds most of what every node reaches, as a number of nodes.  What a node
reaches only beside the trunk is left to tasks.  Each takes a fixed number of
target nodes and the edges that lead to them beside the trunk, and keeps one
small bitset per node: which of these targets it reaches.  Where links join
batches of about the same time, few edges are left and each goes to a task or two.
The pass holds the distinct edges, a task its edges and ``block / 8`` bytes a node.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.session import scratch_root

# Target nodes per task: a multiple of 64.
TARGETS_PER_TASK = 1024
# Edges whose bitsets a task combines at a time.
EDGES_AT_A_TIME = 65_536


def _tasks(block: int):
    """The two Python steps; nested so they travel to the workers by value."""

    def numbered(edges: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct node ids, and the edges' ends as places among them."""
        nodes, ends = np.unique(edges[["src", "dst"]].to_numpy(np.int64).ravel(), return_inverse=True)
        return nodes, ends[::2], ends[1::2]

    def longest_paths(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
        """The length of the longest path out of each node."""
        by_dst = np.argsort(dst, kind="stable")
        parents, starts = src[by_dst], np.searchsorted(dst[by_dst], np.arange(size + 1))
        pending = np.bincount(src, minlength=size)
        height = np.full(size, -1, np.int32)
        level, depth = np.flatnonzero(pending == 0), 0
        while len(level):
            height[level] = depth
            depth += 1
            counts = starts[level + 1] - starts[level]
            above = parents[np.repeat(starts[level + 1] - counts.cumsum(), counts) + np.arange(counts.sum())]
            np.subtract.at(pending, above, 1)
            above = np.unique(above)
            level = above[pending[above] == 0]
        if (height < 0).any():
            raise ValueError("a batch reaches itself through consolidation links")
        return height

    def connected_parts(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
        """For each node, the same node of its connected part."""
        part = np.arange(size)
        while len(a):
            least = np.arange(size)
            np.minimum.at(least, a, b)
            np.minimum.at(least, b, a)
            while (least != (further := least[least])).any():
                least = further
            part, a, b = least[part], least[a], least[b]
            a, b = a[a != b], b[a != b]
        return part

    def levels(heights: np.ndarray) -> list[tuple[int, int]]:
        """Where each run of equal heights starts and ends."""
        return list(pairwise([0, *(np.flatnonzero(heights[1:] != heights[:-1]) + 1).tolist(), len(heights)]))

    def along_trunks(edges: pd.DataFrame) -> pd.DataFrame:
        """A row for each source (``first`` is -1) with its longest path, its largest reachable
        node and how many it reaches by the trunk, and the edges beside the trunk with the
        tasks that need them."""
        nodes, src, dst = numbered(edges)
        size = len(nodes)
        height = longest_paths(src, dst, size)
        order = np.argsort(height[src], kind="stable")
        src, dst = src[order], dst[order]

        # The places of a part: one for nodes that its trunk does not reach, the trunk's, and its end.
        part = np.unique(connected_parts(src, dst, size), return_inverse=True)[1]
        order = np.lexsort((height, part))
        tops = order[np.r_[part[order[1:]] != part[order[:-1]], True]]
        ends = np.cumsum(height[tops].astype(np.int64) + 2)
        end, start = ends[part], (ends - height[tops] - 2)[part]
        onward = np.full(size, -1)
        steepest = height[dst] == height[src] - 1
        onward[src[steepest]] = dst[steepest]
        trunk, at, step = end.copy(), tops, 1
        while len(at):
            trunk[at] = start[at] + step
            at, step = onward[at], step + 1
            at = at[at >= 0]

        # The first place of the trunk that a node reaches, and the last that reaches it.
        joins, own, last = end.copy(), trunk.copy(), np.full(size, -1)
        runs = levels(height[src])
        for i, j in runs:
            above, below = src[i:j], dst[i:j]
            np.minimum.at(joins, above, own[below])
            own[above] = np.minimum(joins[above], trunk[above])
            np.maximum.at(last, above, np.maximum(below, last[below]))
        leaves = np.where(trunk < end, trunk, start)
        for i, j in reversed(runs):
            np.maximum.at(leaves, dst[i:j], leaves[src[i:j]])
        before = np.r_[0, np.cumsum(np.bincount(leaves, minlength=ends[-1]))]
        sources = np.flatnonzero(height)
        summary = pd.DataFrame({"src": nodes[sources], "height": height[sources], "last": nodes[last[sources]], "first": -1,
                                "n_reachable": before[end[sources]] - before[joins[sources]]})

        # Targets are numbered along the trunks, so those beside the same stretch share a task.
        beside = leaves[dst] < joins[src]
        src, dst = src[beside], dst[beside]
        targets = np.unique(dst)
        targets = targets[np.argsort(leaves[targets], kind="stable")]
        number = np.full(size, -1)
        number[targets] = np.arange(len(targets))
        within = np.searchsorted(leaves[targets], joins[src])
        runs, found = levels(height[src]), []
        for reached in (True, False):
            # The least and the largest number of such targets from each node on.
            own = (number >= 0) & ((leaves > start) == reached)
            least, most = np.where(own, number, size), np.where(own, number, -1)
            for i, j in runs:
                np.minimum.at(least, src[i:j], least[dst[i:j]])
                np.maximum.at(most, src[i:j], most[dst[i:j]])
            first, until = least[dst], np.minimum(most[dst], within - 1)
            some = first <= until
            found.append(pd.DataFrame({
                "src": nodes[src], "dst": nodes[dst], "height": height[src], "number": number[dst], "within": within,
                "first": first // block, "until": until // block})[some])
        return pd.concat([frame.reindex(columns=columns, fill_value=0) for frame in (summary, *found)])

    def beside_trunks(edges: pd.DataFrame) -> pd.DataFrame:
        """Per source, how many of the block's targets it reaches only beside the trunk."""
        edges = edges.sort_values(["height", "src"], ignore_index=True)
        nodes, src, dst = numbered(edges)
        at = int(edges["block"].iat[0]) * block
        number = edges["number"].to_numpy(np.int64) - at
        own = (number >= 0) & (number < block)
        word, bit = np.divmod(number[own], 64)
        # A node's own bit is set at first, so that its parents inherit it.
        bits = np.zeros((len(nodes), block // 64), np.uint64)
        bits[dst[own], word] = np.uint64(1) << bit.astype(np.uint64)
        is_target = bits.any(axis=1)
        bounds = [i for i, _ in levels(edges["height"].to_numpy())]
        for start, end in pairwise(np.union1d([*bounds, len(src)], np.arange(0, len(src), EDGES_AT_A_TIME))):
            sources = src[start:end]
            first = np.flatnonzero(np.r_[True, sources[1:] != sources[:-1]])
            bits[sources[first]] |= np.bitwise_or.reduceat(bits[dst[start:end]], first, axis=0)
        # Targets from ``within`` on are reached by the trunk too, and counted there.
        sources, first = np.unique(src, return_index=True)
        kept = np.clip(edges["within"].to_numpy(np.int64)[first, None] - at - np.arange(0, block, 64), 0, 64)
        mask = np.where(kept < 64, (np.uint64(1) << (kept % 64).astype(np.uint64)) - np.uint64(1), ~np.uint64(0))
        counts = np.bitwise_count(bits[sources] & mask).sum(axis=1).astype(np.int64) - is_target[sources]
        return pd.DataFrame({"src": nodes[sources], "n_reachable": counts})

    columns = ["src", "dst", "height", "last", "n_reachable", "number", "within", "first", "until"]
    return along_trunks, beside_trunks


def reach_summary(edges: DataFrame, src: str = "src", dst: str = "dst",
                  block: int = TARGETS_PER_TASK) -> DataFrame:
    """Per source node: n_reachable, height (longest path) and last (largest reachable id).

    Edges with a null end are ignored.  Fails when a node reaches itself, since
    longest paths are then not defined.  ``block``, a multiple of 64, is the number
    of targets per task.
    """
    scratch_root(edges.sparkSession)
    along_trunks, beside_trunks = _tasks(block)
    links = edges.select(F.col(src).cast("bigint").alias("src"), F.col(dst).cast("bigint").alias("dst")).dropna().distinct()
    found = links.withColumn("graph", F.lit(0)).groupBy("graph").applyInPandas(
        along_trunks, "src bigint, dst bigint, height int, last bigint, n_reachable bigint, "
                      "number bigint, within bigint, first bigint, until bigint").checkpoint()
    beside = found.filter("first >= 0").withColumn("block", F.explode(F.sequence("first", "until"))).groupBy("block").applyInPandas(
        beside_trunks, "src bigint, n_reachable bigint")
    return found.filter("first < 0").select("src", "n_reachable", "height", "last").unionByName(
        beside, allowMissingColumns=True).groupBy("src").agg(
        F.sum("n_reachable").alias("n_reachable"), F.max("height").alias("height"), F.max("last").alias("last"))
