"""Link near-duplicate embeddings of one label through randomly rotated binary codes.

Every vector is rotated at random several times, and the signs of the result
are its code.  Vectors that agree in some stretch of the code meet as
candidates; the number and length of the stretches follow from the number of
vectors and the recall asked for.  Among candidates, the code with a stored
correction factor gives an unbiased estimate of the cosine with a known error,
and only pairs whose confidence interval reaches the threshold are computed
exactly, in double precision.

Equal vectors are one node throughout, so thousands of copies cost as much as one.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.common import join_small, settled, with_library
from keyshift.llm.grouping import compare_groups, components, shared_keys
from keyshift.sources.store import read_table

MIN_COSINE = 0.98
# Chance of missing a pair right at the threshold; closer pairs are missed less often.
MISSED = 1e-6
# Standard errors between an estimate and the edge of its confidence interval.
INTERVAL_ERRORS = 6.0


@lru_cache(maxsize=64)
def _rotation(size: int, number: int) -> np.ndarray:
    """The ``number``-th random rotation of ``size`` dimensions, the same on every machine."""
    return np.linalg.qr(np.random.default_rng((size, number)).standard_normal((size, size)))[0]


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def stretches(vectors: int, cosine: float, missed: float = MISSED) -> tuple[int, int]:
    """Bits of a stretch of the code, and the number of stretches: so long that few unlike
    vectors agree, and so many that pairs at ``cosine`` agree in one but for a chance of ``missed``."""
    bits = max(8, math.ceil(math.log2(max(vectors, 2))))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log1p(-agree))


def _is_usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked_vectors(embeddings: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors of its label with a cosine of at
    least ``cosine``) and component_id (the smallest vec_id reachable by links).

    Needs vec_id, embedding and label; other columns are ignored.  Vectors without a
    label, and null, empty or zero ones or those with null or non-finite parts, link with
    nothing, as do vectors of different lengths.  Rows without a vec_id count as links.
    """
    with_library(embeddings.sparkSession)
    usable = F.col("label").isNotNull() & _is_usable(F.col("embedding"))
    nodes = settled(embeddings.filter(usable).groupBy(F.xxhash64("label", "embedding").alias("node")).agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
        F.first("embedding").alias("vector"), F.first("label").alias("label")))
    bits, tables = stretches(nodes.count(), cosine)

    @F.pandas_udf("array<bigint>")
    def codes(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        sizes = vectors.map(len)
        for size, same in vectors.groupby(sizes):
            unit = _unit(same)
            signs = np.hstack([unit @ _rotation(size, r) > 0 for r in range(-(-bits * tables // size))])
            weights = np.int64(1) << np.arange(bits, dtype=np.int64)
            rows = signs[:, :bits * tables].reshape(len(unit), tables, bits) @ weights
            for at, row in zip(same.index, rows):
                out[at] = row
        return out

    def compare(group: pd.DataFrame, first: np.ndarray | None) -> pd.DataFrame:
        unit = _unit(group["vector"])
        n, size = unit.shape
        turned = unit @ _rotation(size, 0)
        code = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
        factor = (code * turned).sum(axis=1)
        estimate = code @ turned.T / factor[:, None]
        error = np.sqrt((1 - factor**2).clip(0) / factor**2 / max(size - 1, 1))
        maybe = np.triu(estimate + INTERVAL_ERRORS * error[:, None] >= cosine, 1)
        if first is not None:
            maybe &= first[:, None] != first[None, :]
        a, b = np.nonzero(maybe)
        # Some pairs at a time: a block of copies may need all of them.
        exact = np.concatenate([np.einsum("ij,ij->i", unit[a[i:i + 100_000]], unit[b[i:i + 100_000]])
                                for i in range(0, len(a), 100_000)] or [np.empty(0)])
        a, b = a[exact >= cosine], b[exact >= cosine]
        # A pair that agrees in several stretches counts in the first of them.
        keys, table = np.stack(group["keys"].to_numpy()), int(group["table"].iloc[0])
        new = np.ones(len(a), bool)
        for t in range(table):
            new &= keys[a, t] != keys[b, t]
        a, b = a[new], b[new]
        copies, names = group["copies"].to_numpy(), group["node"].to_numpy()
        links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
        root, changed = np.arange(n), True
        while changed:
            least = root.copy()
            np.minimum.at(least, a, root[b])
            np.minimum.at(least, b, root[a])
            least = least[least]
            changed, root = bool((least != root).any()), least
        linked = links > 0
        return pd.DataFrame({"node": names[linked], "links": links[linked].astype(np.int64), "root": names[root[linked]]})

    coded = settled(nodes.select("node", "copies", "label", "vector", codes("vector").alias("keys")))
    rows = coded.select("node", "label", F.size("vector").alias("size"), F.posexplode("keys").alias("table", "code")).select(
        "node", "table", F.xxhash64("label", "size", "table", "code").alias("key"))
    met = shared_keys(rows, "key", "node").join(coded.select("node", "copies", "vector", "keys"), "node")
    found = settled(compare_groups(met, "key", "node", "node bigint, links bigint, root bigint", compare))
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = nodes.select("node", "first_id", "copies").join(
        found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left").select(
        "node", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    counted = settled(counted)
    least = counted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = join_small(counted, least, ["component"], "inner").select("node", "n_links", "component_id")
    vectors = embeddings.select("vec_id", F.when(usable, F.xxhash64("label", "embedding")).alias("node"))
    return join_small(vectors, named, ["node"]).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's near duplicates: their number, their group and whether to keep it."""
    return linked_vectors(read_table(spark, root, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
