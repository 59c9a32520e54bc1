"""Fingerprints that tell whether two tables hold the same rows, repeats included.

A table's fingerprint is its row count and some sums over hashes of its rows.  It needs one
scan and no shuffle, does not depend on the rows' order or files, and the fingerprints of a
table's parts add up to that of the whole.  Equal tables have equal fingerprints; different
ones have with a chance of about one in 2^120.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Each 64-bit row hash is summed in three parts, which keeps sums exact up to 2^41 rows.
_PARTS = [(0, 21), (21, 21), (42, 22)]


def row_hash(df: DataFrame, salt: int = 0) -> Column:
    """A 64-bit hash of the row.  Integer columns hash alike at every width, and a null
    differs from every value.  Columns count in the order of their names."""
    names = sorted(df.columns)
    whole = (T.ByteType, T.ShortType, T.IntegerType)
    values = [F.col(c).cast("bigint") if isinstance(df.schema[c].dataType, whole) else F.col(c) for c in names]
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in names])
    return F.xxhash64(F.lit(salt), nulls, *values)


def fingerprint(df: DataFrame) -> Column:
    """An aggregate over the rows of ``df``: an array of the row count and the hash sums."""
    sums = [F.sum(F.shiftrightunsigned(row_hash(df, salt), start).bitwiseAND(F.lit((1 << size) - 1)))
            for salt in (0, 1) for start, size in _PARTS]
    return F.array(F.count(F.lit(1)), *[F.coalesce(s, F.lit(0)) for s in sums])


def fingerprint_of(df: DataFrame) -> list[int]:
    """The fingerprint of all rows."""
    return df.agg(fingerprint(df)).first()[0]


def added(*fingerprints: list[int]) -> list[int]:
    """The fingerprint of tables put together, or of an empty table if there are none."""
    return [sum(values) for values in zip([0] * (1 + 2 * len(_PARTS)), *fingerprints)]


def differing_buckets(before: DataFrame, after: DataFrame, buckets: int) -> list[int]:
    """The buckets of row hashes (``pmod(row_hash, buckets)``) that hold different rows."""
    sides = [df.groupBy(F.pmod(row_hash(df), F.lit(buckets)).alias("bucket")).agg(fingerprint(df).alias(name))
             for df, name in ((before, "before"), (after, "after"))]
    # At most one row per bucket.
    rows = sides[0].join(sides[1], "bucket", "full").filter(~F.col("before").eqNullSafe(F.col("after"))).collect()
    return sorted(row["bucket"] for row in rows)
