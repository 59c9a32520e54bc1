"""Key rules: primary and unique keys, guarded appends, and id links.

Spark enforces none of these on Parquet, so each is a job over the data.
All are grouped aggregations (partial aggregation on every task, so a hot key
costs one row per task before the shuffle) or joins of pre-aggregated ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.session import path_exists


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that break a primary key: keys, ``n_rows`` and ``reason``.

    ``null_key`` when any key part is null (reported even for one row),
    else ``duplicate`` for a value held by more than one row.  Nulls group
    together.  Empty output means the key holds.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        counts.withColumn("_null", any_null)
        .filter(F.col("_null") | (F.col("n_rows") > 1))
        .select(*keys, "n_rows",
                F.when(F.col("_null"), F.lit("null_key")).otherwise(F.lit("duplicate")).alias("reason"))
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Composite key values held by more than one row, with ``n_rows``.

    Null equals null, as in a unique index: two rows that differ only by
    both having a null part clash.
    """
    keys = list(keys)
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


class DuplicateKeyError(ValueError):
    """An append was refused because keys repeat; ``clashes`` lists them."""

    def __init__(self, message: str, clashes: DataFrame):
        super().__init__(message)
        self.clashes = clashes


@dataclass
class AppendResult:
    appended: bool
    n_rows: int
    clashes: DataFrame


def key_clashes(incoming: DataFrame, existing: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Keys of ``incoming`` that repeat within it or already exist in ``existing``.

    Output: the key columns, ``n_incoming`` (rows of the load with the key)
    and ``reason`` (``repeated_in_load`` or ``exists``; a key can be both,
    then ``exists`` is reported).
    """
    keys = list(keys)
    counts = incoming.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_incoming"))
    if existing is None:
        flagged = counts.withColumn("_exists", F.lit(False))
    else:
        present = existing.select(*keys).distinct().withColumn("_exists", F.lit(True))
        c = counts.alias("c")
        p = present.alias("p")
        flagged = c.join(p, _null_safe_on(c, p, keys), "left").select(
            *[F.col(f"c.{k}").alias(k) for k in keys], "n_incoming",
            F.coalesce(F.col("p._exists"), F.lit(False)).alias("_exists"))
    return (
        flagged.filter(F.col("_exists") | (F.col("n_incoming") > 1))
        .select(*keys, "n_incoming",
                F.when(F.col("_exists"), F.lit("exists"))
                .otherwise(F.lit("repeated_in_load")).alias("reason"))
    )


def append_unique(incoming: DataFrame, path: str, keys: Sequence[str],
                  staging_path: str, raise_on_clash: bool = False) -> AppendResult:
    """Append a load to the Parquet table at ``path`` only if no key repeats.

    The load is first written once to ``staging_path``, so the rows checked
    are exactly the rows appended.  Any key repeated within the load or
    already in the table refuses the whole load and appends nothing (the
    clashing keys are returned, or raised as :class:`DuplicateKeyError`).
    Assumes a single writer per table.
    """
    spark = incoming.sparkSession
    incoming.write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    existing = spark.read.parquet(path) if path_exists(spark, path) else None
    clashes = key_clashes(staged, existing, keys)
    if not clashes.isEmpty():
        if raise_on_clash:
            raise DuplicateKeyError(f"load refused: keys {list(keys)} clash", clashes)
        return AppendResult(False, 0, clashes)
    staged.write.mode("append").parquet(path)
    return AppendResult(True, spark.read.parquet(staging_path).count(), clashes)


def orphan_keys(child: DataFrame, parent: DataFrame, child_col: str,
                parent_col: str | None = None) -> DataFrame:
    """Non-null child ids with no parent row: the id and ``n_rows`` using it.

    The child is reduced to one row per id before the anti join, so the
    join moves one row per distinct id, not one per child row.
    """
    parent_col = parent_col or child_col
    ids = (
        child.filter(F.col(child_col).isNotNull())
        .groupBy(child_col).agg(F.count(F.lit(1)).alias("n_rows"))
    )
    parents = parent.select(F.col(parent_col).alias(child_col))
    return ids.join(parents, on=child_col, how="left_anti")


@dataclass(frozen=True)
class Link:
    """A child column that refers to a parent key column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def link_audit(child: DataFrame, parent: DataFrame, link: Link) -> DataFrame:
    """One row for one link: n_rows, n_null, n_orphan_rows, n_orphan_values.

    The child column is aggregated per value first (partial aggregation),
    then joined to the distinct parent ids.
    """
    c = link.child_column
    per_value = child.groupBy(F.col(c).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(link.parent_column).alias("_v")).distinct() \
        .withColumn("_found", F.lit(True))
    joined = per_value.join(parents, on="_v", how="left")
    orphan = F.col("_v").isNotNull() & F.col("_found").isNull()
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("n_orphan_values"),
    ).select(
        F.lit(link.child_table).alias("child_table"),
        F.lit(link.child_column).alias("child_column"),
        "n_rows", "n_null", "n_orphan_rows", "n_orphan_values",
    )


def referential_audit(tables: dict[str, DataFrame], links: Iterable[Link]) -> DataFrame:
    """:func:`link_audit` for every link, one row per child table and column."""
    parts = [link_audit(tables[l.child_table], tables[l.parent_table], l) for l in links]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
