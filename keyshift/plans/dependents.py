"""Widening many tables at once and rebuilding whatever depends on the changed columns.

One broken key does not stop the others: the key is reported, its violations are listed,
and everything else is built.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.operators.keys import check_primary_key, check_unique
from keyshift.operators.profile import prefix_density
from keyshift.plans.catalog import Dependent
from keyshift.plans.migration import ColumnChange, each_table, migrate_tables
from keyshift.sources.layout import write_covering

REPORT = ("table_name string, kind string, columns string, n_rows bigint, n_distinct bigint, "
          "built boolean, location string")


def key_counts(df: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """n_rows, n_distinct (key tuples, null equal to null), n_repeated and n_null (key tuples
    held by several rows, and with a null in them)."""
    any_null = F.greatest(F.lit(False), *[F.col(k).isNull() for k in keys])
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("_n") > 1).alias("n_repeated"), F.count_if(any_null).alias("n_null")).first().asDict()


def _holds(kind: str, counts: Mapping[str, int]) -> bool:
    return not counts["n_repeated"] and not (kind == "primary_key" and counts["n_null"])


def widen_with_dependents(spark: SparkSession, tables: Mapping[str, DataFrame], changes: Sequence[ColumnChange],
                          dependents: Sequence[Dependent], out: str) -> DataFrame:
    """Widen ``changes`` and rebuild what depends on the changed tables: every dependent that
    uses a changed column, and every primary key.

    Keys are checked first: a table whose primary key holds is stored in key order.  The
    tables are widened and compared with their sources as in :func:`migrate_tables`, so a
    stopped run doesn't write them again.  Sorted copies, density profiles and the copies
    behind unique keys are then written under ``out``.

    Returns one row per dependent: table_name, kind, columns, n_rows, n_distinct (key tuples,
    null equal to null), built and location.  A primary key with a null or repeated key and
    a unique key with a repeated one are not built; their location lists the keys that
    break them.
    """
    changed = {(c.table, c.column) for c in changes}
    rebuilt = [d for d in dependents if d.table in {t for t, _ in changed} and (
        d.kind == "primary_key" or any((d.table, c) in changed for c in (*d.columns, *d.include)))]
    keys = each_table(lambda d: key_counts(tables[d.table], d.columns),
                      [d for d in rebuilt if d.kind in ("primary_key", "unique")])
    order = {d.table: d.columns for d, counts in keys.items() if d.kind == "primary_key" and _holds(d.kind, counts)}
    locations = migrate_tables(spark, tables, changes, out, "widen", order=order)

    def build(d: Dependent) -> tuple:
        stored, built = spark.read.parquet(locations[d.table]), True
        location = f"{out}/{d.table}-{d.kind}-{'-'.join(d.columns)}/attempt-{uuid.uuid4().hex[:12]}"
        if d in keys:
            counts, built = keys[d], _holds(d.kind, keys[d])
            if not built:
                check = check_primary_key if d.kind == "primary_key" else check_unique
                check(stored, d.columns).write.parquet(location)
            elif d.kind == "unique":
                write_covering(stored, location, d.columns)
            else:
                location = locations[d.table]
        elif d.kind == "index":
            counts = key_counts(write_covering(stored, location, d.columns, d.include, spread=True), d.columns)
        else:
            prefix_density(stored, d.columns).write.parquet(location)
            counts = spark.read.parquet(location).filter(F.col("prefix") == ",".join(d.columns)).first()
        return d.table, d.kind, ",".join(d.columns), counts["n_rows"], counts["n_distinct"], built, location

    return spark.createDataFrame([*each_table(build, rebuilt).values()], REPORT)
