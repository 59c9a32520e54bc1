"""Widening fact tables that every namespace keeps for itself, each with its own rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.operators.relate import union_typed
from keyshift.plans.catalog import NULLABLE_BATCH_IDS
from keyshift.plans.migration import ColumnChange, migrate_tables, source_checks

REPORT = ("namespace string, value_type string, nullable boolean, n_rows bigint, n_null bigint, "
          "migrated boolean, n_written bigint")


def union_namespaces(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """The fact tables by (namespace, value type) as one, tagged with both."""
    namespaces = sorted({namespace for namespace, _ in tables})
    parts = [union_typed({t: df for (n, t), df in tables.items() if n == namespace}).withColumn(
        "namespace", F.lit(namespace)) for namespace in namespaces]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select("namespace", *[c for c in out.columns if c != "namespace"])


def widen_namespaces(spark: SparkSession, tables: Mapping[tuple[str, str], DataFrame], out: str,
                     nullable: Mapping[str | None, tuple[str, ...]] = NULLABLE_BATCH_IDS,
                     column: str = "batch_log_id", target: str = "bigint") -> tuple[DataFrame, DataFrame | None]:
    """Widen ``column`` of the fact tables by (namespace, value type).

    ``nullable`` lists by namespace the value types in which the column may be null; those
    under None may have nulls in every namespace.  All tables are checked before the first
    is written, and a table with a null where none may be is refused: nothing of it is
    written.  Returns the report, one row per table with its rows, nulls and rows written,
    and the migrated tables as one (None if all were refused).
    """
    names = {f"{namespace}.{value_type}": (namespace, value_type) for namespace, value_type in tables}
    by_name = {name: tables[key] for name, key in names.items()}
    changes = [ColumnChange(name, column, target, t in (*nullable.get(None, ()), *nullable.get(n, ())))
               for name, (n, t) in names.items()]
    checks = source_checks(by_name, changes)
    accepted = [c for c in changes if c.nullable or not checks[c.table]["nulls"][column]]
    locations = migrate_tables(spark, by_name, accepted, out, "widen", checks=checks) if accepted else {}
    together = union_namespaces({names[name]: spark.read.parquet(path) for name, path in locations.items()}) \
        if locations else None
    # One row per table.
    written = {(r["namespace"], r["value_type"]): r["count"]
               for r in together.groupBy("namespace", "value_type").count().collect()} if locations else {}
    report = [(*names[c.table], c.nullable, checks[c.table]["fingerprint"][0], checks[c.table]["nulls"][column],
               c.table in locations, written.get(names[c.table], 0)) for c in changes]
    return spark.createDataFrame(report, REPORT), together
