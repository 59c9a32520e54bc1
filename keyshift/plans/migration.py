"""Multi-table migrations: widen id families, roll them back, rebuild dependents.

Parquet has no transactions and no in-place type change, so every migration
writes each table to a new location, checks that it holds exactly its
source's rows, and records a marker only after the check.  A rerun after a
stop skips tables whose marker matches the requested change and the source's
rows; sources are never touched.  Each attempt writes to its own folder, so
nothing ever has to be deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.functions.columns import integer_type_name, type_width
from keyshift.operators.fingerprint import fingerprint, fingerprint_of
from keyshift.operators.keys import check_primary_key, check_unique
from keyshift.operators.migrate import (
    NarrowingError,
    NullInRequiredColumn,
    enforce_not_null,
    narrow_columns,
    narrowing_audit,
    range_audit,
    widen_columns,
)
from keyshift.operators.profile import prefix_density
from keyshift.plans.catalog import FamilyColumn, SortedCopy, TableSpec
from keyshift.session import read_marker, write_marker
from keyshift.sources.layout import write_clustered, write_covering, write_modulus_partitioned


# Tables whose jobs may run side by side.  Each table's jobs are independent,
# so Spark schedules their tasks together and small tables do not leave the
# cluster idle while a large one finishes.
TABLE_PARALLELISM = 4


def each_table(fn: Callable[[str], object], names: Iterable[str],
               parallel: int = TABLE_PARALLELISM) -> dict[str, object]:
    """``{name: fn(name)}``, with up to ``parallel`` tables' jobs submitted at once.

    The first failure is raised once the running tables have finished;
    tables that finished keep their results (and, in migrations, markers).
    """
    names = list(names)
    if parallel <= 1 or len(names) <= 1:
        return {n: fn(n) for n in names}
    with ThreadPoolExecutor(max_workers=min(parallel, len(names))) as pool:
        futures = {n: pool.submit(fn, n) for n in names}
        return {n: f.result() for n, f in futures.items()}


class MigrationCheckFailed(RuntimeError):
    """A written table differs from its source, or a key check failed."""


@dataclass(frozen=True)
class ColumnChange:
    table: str
    column: str
    target: str
    nullable: bool = True


def family_changes(columns: Sequence[FamilyColumn], target: str,
                   skip_families: Sequence[str] = ()) -> list[ColumnChange]:
    """One change per family column to ``target``, leaving out ``skip_families``."""
    return [ColumnChange(c.table, c.column, target, c.nullable)
            for c in columns if c.family not in skip_families]


def _by_table(changes: Sequence[ColumnChange]) -> dict[str, list[ColumnChange]]:
    out: dict[str, list[ColumnChange]] = {}
    for ch in changes:
        out.setdefault(ch.table, []).append(ch)
    return out


def _signature(direction: str, changes: Sequence[ColumnChange], source: Sequence[int]) -> str:
    return json.dumps({"direction": direction, "source": list(source),
                       "changes": sorted([c.column, integer_type_name(c.target), c.nullable]
                                         for c in changes)})


def migrate_table(df: DataFrame, changes: Sequence[ColumnChange], direction: str) -> DataFrame:
    """The table with its changed columns cast (``widen`` or ``narrow``) and
    its non-nullable changed columns checked for nulls."""
    spec = {c.column: c.target for c in changes}
    cast = widen_columns(df, spec) if direction == "widen" else narrow_columns(df, spec)
    required = [c.column for c in changes if not c.nullable]
    return enforce_not_null(cast, required) if required else cast


def _refuse_wrong_way(tables: Mapping[str, DataFrame], changes: Sequence[ColumnChange], direction: str) -> None:
    if direction not in ("widen", "narrow"):
        raise ValueError("direction must be 'widen' or 'narrow'")
    for ch in changes:
        old = tables[ch.table].schema[ch.column].dataType
        narrower = type_width(ch.target) - type_width(old)
        if narrower < 0 if direction == "widen" else narrower > 0:
            raise NarrowingError(f"{ch.table}.{ch.column}: {integer_type_name(old)} -> "
                                 f"{integer_type_name(ch.target)} is not a {direction}")


def source_checks(tables: Mapping[str, DataFrame], changes: Sequence[ColumnChange]) -> dict[str, dict]:
    """Per table, from one scan: its ``fingerprint`` (the row count comes first) and
    ``nulls``, the rows with a null in each column to change."""
    grouped = _by_table(changes)

    def one(table: str) -> dict:
        df = tables[table]
        columns = [c.column for c in grouped[table]]
        row = df.agg(fingerprint(df), *[F.count_if(F.col(c).isNull()) for c in columns]).first()
        return {"fingerprint": row[0], "nulls": dict(zip(columns, row[1:]))}

    return each_table(one, sorted(grouped))


def migrate_tables(spark: SparkSession, tables: Mapping[str, DataFrame], changes: Sequence[ColumnChange],
                   out: str, direction: str = "widen", checks: Mapping[str, dict] | None = None,
                   order: Mapping[str, Sequence[str]] | None = None) -> dict[str, str]:
    """Apply ``changes`` table by table, writing each table under ``out``.

    ``direction`` is ``widen`` or ``narrow``; a change going the other way is
    refused (:class:`NarrowingError`) before anything is read.  Then all
    tables are checked (or ``checks`` from :func:`source_checks` is used), and a null
    in any required column is refused (:class:`NullInRequiredColumn`) before anything is
    written.  Each table is then cast, written to a new folder (in the key order
    that ``order`` names for it), compared with its source by fingerprint and recorded
    in a marker.  Tables whose marker records the same change of the same rows are
    skipped, so a stopped run resumes where it stopped.  Returns ``{table: location}``.
    """
    _refuse_wrong_way(tables, changes, direction)
    grouped = _by_table(changes)
    checks = checks or source_checks(tables, changes)
    nulls = [f"{c.table}.{c.column} ({n})" for c in changes
             if not c.nullable and (n := checks[c.table]["nulls"][c.column])]
    if nulls:
        raise NullInRequiredColumn(f"nulls in required columns: {', '.join(nulls)}")

    def one(table: str) -> str:
        source, chs = tables[table], grouped[table]
        sig = _signature(direction, chs, checks[table]["fingerprint"])
        marker = f"{out}/_committed/{table}.json"
        done = read_marker(spark, marker)
        if done is not None and json.loads(done)["signature"] == sig:
            return json.loads(done)["location"]
        target = f"{out}/{table}/attempt-{uuid.uuid4().hex[:12]}"
        migrated = migrate_table(source, chs, direction)
        if order and table in order:
            write_clustered(migrated, target, order[table])
        else:
            migrated.write.parquet(target)
        if fingerprint_of(spark.read.parquet(target)) != checks[table]["fingerprint"]:
            raise MigrationCheckFailed(f"{table}: written rows differ from the source")
        write_marker(spark, marker, json.dumps({"signature": sig, "location": target}))
        return target

    return each_table(one, sorted(grouped))


def migration_report(spark: SparkSession, tables: Mapping[str, DataFrame], changes: Sequence[ColumnChange],
                     locations: Mapping[str, str]) -> DataFrame:
    """Per changed column: table_name, column_name, old_type, new_type, n_rows,
    n_null, min_value, max_value, read from the written tables (one
    aggregation pass per table)."""
    parts = []
    for table, chs in _by_table(changes).items():
        written = spark.read.parquet(locations[table])
        old = {f.name: integer_type_name(f.dataType) for f in tables[table].schema.fields
               if f.name in {c.column for c in chs}}
        new = {f.name: integer_type_name(f.dataType) for f in written.schema.fields
               if f.name in {c.column for c in chs}}
        audit = range_audit(written, [c.column for c in chs], "bigint", table)
        types = spark.createDataFrame([(c.column, old[c.column], new[c.column]) for c in chs],
                                      "column_name string, old_type string, new_type string")
        parts.append(audit.join(types, "column_name").select(
            "table_name", "column_name", "old_type", "new_type", "n_rows", "n_null",
            "min_value", "max_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def widen_key_families(spark: SparkSession, tables: Mapping[str, DataFrame],
                       columns: Sequence[FamilyColumn], out: str, target: str = "bigint",
                       skip_families: Sequence[str] = ("event",)) -> DataFrame:
    """Widen every family column (except ``skip_families``) of every table to
    ``target``, writing each table under ``out``, and report per column."""
    changes = family_changes(columns, target, skip_families)
    locations = migrate_tables(spark, tables, changes, out, "widen")
    return migration_report(spark, tables, changes, locations)


def rollback_key_families(spark: SparkSession, tables: Mapping[str, DataFrame],
                          columns: Sequence[FamilyColumn], out: str,
                          target: str = "smallint") -> DataFrame:
    """Audit every family column against ``target`` and narrow all tables only
    if no value anywhere is out of range.

    Every table is audited before anything is written.  ``rolled_back`` is
    the same for every row: true when all tables were narrowed (each one
    reconciled with its source), false when any value does not fit, in
    which case nothing is written.
    """
    audit_input = {}
    for c in columns:
        df, cols = audit_input.get(c.table, (tables[c.table], []))
        audit_input[c.table] = (df, [*cols, c.column])
    audit = narrowing_audit(audit_input, target)
    # One row per audited column: a bounded report, read to decide.
    rows = audit.collect()
    fits = all(r["n_out_of_range"] == 0 for r in rows)
    if fits:
        migrate_tables(spark, tables, family_changes(columns, target), out, "narrow")
    return spark.createDataFrame(
        [(*r, fits) for r in rows],
        "table_name string, column_name string, n_rows bigint, n_null bigint, min_value bigint, "
        "max_value bigint, n_out_of_range bigint, rolled_back boolean")


def _uses(obj_columns: Sequence[str], changed: set[str]) -> bool:
    return bool(set(obj_columns) & changed)


def migrate_with_dependents(spark: SparkSession, df: DataFrame, spec: TableSpec,
                            changes: Mapping[str, str], out: str) -> DataFrame:
    """Widen one table, recheck its keys, and rebuild what uses a changed column.

    Writes the widened table under ``out``, checks its primary and unique
    keys (a violation raises before any rebuild), then rebuilds every sorted
    copy and statistics profile whose key or carried columns include a
    changed column.  Returns ``object, kind, n_rows``: rows stored for keys
    and copies, rows profiled for statistics.
    """
    changed = set(changes)
    col_changes = [ColumnChange(spec.name, c, t, c not in spec.not_null) for c, t in changes.items()]
    table_path = f"{out}/{spec.name}"
    migrate_table(df, col_changes, "widen").write.parquet(table_path)
    table = spark.read.parquet(table_path)
    n_table = table.count()
    report: list[tuple[str, str, int]] = []
    if spec.primary_key:
        bad = check_primary_key(table, spec.primary_key)
        if not bad.isEmpty():
            raise MigrationCheckFailed(f"{spec.name}: primary key {spec.primary_key} violated")
        report.append((spec.primary_key_name or f"pk_{spec.name}", "primary_key", n_table))
    for name, keys in spec.unique_keys.items():
        if not check_unique(table, keys).isEmpty():
            raise MigrationCheckFailed(f"{spec.name}: unique key {name} {keys} violated")
        report.append((name, "unique", n_table))
    for copy in spec.copies:
        if not _uses([*copy.keys, *copy.include], changed):
            continue
        back = write_covering(table, f"{out}/{copy.name}", list(copy.keys), list(copy.include),
                              compression=copy.compression)
        report.append((copy.name, "index", back.count()))
    for name, cols in spec.statistics.items():
        if not _uses(cols, changed):
            continue
        profile = prefix_density(table, cols)
        profile.write.parquet(f"{out}/{name}")
        n_rows = spark.read.parquet(f"{out}/{name}").agg(F.max("n_rows")).first()[0] or 0
        report.append((name, "statistics", int(n_rows)))
    return spark.createDataFrame(report, "object string, kind string, n_rows bigint")


def rebuild_sorted_copies(spark: SparkSession, df: DataFrame, key: Sequence[str],
                          copies: Sequence[SortedCopy], out: str,
                          clustered_name: str = "clustered") -> DataFrame:
    """Check the primary key, then write the clustered table and each copy.

    Returns ``object, n_rows, key_valid``.  The clustered table is written
    only if its key holds (``key_valid`` true); the copies carry no key
    rule and are always valid.
    """
    valid = check_primary_key(df, key).isEmpty()
    rows = []
    if valid:
        back = write_clustered(df, f"{out}/{clustered_name}", list(key))
        rows.append((clustered_name, back.count(), True))
    else:
        rows.append((clustered_name, df.count(), False))
    for copy in copies:
        back = write_covering(df, f"{out}/{copy.name}", list(copy.keys), list(copy.include),
                              compression=copy.compression)
        rows.append((copy.name, back.count(), True))
    return spark.createDataFrame(rows, "object string, n_rows bigint, key_valid boolean")


def rebuild_fact_layouts(spark: SparkSession, facts: Mapping[str, DataFrame], out: str,
                         n: int = 256) -> DataFrame:
    """For each fact table: an entity layout (one folder per ``key mod n``,
    partition ids recomputed, sorted by entity) and a batch-keyed copy
    (batch id and statistic, sorted by batch).  Returns table_name, layout,
    n_rows and n_partition_fixed (stored partition ids that were wrong)."""

    def one(table: str) -> list[tuple[str, str, int, int]]:
        df = facts[table]
        counts = df.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(~F.col("partition_id").eqNullSafe(
                F.pmod(F.col("key_element_id"), F.lit(n)).cast("int"))).alias("fixed"),
        ).first()
        entity = write_modulus_partitioned(df, f"{out}/{table}/entity", n=n)
        batch = write_covering(df, f"{out}/{table}/batch", ["batch_log_id"], ["stat_id"], spread=True)
        return [(table, "entity", entity.count(), int(counts["fixed"])),
                (table, "batch", batch.count(), 0)]

    rows = [row for table_rows in each_table(one, facts).values() for row in table_rows]
    return spark.createDataFrame(
        rows, "table_name string, layout string, n_rows bigint, n_partition_fixed bigint")


def statistics_objects(tables: Mapping[str, DataFrame],
                       objects: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Density profile of every statistics object: table_name, columns,
    n_rows, n_distinct, density, one row per leading prefix."""
    parts = [prefix_density(tables[t], cols).select(
        F.lit(t).alias("table_name"), F.col("prefix").alias("columns"), "n_rows", "n_distinct", "density")
        for t, cols in objects]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
