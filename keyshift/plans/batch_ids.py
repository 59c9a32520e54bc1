"""Changes that follow a batch id into every table that names one: renumbering all
batches, and withdrawing some."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.functions.columns import INTEGER_RANGES
from keyshift.operators.relate import attach_batch
from keyshift.operators.sequence import ordered_positions
from keyshift.plans.catalog import BATCH_LINKS, BatchLink
from keyshift.plans.migration import MigrationCheckFailed, each_table

REKEY_REPORT = ("table_name string, column_name string, n_rows bigint, n_null bigint, min_value bigint, "
                "max_value bigint, id_sum bigint, fits_smallint boolean")


def _columns_by_table(links: Sequence[BatchLink]) -> dict[str, list[BatchLink]]:
    out: dict[str, list[BatchLink]] = {}
    for link in links:
        out.setdefault(link.table, []).append(link)
    return out


def number_batches(tables: Mapping[str, DataFrame], links: Sequence[BatchLink]) -> DataFrame:
    """old_id and new_id: all batch ids named anywhere, numbered from 1 in ascending order."""
    parts = [tables[link.table].select(F.col(link.column).cast("bigint").alias("old_id")).distinct() for link in links]
    ids = parts[0]
    for part in parts[1:]:
        ids = ids.unionByName(part)
    return ordered_positions(ids.filter("old_id is not null").distinct(), ["old_id"], pos="new_id")


def _replaced(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``column`` with each old id's new one.  Ids are attached like batch attributes, so
    rows without a batch don't meet in one task."""
    old = ids.select(F.col("old_id").alias(column), F.col("new_id").alias("_new"))
    new = F.col("_new").cast(df.schema[column].dataType)
    return attach_batch(df, old, ["_new"], on=column).withColumn(column, new).select(*df.columns)


def rekey_batches(spark: SparkSession, tables: Mapping[str, DataFrame], out: str,
                  links: Sequence[BatchLink] = BATCH_LINKS) -> DataFrame:
    """Renumber the batches without gaps in every column that ``links`` lists.

    The old and new ids are written to ``<out>/ids`` and each table with its new ids to
    ``<out>/<table>``; sources are untouched.  Rows, nulls, repeats and other columns stay,
    and equal ids stay equal across tables.  Returns one row per column: table_name,
    column_name, n_rows, n_null, min_value, max_value, id_sum and fits_smallint.
    """
    number_batches(tables, links).write.parquet(f"{out}/ids")
    ids = spark.read.parquet(f"{out}/ids")
    _, smallint = INTEGER_RANGES["smallint"]

    def sums(df: DataFrame, columns: Sequence[str]) -> list[tuple]:
        # One row of figures per table, all columns at once.
        figures = [f for c in columns for f in (
            F.count(F.lit(1)), F.count_if(F.col(c).isNull()), F.min(c), F.max(c), F.sum(F.col(c).cast("bigint")))]
        row = df.agg(*[f.alias(f"f{i}") for i, f in enumerate(figures)]).first()
        return [tuple(row[i:i + 5]) for i in range(0, len(row), 5)]

    def one(table: str) -> list[tuple]:
        columns = [link.column for link in by_table[table]]
        renumbered = tables[table]
        for column in columns:
            renumbered = _replaced(renumbered, column, ids)
        renumbered.write.parquet(f"{out}/{table}")
        after = sums(spark.read.parquet(f"{out}/{table}"), columns)
        if [f[:2] for f in after] != [f[:2] for f in sums(tables[table], columns)]:
            raise MigrationCheckFailed(f"{table}: rows or nulls changed while its batches were renumbered")
        return [(table, c, *f, f[3] is None or f[3] <= smallint) for c, f in zip(columns, after)]

    by_table = _columns_by_table(links)
    rows = [row for report in each_table(one, by_table).values() for row in report]
    return spark.createDataFrame(rows, REKEY_REPORT)


def withdraw_batches(spark: SparkSession, tables: Mapping[str, DataFrame], batch_ids: DataFrame, out: str,
                     links: Sequence[BatchLink] = BATCH_LINKS) -> DataFrame:
    """Remove what the given batches wrote and every reference to them.

    ``batch_ids`` holds ids in its first column; nulls and ids that batch_log lacks are
    ignored.  A row goes if one of its ``delete`` links names a withdrawn batch; in rows that
    stay, ``unlink`` columns that name one become null.  Each table is written in one pass:
    what remains to ``<out>/<table>/withdrawn=false`` and the removed rows, unchanged, to
    ``withdrawn=true``; sources are untouched.  Returns table_name, n_before, n_removed,
    n_unlinked and n_after.  Withdrawing the same batches again changes nothing.
    """
    log = tables["batch_log"].select(F.col("batch_log_id").cast("bigint").alias("id"))
    batch_ids.select(F.col(batch_ids.columns[0]).cast("bigint").alias("id")).distinct().join(
        log, "id", "left_semi").write.parquet(f"{out}/ids")
    ids = spark.read.parquet(f"{out}/ids")

    def one(table: str) -> tuple:
        source, by_rule = tables[table], {"delete": F.lit(False)}
        marked = source
        for link in by_table[table]:
            mark = f"_names_{link.column}"
            hits = ids.select(F.col("id").alias(link.column), F.lit(True).alias(mark))
            marked = attach_batch(marked, hits, [mark], on=link.column)
            if link.rule == "delete":
                by_rule["delete"] |= F.coalesce(mark, F.lit(False))
        unlinked = [link.column for link in by_table[table] if link.rule == "unlink"]
        marked = marked.withColumn("withdrawn", by_rule["delete"])
        for column in unlinked:
            named = F.coalesce(f"_names_{column}", F.lit(False)) & ~F.col("withdrawn")
            marked = marked.withColumn(column, F.when(~named, F.col(column)))
        marked.select(*source.columns, "withdrawn").write.partitionBy("withdrawn").parquet(f"{out}/{table}")
        remaining, removed = (withdrawn_part(spark, out, table, source, part) for part in (False, True))

        def nulls(df: DataFrame) -> int:
            return sum(df.agg(F.count(F.lit(1)) * 0, *[F.count_if(F.col(c).isNull()) for c in unlinked]).first())
        n_before, n_removed, n_after = source.count(), removed.count(), remaining.count()
        n_unlinked = nulls(remaining) + nulls(removed) - nulls(source) if unlinked else 0
        left = [link.column for link in by_table[table] if not remaining.join(
            ids, remaining[link.column] == ids["id"], "left_semi").isEmpty()]
        if left or n_removed + n_after != n_before:
            raise MigrationCheckFailed(f"{table}: rows were lost or still name withdrawn batches in {left}")
        return table, n_before, n_removed, n_unlinked, n_after

    by_table = _columns_by_table(links)
    return spark.createDataFrame(
        [*each_table(one, by_table).values()],
        "table_name string, n_before bigint, n_removed bigint, n_unlinked bigint, n_after bigint")


def withdrawn_part(spark: SparkSession, out: str, table: str, source: DataFrame, removed: bool) -> DataFrame:
    """The rows of ``table`` that :func:`withdraw_batches` removed, or those that remain."""
    schema = T.StructType([*source.schema.fields, T.StructField("withdrawn", T.BooleanType())])
    written = spark.read.schema(schema).parquet(f"{out}/{table}")
    return written.filter(F.col("withdrawn") == removed).select(*source.columns)
