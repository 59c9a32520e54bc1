"""Sorted, projected and partitioned Parquet layouts.

A clustered table is range-partitioned on its key and sorted within each
task, so every file holds one ascending key range and ranges never overlap;
Parquet row-group statistics then let key filters skip most of a table.  A
covering copy is the same for a projection.  The modulus layout gives each
entity partition number its own folder so entity lookups prune folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.functions.columns import modulus_partition
from keyshift.functions.tasks import tasks_for


def _writer(df: DataFrame, compression: str | None, mode: str):
    w = df.write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    return w


def _range_sorted(df: DataFrame, keys: Sequence[str], spread: Sequence[str] = ()) -> DataFrame:
    # ``spread`` columns follow the keys in the range key, so a single hot
    # key value can still be split over several tasks and files.
    order = [*keys, *[c for c in spread if c not in keys]]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], compression: str | None = None,
                    mode: str = "errorifexists", spread: Sequence[str] = ()) -> DataFrame:
    """Write the whole table in ascending ``keys`` order, files with disjoint
    key ranges, and return the table read back from ``path``."""
    _writer(_range_sorted(df, list(keys), spread), compression, mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_clustered_distinct(df: DataFrame, path: str, keys: Sequence[str],
                             compression: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write one copy of each distinct row, clustered like :func:`write_clustered`.

    The range key is ``keys`` followed by every other column, so identical
    rows (nulls equal) always share a partition.  That range partitioning
    already satisfies the distribution the deduplication needs, so the
    table crosses the network once, not once to deduplicate and once more
    to sort.  Returns the table read back from ``path``.
    """
    order = [*keys, *[c for c in df.columns if c not in keys]]
    distinct = df.repartitionByRange(tasks_for(df), *order).dropDuplicates()
    _writer(distinct.sortWithinPartitions(*order), compression, mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_covering(df: DataFrame, path: str, keys: Sequence[str], include: Sequence[str] = (),
                   partition_by: str | None = None, compression: str | None = None,
                   mode: str = "errorifexists", spread: bool = False) -> DataFrame:
    """Write a sorted copy holding only the key, carried and partition columns.

    Every row is kept (nothing is filtered or deduplicated).  Files hold disjoint
    key ranges.  With ``spread``, for keys of which one value may hold a large part
    of the table, such a value is split over several tasks and files, which are then
    disjoint by key and carried columns together.  Returns the copy read back, columns
    in ``keys + include`` order.
    """
    cols = [*keys, *[c for c in include if c not in keys]]
    if partition_by and partition_by not in cols:
        cols.append(partition_by)
    order = [*keys, *[c for c in cols if spread and c not in keys]]
    # Ranges cut by their compressed size could hold thirty times as much in memory.
    sorted_df = df.select(*cols).repartitionByRange(tasks_for(df), *order).sortWithinPartitions(*order)
    w = _writer(sorted_df, compression, mode)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path).select(*cols)


def modulus_layout(df: DataFrame, key: str = "key_element_id", n: int = 256,
                   partition_col: str = "partition_id") -> DataFrame:
    """``df`` with ``partition_col`` recomputed as the non-negative ``key mod n``."""
    return df.withColumn(partition_col, modulus_partition(F.col(key), n))


def write_modulus_partitioned(df: DataFrame, path: str, key: str = "key_element_id", n: int = 256,
                              partition_col: str = "partition_id", compression: str | None = None,
                              mode: str = "errorifexists") -> DataFrame:
    """Write one folder per ``key mod n`` value, rows sorted by ``key`` in each.

    The partition column is recomputed, replacing any stored value.  Rows
    are range-partitioned on (partition, key, other columns), so a folder
    holding a hot entity is written by several tasks into several files,
    each sorted by key, with disjoint ranges.  Returns the table read back,
    in the input's column order.
    """
    cols = df.columns
    laid = modulus_layout(df, key, n, partition_col)
    spread = [c for c in cols if c not in (partition_col, key)]
    order = [partition_col, key, *spread]
    sorted_df = laid.repartitionByRange(*order).sortWithinPartitions(*order)
    _writer(sorted_df, compression, mode).partitionBy(partition_col).parquet(path)
    back = df.sparkSession.read.schema(laid.schema).parquet(path)
    return back.select(*[F.col(c).cast(df.schema[c].dataType) if c == partition_col else F.col(c)
                         for c in cols])
