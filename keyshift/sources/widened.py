"""Reading files written before and after a column widening as one table.

Spark's schema inference over mixed Parquet files may pick the narrow type
and read a large value wrapped (40000 as -25536) without an error, and
``mergeSchema`` refuses the mix outright.  ``read_widened`` checks each
path's own schema first, refuses a requested schema narrower than any file,
and reads every path with the requested wide schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyshift.functions.columns import type_width


class SchemaNarrowerThanFiles(ValueError):
    """The requested schema would read some file's values at a narrower type."""


def _integer(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def check_read_schema(file_schema: T.StructType, wanted: T.StructType, path: str) -> None:
    """Raise unless ``wanted`` reads every column of ``file_schema`` losslessly."""
    have = {f.name: f.dataType for f in file_schema.fields}
    for f in wanted.fields:
        if f.name not in have:
            continue
        old = have[f.name]
        if old == f.dataType:
            continue
        if _integer(old) and _integer(f.dataType):
            if type_width(f.dataType) < type_width(old):
                raise SchemaNarrowerThanFiles(
                    f"{path}: column {f.name} is {old.simpleString()} in the files, "
                    f"requested {f.dataType.simpleString()}")
            continue
        raise SchemaNarrowerThanFiles(
            f"{path}: column {f.name} is {old.simpleString()}, requested {f.dataType.simpleString()}")


def read_widened(spark: SparkSession, paths: Sequence[str], schema: T.StructType | str) -> DataFrame:
    """Read ``paths`` (each one schema version of the same table) at ``schema``.

    Each path's schema is read from its own files before any data; a
    requested integer type narrower than a file's raises
    :class:`SchemaNarrowerThanFiles`.  Files are never rewritten.
    """
    wanted = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    for p in paths:
        check_read_schema(spark.read.parquet(p).schema, wanted, p)
    return spark.read.schema(wanted).parquet(*paths)
