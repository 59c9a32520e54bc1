"""Column expressions and joins shared by the text operators."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import keyshift
from keyshift.session import scratch_root

# Rows a table may have to be sent to every executor; beyond it, joins shuffle.
BROADCAST_ROWS = 200_000


def text_or_empty(text: Column) -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased; every other character stays as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256_of(text: Column) -> Column:
    """Lower-case hex digest of the text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder,
    so later steps reread it and a lost executor costs no recomputation."""
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(left: DataFrame, right: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join a large table with one that is usually small and has few rows per key.

    ``right`` is computed and counted: up to BROADCAST_ROWS rows it is sent to every
    executor.  Beyond that both sides are shuffled.  As ``right`` is read from where it
    was kept, adaptive execution can then split the rows of a frequent key over tasks.
    """
    right = settled(right)
    return left.join(F.broadcast(right) if right.count() <= BROADCAST_ROWS else right, on, how)


def with_library(spark: SparkSession) -> SparkSession:
    """The session, its Python workers able to import this library: its sources go to
    them once per Spark application, so they need no installation of their own."""
    context = spark.sparkContext
    package = Path(keyshift.__file__).parent
    if not getattr(context, "_has_keyshift", False):
        archive = Path(tempfile.mkdtemp(prefix="keyshift-library-"), "keyshift_library.zip")
        with zipfile.ZipFile(archive, "w") as files:
            for source in sorted(package.rglob("*.py")):
                files.write(source, source.relative_to(package.parent))
        context.addPyFile(str(archive))
        context._has_keyshift = True
    return spark
