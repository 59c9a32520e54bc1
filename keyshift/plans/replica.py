"""Bringing a drifted copy of a table back in line with the original."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.functions.columns import modulus_partition
from keyshift.operators.fingerprint import added, fingerprint, fingerprint_of
from keyshift.plans.migration import MigrationCheckFailed, each_table
from keyshift.sources.folders import FolderTable


def differing_folders(store: FolderTable, copy: FolderTable) -> dict[int, list[int]]:
    """The folders that hold different rows, repeats included, each with the fingerprint that it
    has in the store.  Each side is scanned once and only fingerprints, one per folder, are
    compared."""
    def prints(table: FolderTable) -> dict[int, list[int]]:
        rows = table.read()
        folder = modulus_partition(F.col(table.key), table.n).alias("folder")
        return {row["folder"]: row["print"] for row in rows.groupBy(folder).agg(fingerprint(rows).alias("print")).collect()}

    ours, theirs = prints(store), prints(copy)
    return {f: ours.get(f, added()) for f in sorted(ours.keys() | theirs.keys()) if ours.get(f) != theirs.get(f)}


def surplus_rows(store: FolderTable, copy: FolderTable, folders: list[int]) -> DataFrame:
    """Per folder: n_store and n_copy (rows), n_missing and n_extra (rows that only the store
    or only the copy has, each surplus repeat counted)."""
    sides = [table.read(folders).select(*store.schema.names, F.lit(ours).alias("_ours")) for table, ours in ((store, True), (copy, False))]
    rows = sides[0].unionByName(sides[1]).groupBy(*store.schema.names).agg(
        F.count_if("_ours").alias("ours"), F.count_if(~F.col("_ours")).alias("theirs"))
    more = F.col("ours") - F.col("theirs")
    return rows.groupBy(modulus_partition(F.col(store.key), store.n).alias("folder")).agg(
        F.sum("ours").alias("n_store"), F.sum("theirs").alias("n_copy"),
        F.sum(F.greatest(more, F.lit(0))).alias("n_missing"), F.sum(F.greatest(-more, F.lit(0))).alias("n_extra"))


def repair_replica(stores: Mapping[str, FolderTable], copies: Mapping[str, FolderTable]) -> DataFrame:
    """Make every copy equal to its store by rewriting only the folders that differ.

    Both sides must have the same key and number of folders.  The new folders are compared
    with the store before they take effect.  Returns what differed, one row per table and
    folder (see ``surplus_rows``); a second run finds nothing.
    """
    def repair(name: str) -> DataFrame:
        store, copy = stores[name], copies[name]
        differing = differing_folders(store, copy)
        folders = list(differing)
        if folders:
            def check(written: DataFrame) -> None:
                if fingerprint_of(written) != added(*differing.values()):
                    raise MigrationCheckFailed(f"{copy.path}: folders {folders} differ from {store.path} after the repair")

            copy.replace(folders, store.read(folders), check)
        # ``copy`` still reads the version before the repair, whose files stay in place.
        return surplus_rows(store, copy, folders).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, each_table(repair, stores).values())
