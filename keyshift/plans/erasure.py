"""Handing over all facts about some entities and erasing them from the store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.operators.fingerprint import added, fingerprint_of
from keyshift.operators.lookups import entity_lookup
from keyshift.operators.relate import attach_batch, union_typed
from keyshift.plans.migration import MigrationCheckFailed, each_table
from keyshift.sources.folders import FolderTable

BATCH_COLUMNS = ["stat_group_id", "date_activated"]


def export_entities(stores: Mapping[str, FolderTable], ids: DataFrame, log: DataFrame) -> DataFrame:
    """Every fact about the entities in the first column of ``ids``, of all value types.

    ``stores`` holds the fact tables by value type.  Only the folders that the entities map
    to are read.  Each row has value_type, its keys, its batch's stat_group_id and
    date_activated (null for a null or unknown batch), and its value in the column of its
    type.
    """
    found = {t: entity_lookup(store.read(store.numbers_of(ids)), ids) for t, store in stores.items()}
    facts = union_typed(found, ("key_element_id", "stat_id", "batch_log_id"))
    values = [c for c in facts.columns if c.startswith("value_") and c != "value_type"]
    return attach_batch(facts, log, BATCH_COLUMNS).select(
        "value_type", "key_element_id", "stat_id", "batch_log_id", *BATCH_COLUMNS, *values)


def erase_entities(store: FolderTable, ids: DataFrame) -> FolderTable:
    """The table without the rows of the entities in the first column of ``ids``.

    Only folders that hold such rows are rewritten.  The new folders are checked before they
    take effect: together with the erased rows they must hold exactly what was there.
    """
    key = store.key
    ids = ids.select(F.col(ids.columns[0]).alias(key)).filter(F.col(key).isNotNull())
    hit = entity_lookup(store.read(store.numbers_of(ids)), ids).select(key)
    numbers = store.numbers_of(hit)
    if not numbers:
        return store
    before = store.read(numbers)
    erased = fingerprint_of(entity_lookup(before, ids))

    def check(rest: DataFrame) -> None:
        if not entity_lookup(rest, ids).isEmpty() or added(fingerprint_of(rest), erased) != fingerprint_of(before):
            raise MigrationCheckFailed(f"{store.path}: folders {numbers} hold wrong rows after erasing")

    return store.replace(numbers, before.join(ids, key, "left_anti").select(*before.columns), check)


def export_and_erase(stores: Mapping[str, FolderTable], ids: DataFrame, log: DataFrame, export: str) -> DataFrame:
    """Write all facts about the entities to ``export``, then erase them from every table.

    Returns the export as written.  If the export fails, nothing is erased; if erasing
    stops, running it again (to another ``export``) finishes it.
    """
    spark = log.sparkSession
    export_entities(stores, ids, log).write.parquet(export)
    each_table(lambda t: erase_entities(stores[t], ids), stores)
    return spark.read.parquet(export)
