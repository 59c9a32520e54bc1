"""Tables stored in one folder per entity partition, of which single folders can be replaced.

Parquet files can't be changed, and rewriting a large table to take out a few rows is slow.
Here a manifest names the current files of each folder.  Replacing some folders writes only
their rows, to a new place, and then publishes a new manifest; readers see either the old
table or the new one, and the other folders stay as they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.functions.columns import modulus_partition
from keyshift.session import list_names, publish, read_marker
from keyshift.sources.layout import write_modulus_partitioned

FOLDER = "entity_folder"


class FolderTable:
    """A table at ``path`` with one folder per ``key`` modulo ``n``.

    Assumes one writer at a time; of two that publish at once, the second fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        manifests = [name for name in list_names(spark, f"{path}/manifests") if name.endswith(".json")]
        if not manifests:
            raise FileNotFoundError(f"no table in {path}")
        self.version = int(manifests[-1].removesuffix(".json"))
        manifest = json.loads(read_marker(spark, f"{path}/manifests/{manifests[-1]}"))
        self.key, self.n = manifest["key"], manifest["n"]
        self.schema = T.StructType.fromJson(manifest["schema"])
        self.folders = {int(number): place for number, place in manifest["folders"].items()}

    @classmethod
    def create(cls, df: DataFrame, path: str, key: str = "key_element_id", n: int = 256) -> FolderTable:
        """Store ``df``, columns as they are, as a new table."""
        new = object.__new__(cls)
        new.spark, new.path, new.version, new.key, new.n = df.sparkSession, path, -1, key, n
        new.schema, new.folders = df.schema, {}
        return new._publish(new._write(df))

    def _write(self, df: DataFrame) -> dict[int, str]:
        place = f"parts/{uuid.uuid4().hex[:12]}"
        write_modulus_partitioned(df, f"{self.path}/{place}", key=self.key, n=self.n, partition_col=FOLDER)
        return {int(name.partition("=")[2]): f"{place}/{name}"
                for name in list_names(self.spark, f"{self.path}/{place}") if name.startswith(f"{FOLDER}=")}

    def _publish(self, folders: dict[int, str]) -> FolderTable:
        manifest = {"key": self.key, "n": self.n, "schema": self.schema.jsonValue(), "folders": folders}
        publish(self.spark, f"{self.path}/manifests/{self.version + 1:09d}.json", json.dumps(manifest))
        return FolderTable(self.spark, self.path)

    def numbers_of(self, ids: DataFrame | Iterable[int | None]) -> list[int]:
        """The folders that the ids (a list, or the first column of a table) map to: at most
        ``n``.  Nulls map to none."""
        if not isinstance(ids, DataFrame):
            return sorted({i % self.n for i in ids if i is not None})
        # A set combines on every task, so nothing is shuffled by id.
        return sorted(ids.agg(F.collect_set(modulus_partition(F.col(ids.columns[0]), self.n))).first()[0])

    def read(self, numbers: Iterable[int] | None = None) -> DataFrame:
        """The rows of the given folders, or all rows; other folders are not opened."""
        wanted = self.folders if numbers is None else [number for number in numbers if number in self.folders]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{self.folders[n]}" for n in wanted])

    def replace(self, numbers: Iterable[int], df: DataFrame, check: Callable[[DataFrame], None]) -> FolderTable:
        """The table with the rows of the given folders replaced by those of ``df``.

        ``check`` gets the rows as written and may raise; then the table stays as it was.
        """
        numbers = set(numbers)
        written = self._write(df)
        if not written.keys() <= numbers:
            raise ValueError(f"rows for other folders than {sorted(numbers)}")
        kept = {number: place for number, place in self.folders.items() if number not in numbers}
        new = object.__new__(FolderTable)
        new.__dict__.update(self.__dict__, folders=written)
        check(new.read())
        return self._publish(kept | written)
