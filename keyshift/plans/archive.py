"""Splitting fact tables into what is still needed and what later batches replaced."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.operators.facts import STATES, with_state
from keyshift.operators.fingerprint import added, fingerprint, fingerprint_of
from keyshift.plans.migration import MigrationCheckFailed, each_table

ARCHIVED = ["superseded"]
LIVE = [state for state in STATES if state not in ARCHIVED]


def read_states(spark: SparkSession, path: str, schema: T.StructType, states: list[str]) -> DataFrame:
    """The rows in the given states of a table written by :func:`archive_superseded`, with
    their ``state``.  Other states' folders are not read."""
    schema = T.StructType([*schema.fields, T.StructField("state", T.StringType())])
    return spark.read.schema(schema).parquet(path).filter(F.col("state").isin(states))


def archive_superseded(spark: SparkSession, facts: Mapping[str, DataFrame], log: DataFrame, out: str) -> DataFrame:
    """Write each fact table to ``<out>/<table>``, one folder per state, in one pass.

    The folders of the states in LIVE are the live table, the others the archive; together
    they are checked to hold exactly the source's rows.  Returns table_name, state, n_rows
    and n_entities, a row for each state of every table.  The live table has nothing to
    archive.
    """
    def one(table: str) -> list[tuple]:
        source, path = facts[table], f"{out}/{table}"
        with_state(source, log).write.partitionBy("state").parquet(path)
        written = read_states(spark, path, source.schema, STATES)
        # Both the proof and the report come from one scan of what was written.  The entity is
        # wrapped so that a null one counts as well.
        states = written.groupBy("state").agg(
            fingerprint(written.select(*source.columns)).alias("print"),
            F.count_distinct(F.struct("key_element_id")).alias("n_entities")).collect()
        if added(*(r["print"] for r in states)) != fingerprint_of(source):
            raise MigrationCheckFailed(f"{table}: live table and archive differ from the source")
        # A fingerprint starts with the number of rows.
        found = {r["state"]: (r["print"][0], r["n_entities"]) for r in states}
        return [(table, state, *found.get(state, (0, 0))) for state in STATES]

    rows = [row for report in each_table(one, facts).values() for row in report]
    return spark.createDataFrame(rows, "table_name string, state string, n_rows bigint, n_entities bigint")
