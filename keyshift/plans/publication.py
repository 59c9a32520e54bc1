"""Publishing what external runs delivered, once per batch, although runs fail and are repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.functions.tasks import tasks_for
from keyshift.operators.fingerprint import fingerprint_of
from keyshift.plans.migration import MigrationCheckFailed
from keyshift.sources.folders import FolderTable

RUN, BATCH = "execution_event_id", "batch_log_id"


def _successful(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col(BATCH).isNotNull() & (F.lower(F.trim("status")) == "succeeded"))


def winning_runs(runs: DataFrame) -> DataFrame:
    """Per batch that any run names: n_runs and the successful run started last (ties go to
    the higher id), null if none was successful."""
    last = _successful(runs).groupBy(BATCH).agg(F.max(F.struct("started_at", RUN))[RUN].alias(RUN))
    return runs.filter(F.col(BATCH).isNotNull()).groupBy(BATCH).agg(F.count(F.lit(1)).alias("n_runs")).join(last, BATCH, "left")


def publish(runs: DataFrame, deliveries: DataFrame, path: str) -> FolderTable:
    """Bring the published table at ``path`` up to date: each batch has the rows, repeats
    included, that its winning run delivered, and no others.

    ``deliveries`` has the run and batch of each row beside its values.  Only folders of
    batches whose winning run has changed are rewritten.  They take effect together, so
    readers never see part of a batch, and publishing the same runs again changes nothing.
    """
    winners = winning_runs(runs).select(BATCH, RUN).filter(F.col(RUN).isNotNull())
    wanted = deliveries.join(winners, [BATCH, RUN], "left_semi").select(*deliveries.columns)
    try:
        table = FolderTable(runs.sparkSession, path)
    except FileNotFoundError:
        return FolderTable.create(wanted, path, key=BATCH)
    held = table.read().select(BATCH, RUN).distinct()
    new = wanted.select(BATCH, RUN).distinct().join(held, [BATCH, RUN], "left_anti")
    replaced = held.join(winners, [BATCH, RUN], "left_anti")
    changed = new.unionByName(replaced).select(BATCH).distinct()
    folders = table.numbers_of(changed)
    if not folders:
        return table
    rows = table.read(folders).join(changed, BATCH, "left_anti").unionByName(wanted.join(changed, BATCH, "left_semi"))

    def check(written: DataFrame) -> None:
        if fingerprint_of(written) != fingerprint_of(rows):
            raise MigrationCheckFailed(f"{path}: folders {folders} differ from what the runs delivered")

    return table.replace(folders, rows.select(*table.schema.names), check)


def publication_report(runs: DataFrame, deliveries: DataFrame, published: FolderTable) -> DataFrame:
    """One row per batch that any run names: batch_log_id, n_runs, execution_event_id (the
    winning run), n_published and n_lost (rows that another successful run had delivered and
    the winning one had not; of repeats, the surplus counts).  Offered and published rows
    are shuffled together, once."""
    values = [c for c in deliveries.columns if c != RUN]
    offered = deliveries.join(_successful(runs).select(BATCH, RUN), [BATCH, RUN], "left_semi").select(*values, RUN)
    held = published.read().select(*values)  # has no run here, which tells it from what runs offered
    both = offered.unionByName(held, allowMissingColumns=True).repartition(tasks_for(deliveries), *values)
    nothing = F.lit(0).cast("bigint")
    rows = both.groupBy(*values, RUN).agg(F.count(F.lit(1)).alias("n")).groupBy(*values).agg(*[
        F.coalesce(F.max(F.when(side, F.col("n"))), nothing).alias(name)
        for name, side in (("offered", F.col(RUN).isNotNull()), ("held", F.col(RUN).isNull()))])
    counts = rows.groupBy(BATCH).agg(F.sum("held").alias("n_published"), F.sum(F.col("offered") - F.col("held")).alias("n_lost"))
    return winning_runs(runs).join(counts, BATCH, "left").select(
        BATCH, "n_runs", RUN, *[F.coalesce(c, nothing).alias(c) for c in ("n_published", "n_lost")])
