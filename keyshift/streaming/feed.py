"""Streaming versions of the feed merge and the arrival and fact tallies.

Each stream runs as Structured Streaming micro-batches.  A micro-batch
reduces its rows to a small partial result (latest feed row per batch id,
counts per window and id, sums per batch and statistic) and writes it to
its own folder; a commit marker per epoch is written only after the folder
is complete, and a replayed epoch whose marker exists is skipped.  With the
stream's checkpoint this gives exactly-once results across restarts.
Final results merge the committed partials with a batch aggregation.

Every ``compact_every`` epochs the partials are merged into one folder (a
re-aggregation of the same kind), so a stream that runs for months still
reads a bounded number of folders.

Late rows need no watermark: partials are keyed by event time (or batch
id), so a row arriving arbitrarily late lands in its own window when the
partials are merged, and no per-key state has to be held in executor
memory between micro-batches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.operators.batchlog import latest_feed_rows, merge_latest, missing_required, split_feed
from keyshift.session import is_file, list_names, path_exists, write_marker

BatchStep = Callable[[DataFrame], dict[str, DataFrame]]


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` read as a stream with a fixed schema.

    ``path`` is a folder that receives files; a table stored as one file is
    watched through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).option("recursiveFileLookup", "false").parquet(folder)
    return reader.parquet(path)


# Epoch markers are filed in folders of this many epochs, so readers can skip
# the folders a compaction already covers.
EPOCHS_PER_FOLDER = 1000


def _commit_path(state_dir: str, epoch: int) -> str:
    return f"{state_dir}/_commits/{epoch // EPOCHS_PER_FOLDER:09d}/epoch-{epoch:012d}.json"


Merge = Callable[[DataFrame], DataFrame]


def run_partials(stream: DataFrame, step: BatchStep, state_dir: str, checkpoint: str,
                 available_now: bool = True, merges: dict[str, Merge] | None = None,
                 compact_every: int = 100):
    """Run ``stream`` through ``step`` per micro-batch, committing each epoch's partials.

    ``step`` maps the micro-batch to ``{name: partial DataFrame}``; each
    partial is written under ``state_dir/<name>/`` in a fresh folder, then
    the epoch's marker records the folders.  Every ``compact_every``
    epochs, each partial named in ``merges`` is compacted (see
    :func:`compact`), so a long-running stream keeps a bounded number of
    folders to read.  With ``available_now`` the stream processes what has
    arrived and stops; otherwise the running query is returned.
    """
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, epoch: int) -> None:
        marker = _commit_path(state_dir, epoch)
        if path_exists(spark, marker):
            return
        locations = {}
        for name, part in step(batch).items():
            loc = f"{state_dir}/{name}/epoch-{epoch:012d}-{uuid.uuid4().hex[:8]}"
            part.write.parquet(loc)
            locations[name] = loc
        write_marker(spark, marker, json.dumps(locations))
        if merges and (epoch + 1) % compact_every == 0:
            for name, merge in merges.items():
                compact(spark, state_dir, name, merge)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _epoch_of(file_name: str) -> int:
    return int(file_name.split("-")[-1].split(".")[0])


def _committed_parts(spark: SparkSession, state_dir: str, name: str) -> tuple[list[str], int]:
    """Folders holding every committed partial called ``name``, and the last epoch they cover.

    The latest compaction of ``name`` (if any) stands for all epochs up to
    the one it covers; partials of later epochs follow it.  Markers are one
    small file per epoch or compaction; only their folder names are read.
    """
    folders: list[str] = []
    covered = -1
    compactions = f"{state_dir}/_compactions"
    if path_exists(spark, compactions):
        done = [(_epoch_of(r.file_name), json.loads(r.value)["folder"])
                for r in spark.read.text(compactions).select("value", "_metadata.file_name").collect()
                if r.file_name.startswith(f"{name}-upto-")]
        if done:
            covered, folder = max(done)
            folders.append(folder)
    last = covered
    commits = f"{state_dir}/_commits"
    # Only marker folders that can hold epochs after the compaction.
    recent = [f"{commits}/{d}" for d in list_names(spark, commits)
              if d.isdigit() and int(d) >= max(covered, 0) // EPOCHS_PER_FOLDER]
    if recent:
        for r in spark.read.text(recent).select("value", "_metadata.file_name").collect():
            epoch = _epoch_of(r.file_name)
            loc = json.loads(r.value).get(name)
            if epoch > covered and loc:
                folders.append(loc)
            last = max(last, epoch)
    return folders, last


def compact(spark: SparkSession, state_dir: str, name: str, merge: Merge) -> str | None:
    """Merge every committed partial called ``name`` into one new folder.

    ``merge`` must give the same result on its own output as on the
    partials it came from (a re-aggregation), so readers may combine the
    compacted folder with later partials.  The folder is written first and
    its marker last; a stop in between leaves the old partials in force.
    Returns the new folder, or None when there is at most one folder.
    """
    folders, last = _committed_parts(spark, state_dir, name)
    if len(folders) <= 1:
        return None
    folder = f"{state_dir}/_compacted/{name}/upto-{last:012d}-{uuid.uuid4().hex[:8]}"
    merge(spark.read.parquet(*folders)).write.parquet(folder)
    write_marker(spark, f"{state_dir}/_compactions/{name}-upto-{last:012d}.json", json.dumps({"folder": folder}))
    return folder


def committed(spark: SparkSession, state_dir: str, name: str, schema: T.StructType | str) -> DataFrame:
    """All committed partials called ``name`` (empty with ``schema`` if none)."""
    folders, _ = _committed_parts(spark, state_dir, name)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*folders)


# ------------------------------------------------------------- feed merge

def feed_upsert_step(batch: DataFrame) -> dict[str, DataFrame]:
    good, bad = split_feed(batch)
    return {"latest": latest_feed_rows(good), "quarantine": bad}


def _keep_rows(df: DataFrame) -> DataFrame:
    return df


# How each feed partial compacts: latest row per id again, quarantined rows kept.
FEED_MERGES: dict[str, Merge] = {"latest": latest_feed_rows, "quarantine": _keep_rows}


def feed_stream_result(spark: SparkSession, log: DataFrame, state_dir: str) -> DataFrame:
    """batch_log merged with the latest good row per id over every committed epoch."""
    latest = committed(spark, state_dir, "latest", LATEST_SCHEMA)
    return merge_latest(log, latest_feed_rows(latest))


def feed_quarantine(spark: SparkSession, state_dir: str, feed_schema: T.StructType) -> DataFrame:
    """Feed rows the stream refused, with the reason."""
    schema = T.StructType(feed_schema.fields + [T.StructField("reason", T.StringType())])
    return committed(spark, state_dir, "quarantine", schema)


LATEST_SCHEMA = (
    "batch_log_id bigint, org_id int, stat_group_id int, batch_start_date timestamp_ntz, "
    "batch_end_date timestamp_ntz, process_begin_date timestamp_ntz, processing_end_date timestamp_ntz, "
    "date_activated timestamp_ntz, batch_uid string, batch_process_id int, batch_process_uid string, "
    "received_at timestamp_ntz"
)


# ------------------------------------------------------- arrival windows

def arrival_window_step(batch: DataFrame) -> dict[str, DataFrame]:
    bad = F.col("org_id").isNull() | F.col("batch_start_date").isNull()
    part = batch.groupBy(
        F.window("received_at", "1 hour").start.alias("window_start"), "batch_log_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(bad).alias("n_bad"))
    return {"arrivals": part}


ARRIVALS_SCHEMA = "window_start timestamp_ntz, batch_log_id bigint, n_rows bigint, n_bad bigint"


def merge_arrivals(parts: DataFrame) -> DataFrame:
    """Arrival partials summed per (hour, batch id)."""
    return parts.groupBy("window_start", "batch_log_id").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("n_bad").cast("bigint").alias("n_bad"))


ARRIVAL_MERGES: dict[str, Merge] = {"arrivals": merge_arrivals}


def arrival_windows_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per arrival hour: n_rows, n_batches (distinct ids), n_bad, over all epochs."""
    per_id = merge_arrivals(committed(spark, state_dir, "arrivals", ARRIVALS_SCHEMA))
    return per_id.groupBy("window_start").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count("batch_log_id").cast("bigint").alias("n_batches"),
        F.sum("n_bad").cast("bigint").alias("n_bad"),
    )


# --------------------------------------------------------- fact tallies

def fact_count_step(batch: DataFrame) -> dict[str, DataFrame]:
    part = batch.groupBy("batch_log_id", "stat_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("stat_value").isNull()).alias("n_null"),
        F.sum("stat_value").cast("decimal(26,2)").alias("total"))
    return {"fact_counts": part}


FACT_COUNTS_SCHEMA = "batch_log_id bigint, stat_id int, n_rows bigint, n_null bigint, total decimal(26,2)"


def merge_fact_counts(parts: DataFrame) -> DataFrame:
    """Fact-count partials summed per (batch, statistic)."""
    return parts.groupBy("batch_log_id", "stat_id").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_null").cast("bigint").alias("n_null"),
        F.sum("total").cast("decimal(26,2)").alias("total"),
    )


FACT_COUNT_MERGES: dict[str, Merge] = {"fact_counts": merge_fact_counts}


def fact_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per (batch, statistic): n_rows, n_null and total over every committed epoch."""
    return merge_fact_counts(committed(spark, state_dir, "fact_counts", FACT_COUNTS_SCHEMA))


__all__ = [
    "ARRIVAL_MERGES",
    "FACT_COUNT_MERGES",
    "FEED_MERGES",
    "arrival_window_step",
    "arrival_windows_result",
    "committed",
    "compact",
    "fact_count_step",
    "fact_counts_result",
    "feed_quarantine",
    "feed_stream_result",
    "feed_upsert_step",
    "file_stream",
    "missing_required",
    "run_partials",
]
