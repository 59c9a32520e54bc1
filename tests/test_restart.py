"""Stopping and restarting: streams neither lose nor double rows, and a
migration resumes without redoing finished tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from keyshift.jobs import migration as migration_jobs
from keyshift.jobs import streams as stream_jobs
from keyshift.operators.batchlog import upsert_feed
from keyshift.operators.migrate import NullInRequiredColumn
from keyshift.plans import migration
from keyshift.plans.catalog import FamilyColumn
from keyshift.plans.migration import ColumnChange, migrate_tables
from keyshift.session import RUN_KEY
from keyshift.sources.store import read_table
from keyshift.streaming import feed as streams

from oracle import rows_of

LOG = ("batch_log_id bigint, org_id int, stat_group_id int, batch_start_date timestamp_ntz, "
       "batch_end_date timestamp_ntz, process_begin_date timestamp_ntz, processing_end_date timestamp_ntz, "
       "date_activated timestamp_ntz, batch_uid string, batch_process_id int, batch_process_uid string")
FEED = ("batch_log_id bigint, org_id int, stat_group_id int, batch_start_date timestamp_ntz, "
        "batch_end_date timestamp_ntz, process_begin_date timestamp_ntz, processing_end_date timestamp_ntz, "
        "date_activated timestamp_ntz, batch_uid string, batch_process_uid string, received_at timestamp_ntz")


def _t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def _log(spark):
    return spark.createDataFrame([
        (1, 10, 7, _t(1), _t(2), _t(2, 1), _t(2, 2), _t(2, 3), "A-1", 5, "RUN-1"),
        (2, 11, 7, _t(2), None, _t(3, 1), None, None, "A-2", 0, "RUN-2"),
    ], LOG)


def _feed_files(spark, folder):
    """Feed rows in four files: a re-send, a late older version, a new id,
    an exact repeat and a row missing its organisation."""
    rows = [
        (1, 10, 7, _t(1), _t(2), _t(2, 1), _t(2, 2), _t(5), "A-1", "RUN-1", _t(6)),
        (3, 12, 8, _t(3), _t(4), _t(4, 1), _t(4, 2), _t(4, 3), "A-3", "RUN-3", _t(7)),
        (3, 12, 8, _t(3), _t(4), _t(4, 1), _t(4, 2), _t(4, 3), "A-3", "RUN-3", _t(7)),
        (1, 10, 7, _t(1), _t(2), _t(2, 1), _t(2, 2), _t(3), "a-1", "RUN-1", _t(5)),
        (4, None, 8, _t(3), _t(4), _t(4, 1), None, None, "A-4", "RUN-4", _t(8)),
        (2, 11, 7, _t(2), _t(3), _t(3, 1), _t(3, 2), _t(3, 3), "A-2", "RUN-2", _t(9)),
    ]
    for i, chunk in enumerate([rows[0:2], rows[2:3], rows[3:5], rows[5:6]]):
        spark.createDataFrame(chunk, FEED).write.mode("append").parquet(os.path.join(folder, f"part{i}"))
    return spark.read.option("recursiveFileLookup", "true").parquet(folder)


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("compact_every", [100, 2])
def test_feed_stream_restart_neither_loses_nor_doubles(spark, scratch, monkeypatch, compact_every):
    if compact_every == 2:
        # Small marker folders, so readers skip folders a compaction covers.
        monkeypatch.setattr(streams, "EPOCHS_PER_FOLDER", 2)
    source = os.path.join(scratch, "feed")
    feed = _feed_files(spark, source)
    expected = rows_of(upsert_feed(_log(spark), feed))
    state, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")
    seen = []

    def stopping_step(batch):
        # Stop while the third micro-batch is being written.
        if len(seen) == 2:
            raise Stop("stopped")
        seen.append(1)
        return streams.feed_upsert_step(batch)

    def stream():
        return spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(source)

    def run(step):
        streams.run_partials(stream(), step, state, checkpoint, merges=streams.FEED_MERGES,
                             compact_every=compact_every)

    with pytest.raises(Exception):
        run(stopping_step)
    assert rows_of(streams.feed_stream_result(spark, _log(spark), state)) != expected
    run(streams.feed_upsert_step)
    assert rows_of(streams.feed_stream_result(spark, _log(spark), state)) == expected
    # A further run finds nothing new and changes nothing.
    run(streams.feed_upsert_step)
    assert rows_of(streams.feed_stream_result(spark, _log(spark), state)) == expected
    compactions = os.path.join(state, "_compactions")
    names = sorted(f for f in os.listdir(compactions) if not f.startswith(".")) if os.path.exists(compactions) else []
    if compact_every == 2:
        assert any(n.startswith("latest-upto-") for n in names)
        assert any(n.startswith("quarantine-upto-") for n in names)
        assert len([d for d in os.listdir(os.path.join(state, "_commits")) if not d.startswith(".")]) > 1
    else:
        assert names == []
    quarantined = streams.feed_quarantine(spark, state, feed.schema).collect()
    assert [(r.batch_log_id, r.reason) for r in quarantined] == [(4, "missing_required:org_id")]


@pytest.mark.parametrize("compact_every", [100, 3])
def test_fact_stream_counts_survive_a_restart(spark, scratch, compact_every):
    source = os.path.join(scratch, "facts")
    rows = [(1, 10, 100, 1.5, 1), (1, 11, 100, None, 1), (2, 10, 100, 2.0, None), (2, 10, 100, 2.0, None)]
    schema = "partition_id int, key_element_id bigint, stat_id int, stat_value double, batch_log_id bigint"
    for i, r in enumerate(rows):
        spark.createDataFrame([r], schema).write.parquet(os.path.join(source, f"f{i}"))
    files = spark.read.option("recursiveFileLookup", "true").parquet(source)
    df = files.withColumn("stat_value", F.col("stat_value").cast("decimal(16,2)"))
    state, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")

    def stream():
        return spark.readStream.schema(files.schema).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(source) \
            .withColumn("stat_value", F.col("stat_value").cast("decimal(16,2)"))

    calls = []

    def stopping_step(batch):
        if len(calls) == 1:
            raise Stop("stopped")
        calls.append(1)
        return streams.fact_count_step(batch)

    with pytest.raises(Exception):
        streams.run_partials(stream(), stopping_step, state, checkpoint, merges=streams.FACT_COUNT_MERGES,
                             compact_every=compact_every)
    streams.run_partials(stream(), streams.fact_count_step, state, checkpoint, merges=streams.FACT_COUNT_MERGES,
                         compact_every=compact_every)
    got = {(r.batch_log_id, r.stat_id): (r.n_rows, r.n_null, r.total)
           for r in streams.fact_counts_result(spark, state).collect()}
    want = {(r.batch_log_id, r.stat_id): (r.n_rows, r.n_null, r.total) for r in df.groupBy(
        "batch_log_id", "stat_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.count_if(F.col("stat_value").isNull()).alias("n_null"),
                                       F.sum("stat_value").cast("decimal(26,2)").alias("total")).collect()}
    assert got == want


def _tables(spark, second):
    return {"a": spark.createDataFrame([(1, 5), (2, None)], "id int, batch_log_id int"),
            "b": spark.createDataFrame(second, "id int, batch_log_id int")}


def _written(path):
    return sorted(f for f in os.listdir(path) if not f.startswith(".")) if os.path.exists(path) else []


def test_migration_resumes_without_redoing_finished_tables(spark, scratch, monkeypatch):
    changes = [ColumnChange("a", "batch_log_id", "bigint"), ColumnChange("b", "id", "bigint", nullable=False)]
    out = os.path.join(scratch, "migration")
    tables = _tables(spark, [(3, 7), (3, 7), (4, None)])
    whole = migration.migrate_table

    def stopping(df, chs, direction):
        if chs[0].table == "b":
            raise Stop("stopped")
        return whole(df, chs, direction)

    monkeypatch.setattr(migration, "migrate_table", stopping)
    with pytest.raises(Stop):
        migrate_tables(spark, tables, changes, out, "widen")
    assert _written(f"{out}/_committed") == ["a.json"]
    monkeypatch.setattr(migration, "migrate_table", whole)
    first = migrate_tables(spark, tables, changes, out, "widen")
    assert migrate_tables(spark, tables, changes, out, "widen") == first
    assert len(_written(f"{out}/a")) == len(_written(f"{out}/b")) == 1
    assert spark.read.parquet(first["b"]).schema["id"].dataType.simpleString() == "bigint"
    assert rows_of(spark.read.parquet(first["b"])) == rows_of(tables["b"])
    # A source with one repeat less is another source: only its table is done again.
    again = migrate_tables(spark, _tables(spark, [(3, 7), (4, None)]), changes, out, "widen")
    assert again["a"] == first["a"] and again["b"] != first["b"]


def test_migration_refuses_nulls_before_it_writes(spark, scratch):
    out = os.path.join(scratch, "migration")
    changes = [ColumnChange("a", "batch_log_id", "bigint"), ColumnChange("b", "id", "bigint", nullable=False)]
    with pytest.raises(NullInRequiredColumn, match=r"b.id \(1\)"):
        migrate_tables(spark, _tables(spark, [(None, 7), (3, 8)]), changes, out, "widen")
    assert _written(out) == []


def test_rollback_narrows_when_all_ids_fit(spark, scratch):
    out = os.path.join(scratch, "rollback")
    columns = [FamilyColumn("a", "batch_log_id", "batch"), FamilyColumn("b", "batch_log_id", "batch")]
    tables = _tables(spark, [(3, 32767), (4, -32768)])
    assert [r["rolled_back"] for r in migration.rollback_key_families(spark, tables, columns, out).collect()] == [True] * 2
    place, = _written(f"{out}/b")
    narrow = spark.read.parquet(f"{out}/b/{place}")
    assert narrow.schema["batch_log_id"].dataType.simpleString() == "smallint"
    assert rows_of(narrow) == rows_of(tables["b"])


@pytest.fixture()
def named_run(spark):
    spark.conf.set(RUN_KEY, uuid.uuid4().hex)
    yield
    spark.conf.unset(RUN_KEY)


def test_jobs_of_a_named_run_resume(spark, data_dir, named_run, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    tables = {name: read_table(spark, root, name) for name in migration_jobs.STORE_TABLES}
    first = rows_of(migration_jobs.widen_store(spark, tables))
    monkeypatch.setattr(migration, "migrate_table", None)  # a table done again would fail
    assert rows_of(migration_jobs.widen_store(spark, tables)) == first

    counts = rows_of(stream_jobs.fact_stream_batch_counts(spark, root))
    monkeypatch.setattr(streams, "fact_count_step", lambda batch: pytest.fail("no file is new"))
    assert rows_of(stream_jobs.fact_stream_batch_counts(spark, root)) == counts
