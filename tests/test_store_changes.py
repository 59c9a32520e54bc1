"""Changes that reach many tables: what they promise beyond their reports."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from keyshift.operators.facts import current_value_changes, statistic_drift, with_state
from keyshift.operators.fingerprint import fingerprint_of
from keyshift.plans import archive, batch_ids
from keyshift.plans.catalog import BatchLink, Dependent
from keyshift.plans.dependents import widen_with_dependents
from keyshift.plans.erasure import export_and_erase
from keyshift.plans.migration import ColumnChange, MigrationCheckFailed
from keyshift.plans.namespaces import widen_namespaces
from keyshift.plans.publication import publication_report, publish
from keyshift.plans.replica import repair_replica
from keyshift.sources.folders import FolderTable

from oracle import rows_of

FACTS = "partition_id int, key_element_id bigint, stat_id int, stat_value int, batch_log_id int"


def _day(n):
    return None if n is None else dt.datetime(2024, 1, n)


def _log(spark, *rows):
    """Batches as (id, day of activation)."""
    return spark.createDataFrame([(i, 7, _day(day)) for i, day in rows],
                                 "batch_log_id bigint, stat_group_id int, date_activated timestamp_ntz")


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_one_broken_key_does_not_stop_the_rest(spark, scratch):
    tables = {"marks": spark.createDataFrame([(3, 1), (1, None), (1, None), (None, 2)], "id int, batch int"),
              "runs": spark.createDataFrame([(9, 2), (4, 2), (6, None)], "id int, batch int"),
              "none": spark.createDataFrame([], "id int, batch int")}
    dependents = [Dependent(t, "primary_key", ("id",)) for t in tables] + [
        Dependent("marks", "unique", ("id", "batch")), Dependent("runs", "unique", ("id", "batch")),
        Dependent("marks", "index", ("batch",), ("id",)), Dependent("runs", "statistics", ("batch", "id"))]
    report = widen_with_dependents(spark, tables, [ColumnChange(t, "batch", "bigint") for t in tables], dependents, scratch)
    rows = {(r["table_name"], r["kind"]): r for r in report.collect()}
    assert {k: (r["n_rows"], r["n_distinct"], r["built"]) for k, r in rows.items()} == {
        ("marks", "primary_key"): (4, 3, False), ("runs", "primary_key"): (3, 3, True), ("none", "primary_key"): (0, 0, True),
        ("marks", "unique"): (4, 3, False), ("runs", "unique"): (3, 3, True),
        ("marks", "index"): (4, 3, True), ("runs", "statistics"): (3, 3, True)}
    broken = spark.read.parquet(rows["marks", "primary_key"]["location"]).collect()
    assert {(r["id"], r["reason"]) for r in broken} == {(1, "duplicate"), (None, "null_key")}
    assert rows_of(spark.read.parquet(rows["marks", "unique"]["location"])) == [(1, None, 2)]
    runs = spark.read.parquet(rows["runs", "primary_key"]["location"])
    assert runs.schema["batch"].dataType.simpleString() == "bigint" and [r["id"] for r in runs.collect()] == [4, 6, 9]


def test_a_refused_table_leaves_no_files(spark, scratch):
    good, bad = (spark.createDataFrame(rows, FACTS) for rows in ([(0, 1, 100, 5, 3)], [(0, 1, 100, 5, 3), (0, 1, 100, 5, None)]))
    tables = {("stat", "date"): bad, ("partner", "date"): bad, ("partner", "bit"): good, ("partner", "decimal1602"): bad,
              ("generic", "bit"): good.limit(0)}
    report, together = widen_namespaces(spark, tables, scratch)
    assert {(r["namespace"], r["value_type"]): (r["nullable"], r["n_null"], r["migrated"], r["n_written"])
            for r in report.collect()} == {
        ("stat", "date"): (True, 1, True, 2), ("partner", "date"): (False, 1, False, 0), ("partner", "bit"): (False, 0, True, 1),
        ("partner", "decimal1602"): (True, 1, True, 2), ("generic", "bit"): (False, 0, True, 0)}
    assert not os.path.exists(f"{scratch}/partner.date")
    assert together.filter("namespace = 'partner' and value_type = 'bit'").select("value_bit", "value_date").collect() == [(5, None)]
    _, nothing = widen_namespaces(spark, {("partner", "date"): bad}, f"{scratch}/refused")
    assert nothing is None


LINKS = [BatchLink("batch_log", "batch_log_id"), BatchLink("facts", "batch_log_id"),
         BatchLink("accounts", "atomic"), BatchLink("accounts", "batch_log_id", "unlink")]


def _store(spark):
    accounts = [(1, 10, 500), (2, 10, None), (3, 500, 70_000), (4, 70_000, 10), (4, 70_000, 10), (5, 11, 12)]
    return {"batch_log": _log(spark, (10, 1), (500, 2), (70_000, None)),
            "facts": spark.createDataFrame([(0, 1, 100, 5, b) for b in (10, 10, 500, None, None, 99_999)], FACTS),
            "accounts": spark.createDataFrame(accounts, "row int, atomic bigint, batch_log_id bigint")}


def test_renumbered_batches_stay_the_same_batches(spark, scratch):
    tables = _store(spark)
    batch_ids.rekey_batches(spark, tables, scratch, LINKS)
    ids = dict(rows_of(spark.read.parquet(f"{scratch}/ids")))
    assert ids == {10: 1, 11: 2, 12: 3, 500: 4, 70_000: 5, 99_999: 6}
    for name, table in tables.items():
        columns = [link.column for link in LINKS if link.table == name]
        expected = [tuple(ids.get(v) if c in columns else v for c, v in zip(table.columns, row)) for row in table.collect()]
        got = spark.read.parquet(f"{scratch}/{name}")
        assert got.schema == table.schema or got.dtypes == table.dtypes
        assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in got.collect())


def test_withdrawn_batches_leave_no_trace(spark, scratch):
    tables = _store(spark)
    faulty = spark.createDataFrame([(10,), (10,), (None,), (99_999,)], "id int")
    report = rows_of(batch_ids.withdraw_batches(spark, tables, faulty, f"{scratch}/1", LINKS))
    assert report == [("accounts", 6, 2, 2, 4), ("batch_log", 3, 1, 0, 2), ("facts", 6, 2, 0, 4)]

    def part(removed):
        return {t: batch_ids.withdrawn_part(spark, f"{scratch}/1", t, df, removed) for t, df in tables.items()}
    assert rows_of(part(False)["accounts"]) == sorted(
        [(3, 500, 70_000), (4, 70_000, None), (4, 70_000, None), (5, 11, 12)], key=str)
    assert rows_of(part(True)["accounts"].select("row", "atomic")) == [(1, 10), (2, 10)]
    again = rows_of(batch_ids.withdraw_batches(spark, part(False), faulty, f"{scratch}/2", LINKS))
    assert again == [("accounts", 4, 0, 0, 4), ("batch_log", 2, 0, 0, 2), ("facts", 4, 0, 0, 4)]


def test_the_live_table_has_nothing_to_archive(spark, scratch):
    log = _log(spark, (1, 1), (2, 3), (3, 3), (4, None))
    rows = [(0, 1, 100, v, b) for v, b in ((5, 1), (6, 2), (7, 3), (7, 3), (None, 3), (8, 4), (9, None), (9, 77))]
    facts = spark.createDataFrame([*rows, (0, 2, 100, 5, 1)], FACTS)
    report = rows_of(archive.archive_superseded(spark, {"facts": facts}, log, f"{scratch}/1"))
    assert report == [("facts", "current", 4, 2), ("facts", "pending", 1, 1), ("facts", "superseded", 2, 1),
                      ("facts", "unattributed", 2, 1)]
    live = archive.read_states(spark, f"{scratch}/1/facts", facts.schema, archive.LIVE).drop("state")
    again = archive.archive_superseded(spark, {"facts": live}, log, f"{scratch}/2")
    assert again.filter("state = 'superseded'").first()["n_rows"] == 0
    assert with_state(facts.limit(0), log).count() == 0


def test_states_come_from_one_shuffle_to_each_side_of_the_join(spark):
    log = F.broadcast(_log(spark, (1, 1), (2, 3), (3, None)))
    facts = spark.createDataFrame([(0, e, s, 5, b) for e, s in ((1, 100), (None, 100), (None, None)) for b in (1, 2, 2, 3)], FACTS)
    states = with_state(facts, log)
    assert rows_of(states.groupBy("key_element_id", "stat_id", "state").count()) == sorted(
        [(e, s, state, n) for e, s in ((1, 100), (None, 100), (None, None))
         for state, n in (("current", 2), ("pending", 1), ("superseded", 1))], key=str)
    plan = states._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_archive_reads_what_it_wrote_once(spark, scratch, monkeypatch):
    scanned = []
    monkeypatch.setattr(archive, "fingerprint_of", lambda df: scanned.append(df.columns) or fingerprint_of(df))
    facts = spark.createDataFrame([(0, e, 100, 5, 1) for e in (1, None, None)], FACTS)
    report = archive.archive_superseded(spark, {"facts": facts, "none": facts.limit(0)}, _log(spark, (1, 1)), scratch)
    assert rows_of(report.filter("n_rows > 0")) == [("facts", "current", 3, 2)]
    assert report.count() == 8
    # Only the sources are scanned for their fingerprint alone.
    assert len(scanned) == 2


def test_erasing_touches_only_the_entities_folders(spark, scratch):
    facts = spark.createDataFrame([(9, k, 100, k, 1) for k in (1, 1, 2, 257, 513, -1, 255)], FACTS)
    log, ids = _log(spark, (1, 1)), spark.createDataFrame([(1,), (-1,), (4,), (None,)], "id bigint")
    store = FolderTable.create(facts, f"{scratch}/facts")
    before = _files(f"{scratch}/facts")
    export = export_and_erase({"int": store}, ids, log, f"{scratch}/export")
    assert rows_of(export.select("key_element_id", "stat_group_id", "value_int")) == [(-1, 7, -1), (1, 7, 1), (1, 7, 1)]
    after = FolderTable(spark, f"{scratch}/facts")
    assert rows_of(after.read()) == rows_of(facts.filter("key_element_id not in (1, -1)"))
    assert {n for n in after.folders if after.folders[n] != store.folders.get(n)} == {1, 255}
    new = _files(f"{scratch}/facts") - before
    assert {f.split("entity_folder=")[1].split("/")[0] for f in new} == {"1", "255"}
    read = after.read(after.numbers_of([257, 513])).inputFiles()
    assert read and all("entity_folder=1/" in f for f in read)
    # A second run finds nothing and publishes nothing.
    assert export_and_erase({"int": after}, ids, log, f"{scratch}/export2").count() == 0
    assert FolderTable(spark, f"{scratch}/facts").version == after.version


def test_a_failed_check_keeps_the_table(spark, scratch):
    store = FolderTable.create(spark.createDataFrame([(0, 1, 100, 5, 1)], FACTS), f"{scratch}/facts")

    def refuse(written):
        raise MigrationCheckFailed("refused")
    with pytest.raises(MigrationCheckFailed):
        store.replace([1], store.read().limit(0), refuse)
    with pytest.raises(ValueError):
        store.replace([2], store.read(), refuse)
    assert FolderTable(spark, f"{scratch}/facts").read().count() == 1
    assert store.replace([1], store.read().limit(0), lambda written: None).read().count() == 0


def test_value_changes_come_from_one_shuffle(spark):
    log = _log(spark, (1, 1), (2, 5), (3, 5), (4, None))
    facts = spark.createDataFrame(
        [(0, e, 100, v, b) for e, v, b in ((1, 5, 1), (1, 5, 2), (1, 6, 3), (1, None, 3), (2, 5, 1), (2, None, 3), (3, None, 2),
                                           (4, 5, 1), (4, 5, 2), (5, 1, 4), (6, 1, None))], FACTS)
    changes = current_value_changes(facts, log, _day(2), _day(6))
    assert rows_of(changes) == sorted([(1, 100, "changed", 3, 6), (2, 100, "changed", 3, None), (3, 100, "new", 2, None)],
                                      key=str)
    plan = current_value_changes(facts, F.broadcast(log), _day(2), _day(6))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_repair_rewrites_only_folders_that_differ(spark, scratch):
    rows = [(i, i, 1, None if i == 3 else i, 9) for i in range(8)] + [(5, 5, 1, 5, 9)] * 2
    other = [r for r in rows if r[0] not in (3, 5)] + [(5, 5, 1, 5, 9), (9, 9, 2, 0, None)]
    store = FolderTable.create(spark.createDataFrame(rows, FACTS), f"{scratch}/store", n=16)
    copy = FolderTable.create(spark.createDataFrame(other[::-1], FACTS).repartition(3), f"{scratch}/copy", n=16)
    found = repair_replica({"facts": store}, {"facts": copy})
    assert rows_of(found) == [("facts", 3, 1, 0, 1, 0), ("facts", 5, 3, 1, 2, 0), ("facts", 9, 0, 1, 0, 1)]
    repaired = FolderTable(spark, copy.path)
    assert rows_of(repaired.read()) == rows_of(store.read())
    assert {n for n in copy.folders if repaired.folders.get(n) != copy.folders[n]} == {5, 9}
    assert repair_replica({"facts": store}, {"facts": repaired}).count() == 0
    assert FolderTable(spark, copy.path).version == repaired.version


def test_repair_reads_the_stores_folders_to_copy_and_to_report_them_only(spark, scratch, monkeypatch):
    store = FolderTable.create(spark.createDataFrame([(0, k, 1, 5, 9) for k in (1, 1, 2, 3)], FACTS), f"{scratch}/store", n=16)
    copy = FolderTable.create(spark.createDataFrame([(0, k, 1, 5, 9) for k in (1, 2, 4)], FACTS), f"{scratch}/copy", n=16)
    read, plain = [], FolderTable.read
    monkeypatch.setattr(FolderTable, "read", lambda table, folders=None: read.append((table.path, folders)) or plain(table, folders))
    found = repair_replica({"facts": store}, {"facts": copy})
    assert [folders for path, folders in read if path == store.path] == [None, [1, 3, 4], [1, 3, 4]]
    assert rows_of(found) == [("facts", 1, 2, 1, 1, 0), ("facts", 3, 1, 0, 1, 0), ("facts", 4, 0, 1, 0, 1)]
    assert rows_of(plain(FolderTable(spark, copy.path))) == rows_of(plain(store))


def test_later_successful_run_replaces_what_its_batch_had_published(spark, scratch):
    def runs(*rows):
        return spark.createDataFrame([(i, b, s, _day(d)) for i, b, s, d in rows],
                                     "execution_event_id int, batch_log_id bigint, status string, started_at timestamp_ntz")

    deliveries = spark.createDataFrame(
        [(1, 7, "a"), (1, 7, "a"), (1, 7, "b"), (2, 7, "a"), (2, 7, "c"), (3, 8, "d"), (4, 9, "e")],
        "execution_event_id int, batch_log_id bigint, value string")
    first = runs((1, 7, " Succeeded", 1), (3, 8, "succeeded", 1), (4, 9, "failed", 1), (5, None, "succeeded", 1))
    path = f"{scratch}/published"
    table = publish(first, deliveries, path)
    assert rows_of(table.read()) == [(1, 7, "a"), (1, 7, "a"), (1, 7, "b"), (3, 8, "d")]
    assert publish(first, deliveries, path).version == table.version
    later = first.unionByName(runs((2, 7, "succeeded", 2), (6, 8, "failed", 2)))
    replaced = publish(later, deliveries, path)
    assert rows_of(replaced.read()) == [(2, 7, "a"), (2, 7, "c"), (3, 8, "d")]
    assert replaced.folders[8] == table.folders[8]
    assert rows_of(publication_report(later, deliveries, replaced)) == [(7, 2, 2, 2, 2), (8, 2, 3, 1, 0), (9, 1, None, 0, 0)]


def test_drift_ignores_an_amount_added_to_all_values(spark):
    log = spark.createDataFrame([(1, dt.datetime(2023, 11, 5)), (2, dt.datetime(2024, 2, 5)), (3, dt.datetime(2024, 8, 5))],
                                "batch_log_id bigint, batch_start_date timestamp_ntz")

    def drift(amount):
        rows = [(0, 0, 5, None if i == 7 else i % 40 + 30 * (b == 2) + amount, b) for b in (1, 2, 3) for i in range(200)]
        facts = spark.createDataFrame(rows, FACTS.replace("stat_value int", "stat_value bigint"))
        return rows_of(statistic_drift({"bigint": facts}, log))

    assert drift(0) == drift(2**62) == [("bigint", 5, dt.date(2024, 1, 1), 199, 199, round(150 / 199, 6), True)]


def test_drift_of_a_frequent_statistic_is_shared_by_tasks(spark, monkeypatch):
    monkeypatch.setattr("keyshift.functions.tasks.TASK_ROWS", 20)
    # The quarters of 2023 but the third, and values that repeat within and across them.
    log = spark.createDataFrame([(b, dt.datetime(2023, month, 5)) for b, month in ((1, 1), (2, 5), (3, 11))],
                                "batch_log_id bigint, batch_start_date timestamp_ntz")
    rows = [(0, i, s, None if i % 50 == 0 else i * b % 37, b) for s in (5, None) for b in (1, 2, 3) for i in range(100 * b)]
    drift = statistic_drift({"int": spark.createDataFrame(rows, FACTS)}, log)
    before, now = ([r[3] for r in rows if r[2] == 5 and r[4] == b and r[3] is not None] for b in (1, 2))
    distance = max(abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in before) / len(before)) for x in range(37))
    assert rows_of(drift.drop("shifted")) == [("int", 5, dt.date(2023, 4, 1), len(before), len(now), round(distance, 6))]
    plan = drift._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(stat_id#\d+, range#\d+, 61\)", plan)


def test_publication_report_shuffles_the_rows_once(spark, scratch):
    runs = spark.createDataFrame([(1, 7, "succeeded", 1), (2, 7, " Succeeded", 2), (3, 7, "failed", 3), (4, 8, "failed", 1)],
                                 "execution_event_id bigint, batch_log_id bigint, status string, started_at int")
    rows = [(7, 1, "a"), (7, 1, "a"), (7, 1, None), (7, 2, "a"), (7, 2, "b"), (7, 3, "c"), (8, 4, "d")]
    deliveries = spark.createDataFrame(rows, "batch_log_id bigint, execution_event_id bigint, stat_value string")
    report = publication_report(runs, deliveries, publish(runs, deliveries, f"{scratch}/facts"))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*stat_value", plan)) == 1
    assert sorted(map(tuple, report.collect())) == [(7, 3, 2, 2, 2), (8, 1, None, 0, 0)]
