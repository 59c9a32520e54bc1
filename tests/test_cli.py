"""The command line finds every job and runs one into a Parquet folder."""

from __future__ import annotations

import os

from keyshift.__main__ import available_jobs, main


def test_every_job_is_listed():
    jobs = available_jobs()
    assert {"orphan_keys", "rollback_key_families", "consolidation_reach", "feed_stream_upsert"} <= set(jobs)
    assert "read_widened_files" not in jobs and "widen_store" not in jobs


def test_runs_a_job_into_parquet(spark, data_dir, scratch):
    out = os.path.join(scratch, "orphans")
    assert main(["orphan_keys", os.path.join(data_dir, "sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["batch_log_id", "n_rows"]
    assert written.count() > 0
