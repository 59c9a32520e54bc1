"""Streaming jobs: the feed merge, arrival windows and fact tallies run as
Structured Streaming queries over the tables' files, with checkpoints.

A named run (``spark.keyshift.run``) keeps its checkpoint and its state, so the next start
takes only files that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyshift.session import run_path
from keyshift.sources.store import read_table, table_path
from keyshift.streaming import feed as streams


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = read_table(spark, root, name).schema
    return streams.file_stream(spark, table_path(root, name), schema)


def feed_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The feed merge run as a stream over the feed's files; the final table
    equals the one-off merge."""
    out = run_path(spark, "feed_stream_upsert")
    streams.run_partials(_stream(spark, root, "batch_log_feed"), streams.feed_upsert_step,
                         f"{out}/state", f"{out}/checkpoint", merges=streams.FEED_MERGES)
    return streams.feed_stream_result(spark, read_table(spark, root, "batch_log"), f"{out}/state")


def feed_arrival_windows(spark: SparkSession, root: str) -> DataFrame:
    """Streaming count of feed rows per hour of arrival, late rows included."""
    out = run_path(spark, "feed_arrival_windows")
    streams.run_partials(_stream(spark, root, "batch_log_feed"), streams.arrival_window_step,
                         f"{out}/state", f"{out}/checkpoint", merges=streams.ARRIVAL_MERGES)
    return streams.arrival_windows_result(spark, f"{out}/state")


ARRIVAL_WINDOWS_SQL = """
select date_trunc('hour', received_at) as window_start, count(*)::bigint as n_rows,
       count(distinct batch_log_id)::bigint as n_batches,
       count(*) filter (where org_id is null or batch_start_date is null)::bigint as n_bad
from batch_log_feed group by 1
"""


def fact_stream_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming tally of money facts per batch and statistic."""
    out = run_path(spark, "fact_stream_batch_counts")
    streams.run_partials(_stream(spark, root, "stat_decimal1602"), streams.fact_count_step,
                         f"{out}/state", f"{out}/checkpoint", merges=streams.FACT_COUNT_MERGES)
    return streams.fact_counts_result(spark, f"{out}/state")


FACT_STREAM_COUNTS_SQL = """
select batch_log_id, stat_id, count(*)::bigint as n_rows,
       count(*) filter (where stat_value is null)::bigint as n_null,
       sum(stat_value)::decimal(26,2) as total
from stat_decimal1602 group by all
"""
