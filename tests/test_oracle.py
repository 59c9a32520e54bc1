"""Every job whose result SQL can state, against DuckDB, on the small and the odd tables.

The odd tables hold nulls, repeated rows and repeated keys, so each job is
checked on the cases its rules talk about, not only on clean rows.
"""

from __future__ import annotations

import os

import pytest

from keyshift.jobs import batchlog, changes, facts, keys, layout, lookups, migration, profiles, streams
from oracle import duck, rows_of, sql_rows

CASES = {
    "attach_batch": (lookups.attach_batch, lookups.ATTACH_BATCH_SQL),
    "orphan_keys": (keys.orphan_keys, keys.ORPHAN_BATCH_IDS_SQL),
    "referential_audit": (keys.referential_audit, keys.LINK_AUDIT_SQL),
    "group_high_water": (lookups.group_high_water, lookups.GROUP_HIGH_WATER_SQL),
    "union_typed": (lookups.union_typed, lookups.UNION_TYPED_SQL),
    "partition_id_audit": (profiles.partition_id_audit, profiles.PARTITION_MISMATCH_SQL),
    "fact_key_conflicts": (profiles.fact_key_conflicts, profiles.KEY_CONFLICTS_SQL),
    "duplicate_fact_rows": (profiles.duplicate_fact_rows, profiles.DUPLICATE_ROWS_SQL),
    "fact_dedup_compaction": (layout.fact_dedup_compaction, layout.DEDUP_MONEY_SQL),
    "rollback_key_families": (migration.rollback_key_families, migration.ROLLBACK_AUDIT_SQL),
    "batch_log_feed_upsert": (batchlog.batch_log_feed_upsert, batchlog.FEED_UPSERT_SQL),
    "batch_log_feed_append": (keys.batch_log_feed_append, keys.FEED_APPEND_SQL),
    "batch_log_rebuild_indexes": (layout.batch_log_rebuild_indexes, layout.REBUILD_INDEXES_SQL),
    "fact_tables_rebuild_layout": (layout.fact_tables_rebuild_layout, layout.FACT_LAYOUT_COUNTS_SQL),
    "statistics_objects_rebuild": (profiles.statistics_objects_rebuild, profiles.STATISTICS_OBJECTS_SQL),
    "group_high_water_refresh": (batchlog.group_high_water_refresh, batchlog.HIGH_WATER_REFRESH_SQL),
    "feed_stream_upsert": (streams.feed_stream_upsert, batchlog.FEED_UPSERT_SQL),
    "write_clustered": (layout.write_clustered, layout.EXECUTION_EVENT_SQL),
    "write_covering": (layout.write_covering, layout.TIMELINE_COPY_SQL),
    "write_modulus_partitioned": (layout.write_modulus_partitioned, layout.MODULUS_LAYOUT_SQL),
    "entity_lookup": (lookups.entity_lookup, lookups.ENTITY_LOOKUP_SQL),
    "batch_slice": (lookups.batch_slice, lookups.BATCH_SLICE_SQL),
    "process_batches": (lookups.process_batches, lookups.PROCESS_BATCHES_SQL),
    "process_run": (lookups.process_run, lookups.PROCESS_RUN_SQL),
    "process_timeline": (lookups.process_timeline, lookups.PROCESS_TIMELINE_SQL),
    "group_history": (lookups.group_history, lookups.GROUP_HISTORY_SQL),
    "narrow_columns": (migration.narrow_columns, migration.NARROW_COLUMNS_SQL),
    "narrowing_audit": (migration.narrowing_audit, migration.SMALLINT_AUDIT_SQL),
    "enforce_not_null": (migration.enforce_not_null, migration.BATCH_LOG_SQL),
    "apply_defaults": (migration.apply_defaults, migration.APPLY_DEFAULTS_SQL),
    "check_primary_key": (keys.check_primary_key, keys.CHECK_PRIMARY_KEY_SQL),
    "check_unique": (keys.check_unique, keys.CHECK_UNIQUE_SQL),
    "prefix_density": (profiles.prefix_density, profiles.MONEY_DENSITY_SQL),
    "column_histogram": (profiles.column_histogram, profiles.BATCH_HISTOGRAM_SQL),
    "stats_by_batch": (profiles.stats_by_batch, profiles.STATS_BY_BATCH_SQL),
    "hot_entities_topk": (profiles.hot_entities_topk, profiles.HOT_ENTITIES_SQL),
    "partition_skew": (profiles.partition_skew, profiles.PARTITION_SKEW_SQL),
    "stat_value_summary": (profiles.stat_value_summary, profiles.STAT_SUMMARY_SQL),
    "text_value_audit": (profiles.text_value_audit, profiles.TEXT_FORMS_SQL),
    "batch_volume_anomaly": (batchlog.batch_volume_anomaly, batchlog.VOLUME_ANOMALY_SQL),
    "execution_run_summary": (batchlog.execution_run_summary, batchlog.RUN_SUMMARY_SQL),
    "uid_conflicts": (batchlog.uid_conflicts, batchlog.UID_CONFLICTS_SQL),
    "account_consolidation_lag": (batchlog.account_consolidation_lag, batchlog.CONSOLIDATION_LAG_SQL),
    "month_close_restatements": (facts.month_close_restatements, facts.MONTH_CLOSE_SQL),
    "statistic_drift": (facts.statistic_drift, facts.STATISTIC_DRIFT_SQL),
    "feed_arrival_windows": (streams.feed_arrival_windows, streams.ARRIVAL_WINDOWS_SQL),
    "fact_stream_batch_counts": (streams.fact_stream_batch_counts, streams.FACT_STREAM_COUNTS_SQL),
    "feed_quarantine_report": (batchlog.feed_quarantine_report, batchlog.QUARANTINE_SQL),
    "high_water_audit": (batchlog.high_water_audit, batchlog.HIGH_WATER_AUDIT_SQL),
    "consolidation_reach": (batchlog.consolidation_reach, batchlog.CONSOLIDATION_REACH_SQL),
    "entity_profile_pivot": (facts.entity_profile_pivot, facts.PROFILE_PIVOT_SQL),
    "batch_log_version_history": (batchlog.batch_log_version_history, batchlog.VERSION_HISTORY_SQL),
    "nchar_unpad_rewrite": (layout.nchar_unpad_rewrite, layout.UNPADDED_TEXT_SQL),
    "entity_latest_values": (facts.entity_latest_values, facts.LATEST_VALUES_SQL),
    "entity_values_as_of": (facts.entity_values_as_of, facts.VALUES_AS_OF_SQL),
    "value_changes_between_batches": (facts.value_changes_between_batches, facts.VALUE_CHANGES_SQL),
    "batch_fact_counts": (facts.batch_fact_counts, facts.BATCH_FACT_COUNTS_SQL),
    "money_by_batch": (facts.money_by_batch, facts.MONEY_BY_BATCH_SQL),
    "process_segment_timing": (batchlog.process_segment_timing, batchlog.SEGMENT_TIMING_SQL),
    "process_segment_timing_vertical": (batchlog.process_segment_timing_vertical,
                                        batchlog.SEGMENT_TIMING_LONG_SQL),
    "batch_overlap": (batchlog.batch_overlap, batchlog.BATCH_OVERLAP_SQL),
    "late_activation_report": (batchlog.late_activation_report, batchlog.LATE_ACTIVATION_SQL),
    "group_batch_cadence": (batchlog.group_batch_cadence, batchlog.CADENCE_SQL),
    "stat_group_mismatch": (facts.stat_group_mismatch, facts.STAT_GROUP_MISMATCH_SQL),
    "account_latest_values": (facts.account_latest_values, facts.ACCOUNT_LATEST_VALUES_SQL),
    "open_batch_report": (batchlog.open_batch_report, batchlog.OPEN_BATCHES_SQL),
    "rekey_batches": (changes.rekey_batches, changes.REKEY_BATCHES_SQL),
    "withdraw_batches": (changes.withdraw_batches, changes.WITHDRAW_BATCHES_SQL),
    "archive_superseded_facts": (changes.archive_superseded_facts, changes.ARCHIVE_FACTS_SQL),
    "entity_export_and_erase": (changes.entity_export_and_erase, changes.EXPORT_ENTITIES_SQL),
    "current_value_delta_export": (facts.current_value_delta_export, facts.VALUE_DELTA_SQL),
    "execution_event_batch_audit": (facts.execution_event_batch_audit, facts.RUN_BATCH_AUDIT_SQL),
}

SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("tables", SETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, tables, name):
    root = os.path.join(data_dir, tables)
    job, sql = CASES[name]
    got = rows_of(job(spark, root))
    want = sql_rows(duck(root), sql)
    assert got == want
