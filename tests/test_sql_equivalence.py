"""Each job with an SQL statement returns what DuckDB computes from the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from helpers import bag

from keyledger.plans import batch_tools, merges, quality, replays, revisions

JOBS = {
    "first_seen_per_key": batch_tools.first_seen_per_key,
    "batch_dedupe_keep_last": batch_tools.batch_dedupe_keep_last,
    "consolidate_batches": batch_tools.consolidate_batches,
    "filter_key_range": batch_tools.filter_key_range,
    "filter_exclude_key": batch_tools.filter_exclude_key,
    "revise_amount": batch_tools.revise_amount,
    "assign_row_key": batch_tools.assign_row_key,
    "project_batch_columns": batch_tools.project_batch_columns,
    "key_validation_report": quality.key_validation_report,
    "feed_rejected_lines": quality.feed_rejected_lines,
    "manifest_delivery_check": quality.manifest_delivery_check,
    "legacy_history_normalize": revisions.legacy_history_normalize,
    "legacy_vs_first_cumulative": revisions.legacy_vs_first_cumulative,
    "merge_classify": merges.merge_classify,
    "merge_upsert_step": merges.merge_upsert_step,
    "merge_close_changed": merges.merge_close_changed,
    "merge_insert_new": merges.merge_insert_new,
    "merge_partial_columns": merges.merge_partial_columns,
    "merge_update_only": merges.merge_update_only,
    "build_history_feed": revisions.build_history_feed,
    "history_as_of": revisions.history_as_of,
    "key_version_counts": revisions.key_version_counts,
    "deleted_keys_by_cumulative": revisions.deleted_keys_by_cumulative,
    "amount_change_audit": revisions.amount_change_audit,
    "sync_latest_cumulative": replays.sync_latest_cumulative,
    "replay_upsert_latest": replays.replay_upsert_latest,
    "table_read_version": replays.table_read_version,
    "table_read_versions": replays.table_read_versions,
    "restore_table_version": replays.restore_table_version,
    "table_version_log": replays.table_version_log,
}

SQL = {
    "first_seen_per_key": batch_tools.FIRST_SEEN_PER_KEY_SQL,
    "batch_dedupe_keep_last": batch_tools.BATCH_DEDUPE_KEEP_LAST_SQL,
    "consolidate_batches": batch_tools.CONSOLIDATE_BATCHES_SQL,
    "filter_key_range": batch_tools.FILTER_KEY_RANGE_SQL,
    "filter_exclude_key": batch_tools.FILTER_EXCLUDE_KEY_SQL,
    "revise_amount": batch_tools.REVISE_AMOUNT_SQL,
    "assign_row_key": batch_tools.ASSIGN_ROW_KEY_SQL,
    "project_batch_columns": batch_tools.PROJECT_BATCH_COLUMNS_SQL,
    "key_validation_report": quality.KEY_VALIDATION_REPORT_SQL,
    "feed_rejected_lines": quality.FEED_REJECTED_LINES_SQL,
    "manifest_delivery_check": quality.MANIFEST_DELIVERY_CHECK_SQL,
    "merge_classify": merges.MERGE_CLASSIFY_SQL,
    "merge_upsert_step": merges.MERGE_UPSERT_STEP_SQL,
    "merge_close_changed": merges.MERGE_CLOSE_CHANGED_SQL,
    "merge_insert_new": merges.MERGE_INSERT_NEW_SQL,
    "merge_update_only": merges.MERGE_UPDATE_ONLY_SQL,
    "merge_partial_columns": merges.MERGE_PARTIAL_COLUMNS_SQL,
    "build_history_feed": revisions.BUILD_HISTORY_FEED_SQL,
    "history_as_of": revisions.HISTORY_AS_OF_SQL,
    "key_version_counts": revisions.KEY_VERSION_COUNTS_SQL,
    "deleted_keys_by_cumulative": revisions.DELETED_KEYS_BY_CUMULATIVE_SQL,
    "amount_change_audit": revisions.AMOUNT_CHANGE_AUDIT_SQL,
    "legacy_history_normalize": revisions.LEGACY_HISTORY_NORMALIZE_SQL,
    "legacy_vs_first_cumulative": revisions.LEGACY_VS_FIRST_CUMULATIVE_SQL,
    "sync_latest_cumulative": replays.SYNC_LATEST_CUMULATIVE_SQL,
    "replay_upsert_latest": replays.REPLAY_UPSERT_LATEST_SQL,
    "table_read_version": replays.TABLE_READ_VERSION_SQL,
    "restore_table_version": replays.RESTORE_TABLE_VERSION_SQL,
    "table_read_versions": replays.TABLE_READ_VERSIONS_SQL,
    "table_version_log": replays.TABLE_VERSION_LOG_SQL,
}

TABLES = ["trip_feed", "feed_batches", "trip_history", "landing_lines", "trip_source"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_sql(spark, data_dir, name):
    df = JOBS[name](spark, data_dir)
    con = duck(data_dir)
    cur = con.execute(SQL[name])
    cols = [d[0] for d in cur.description]
    assert cols == df.columns, (cols, df.columns)
    exp = [dict(zip(cols, map(_plain, row))) for row in cur.fetchall()]
    got = [{c: _plain(v) for c, v in r.asDict().items()} for r in df.collect()]
    missing, extra = bag(exp, cols) - bag(got, cols), bag(got, cols) - bag(exp, cols)
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
