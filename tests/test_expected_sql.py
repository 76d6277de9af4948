"""Each query with an expected-result SQL file returns exactly what the SQL states."""

from __future__ import annotations

import pytest
from sluice.operators import profiling, quality, snapshots, versions
from sluice.plans import catalog, dryrun, extracts, runs
from sluice.streaming import jobs as streams

QUERIES = {
    "scan_jdbc_table": extracts.scan_jdbc_table,
    "scan_jdbc_query": extracts.scan_jdbc_query,
    "scan_job_catalog": catalog.scan_job_catalog,
    "project_mapped_fields": extracts.project_mapped_fields,
    "rename_mapped_fields": extracts.rename_mapped_fields,
    "filter_time_window": extracts.filter_time_window,
    "filter_due_tables": catalog.filter_due_tables,
    "route_load_mode": catalog.route_load_mode_job,
    "lookup_connection": catalog.lookup_connection_job,
    "join_job_mappings": catalog.join_job_mappings,
    "count_rows": runs.count_rows,
    "preview_rows": extracts.preview_rows,
    "resolve_locations": catalog.resolve_locations_job,
    "advance_window": runs.advance_window,
    "stamp_execution": runs.stamp_execution,
    "persist_job_state": runs.persist_job_state,
    "load_successive_windows": extracts.load_successive_windows,
    "dedupe_target_latest": versions.dedupe_target_latest,
    "upsert_window_into_target": versions.upsert_window_into_target,
    "exact_duplicate_rows": versions.exact_duplicate_rows,
    "snapshot_copies_count": snapshots.snapshot_copies_count,
    "snapshot_diff": snapshots.snapshot_diff,
    "scd2_account_history": snapshots.scd2_account_history,
    "txn_state_as_of": versions.txn_state_as_of,
    "load_query_extract": extracts.load_query_extract,
    "read_target_with_drift": runs.read_target_with_drift,
    "daily_window_counts": profiling.daily_window_counts,
    "column_profile": profiling.column_profile_job,
    "top_keys_by_rows": profiling.top_keys_by_rows,
    "partitioned_jdbc_scan": extracts.partitioned_jdbc_scan,
    "catch_up_to_now": runs.catch_up_to_now,
    "volume_anomaly_flags": profiling.volume_anomaly_flags,
    "stream_window_append": streams.stream_window_append,
    "stream_daily_counts_with_lateness": streams.stream_daily_counts_with_lateness,
    "stream_dedupe_rows": streams.stream_dedupe_rows,
    "stream_upsert_latest": streams.stream_upsert_latest,
    "stream_job_state": streams.stream_job_state,
    "validate_catalog": catalog.validate_catalog_job,
    "validate_field_maps": catalog.validate_field_maps_job,
    "quarantine_unloadable_rows": quality.quarantine_unloadable_rows,
    "half_open_window_load": extracts.half_open_window_load,
    "boundary_duplicate_rows": quality.boundary_duplicate_rows,
    "late_arrival_rows": quality.late_arrival_rows,
    "load_window_mapped": runs.load_window_mapped,
    "load_window": runs.load_window,
    "load_snapshot_if_due": runs.load_snapshot_if_due,
    "load_catalog": runs.load_catalog,
    "load_catalog_continue_on_error": runs.load_catalog_continue_on_error,
    "selective_load_run": runs.selective_load_run,
    "row_window_upload_run": runs.row_window_upload_run,
    "snapshot_upload_run": runs.snapshot_upload_run,
    "load_plan_dry_run": dryrun.load_plan_dry_run,
    "arrival_watermark_load": runs.arrival_watermark_load,
}


def test_closed_windows_double_count_midnight_rows(spark, mid_dir, duck_mid):
    closed = extracts.load_successive_windows(spark, mid_dir)
    half = extracts.half_open_window_load(spark, mid_dir)
    dup = quality.boundary_duplicate_rows(spark, mid_dir)
    extra = dup.agg({"times_loaded": "sum"}).collect()[0][0] or 0
    assert closed.count() == half.count() + extra - dup.count()


def test_schema_drift_report_before_append(spark, small_dir):
    got = {r.column_name: (r.status, r.target_type, r.incoming_type)
           for r in runs.check_schema_drift(spark, small_dir).collect()}
    assert got["amount"] == ("same", "decimal(18,2)", "decimal(18,2)")
    assert {c for c, v in got.items() if v[0] == "added"} == {"key", "ts", "stage", "amount_copy"}
    assert {c for c, v in got.items() if v[0] == "missing"} == {"txn_id", "account_id", "merchant_id", "currency",
                                                               "status", "created_at", "note"}


def test_forecast_covers_each_active_job(spark, small_dir):
    f = profiling.forecast_load_volume(spark, small_dir, horizon=7)
    rows = f.collect()
    assert rows and all(r.forecast_rows is None or r.forecast_rows >= 0 for r in rows)
    per_job = {}
    for r in rows:
        per_job.setdefault(r.job_id, []).append(r.day)
    assert all(len(days) == 7 and len(set(days)) == 7 for days in per_job.values())
