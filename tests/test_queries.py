"""Every job with reference SQL, run over the small tables and the odd tables
(nulls, repeated rows, repeated keys) and compared with DuckDB."""

import os

import pytest

from strata.queries import auditing, deleting, exporting, importing, loading, profiling, refresh
from tests.oracle import assert_matches

CASES = [
    (deleting.key_set_check, deleting.KEY_SET_CHECK_SQL),
    (deleting.delete_key_orphans, deleting.DELETE_KEY_ORPHANS_SQL),
    (deleting.delete_impact_report, deleting.DELETE_IMPACT_REPORT_SQL),
    (deleting.delete_dry_run, deleting.DELETE_DRY_RUN_SQL),
    (deleting.sequential_key_set_deletes, deleting.SEQUENTIAL_KEY_SET_DELETES_SQL),
    (deleting.partition_filter, deleting.PARTITION_FILTER_SQL),
    (deleting.affected_partitions, deleting.AFFECTED_PARTITIONS_SQL),
    (deleting.anti_join_keys, deleting.ANTI_JOIN_KEYS_SQL),
    (deleting.sorted_preview, deleting.SORTED_PREVIEW_SQL),
    (deleting.delete_by_key_sets, deleting.DELETE_BY_KEY_SETS_SQL),
    (deleting.undo_key_set_delete, deleting.UNDO_KEY_SET_DELETE_SQL),
    (deleting.erasure_leftovers, deleting.ERASURE_LEFTOVERS_SQL),
    (profiling.merge_user_rows, profiling.MERGE_USER_ROWS_SQL),
    (importing.import_by_any_key_type, importing.IMPORT_BY_ANY_KEY_TYPE_SQL),
    (deleting.delete_by_user_id, deleting.DELETE_BY_USER_ID_SQL),
    (profiling.duplicate_keys_report, profiling.DUPLICATE_KEYS_SQL),
    (profiling.partition_size_profile, profiling.PARTITION_SIZE_PROFILE_SQL),
    (exporting.export_overlap_check, exporting.EXPORT_OVERLAP_CHECK_SQL),
    (auditing.audit_job_summary, auditing.AUDIT_JOB_SUMMARY_SQL),
    (auditing.audit_failures, auditing.AUDIT_FAILURES_SQL),
    (auditing.audit_lookup_by_job, auditing.AUDIT_LOOKUP_BY_JOB_SQL),
    (auditing.audit_lookup_by_root_job, auditing.AUDIT_LOOKUP_BY_ROOT_JOB_SQL),
    (auditing.audit_export_job_text, auditing.AUDIT_EXPORT_JOB_TEXT_SQL),
    (auditing.audit_export_root_text, auditing.AUDIT_EXPORT_ROOT_TEXT_SQL),
    (auditing.audit_run_history, auditing.AUDIT_RUN_HISTORY_SQL),
    (importing.account_history, importing.ACCOUNT_HISTORY_SQL),
    (importing.import_table_snapshot, importing.IMPORT_TABLE_SNAPSHOT_SQL),
    (importing.import_key_set, importing.IMPORT_KEY_SET_SQL),
    (importing.split_range_scan, importing.SPLIT_RANGE_SCAN_SQL),
    (importing.refresh_changed_partitions, importing.REFRESH_CHANGED_PARTITIONS_SQL),
    (importing.transfer_differences, importing.TRANSFER_DIFFERENCES_SQL),
    (importing.zero_dates_to_null, importing.ZERO_DATES_TO_NULL_SQL),
    (loading.load_joint_table, loading.LOAD_JOINT_TABLE_SQL),
    (loading.union_by_name, loading.UNION_BY_NAME_SQL),
    (loading.align_null_fill, loading.ALIGN_NULL_FILL_SQL),
    (loading.staging_dir_scan, loading.STAGING_DIR_SCAN_SQL),
    (loading.orc_table_replace, loading.ORC_TABLE_REPLACE_SQL),
    (loading.external_parquet_table, loading.EXTERNAL_PARQUET_TABLE_SQL),
    (loading.dynamic_partition_append, loading.DYNAMIC_PARTITION_APPEND_SQL),
    (loading.load_partitioned_by_text, loading.LOAD_PARTITIONED_BY_TEXT_SQL),
    (loading.single_table_load, loading.SINGLE_TABLE_LOAD_SQL),
    (loading.format_round_trip, loading.FORMAT_ROUND_TRIP_SQL),
    (deleting.append_after_delete, deleting.APPEND_AFTER_DELETE_SQL),
    (refresh.users_refresh_root_job, refresh.USERS_REFRESH_ROOT_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, fn, sql):
    path = os.path.join(data_root, folder)
    assert_matches(fn(spark, path), path, sql)
