"""Quality, billing, audit, privacy, snapshot and stream jobs against their SQL statements."""

import pytest

from shiftledger.plans import audit, billing, privacy, quality, snapshots, streams

from .oracle import assert_same

CASES = [
    ("check_columns", quality.check_columns, quality.CHECK_COLUMNS_SQL, False),
    ("check_unique", quality.check_unique, quality.CHECK_UNIQUE_SQL, False),
    ("check_foreign_keys", quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL, False),
    ("check_rules", quality.check_rules, quality.CHECK_RULES_SQL, False),
    ("unlinked_timesheet_lines", quality.unlinked_timesheet_lines,
     quality.UNLINKED_TIMESHEET_LINES_SQL, True),
    ("overlapping_assignments", quality.overlapping_assignments,
     quality.OVERLAPPING_ASSIGNMENTS_SQL, True),
    ("reconcile_invoices", quality.reconcile_invoices, quality.RECONCILE_INVOICES_SQL, False),
    ("dedupe_timesheet_lines", quality.dedupe_timesheet_lines, quality.DEDUPE_TIMESHEET_LINES_SQL,
     False),
    ("uninvoiced_billable_hours", billing.uninvoiced_billable_hours,
     billing.UNINVOICED_BILLABLE_HOURS_SQL, False),
    ("double_billed_periods", billing.double_billed_periods, billing.DOUBLE_BILLED_PERIODS_SQL,
     False),
    ("reconcile_invoice_lines_to_hours", billing.reconcile_invoice_lines_to_hours,
     billing.RECONCILE_INVOICE_LINES_TO_HOURS_SQL, False),
    ("preview_order_status", audit.preview_order_status, audit.PREVIEW_ORDER_STATUS_SQL, True),
    ("refresh_order_status", audit.refresh_order_status, audit.REFRESH_ORDER_STATUS_SQL, False),
    ("order_status_transitions", audit.order_status_transitions,
     audit.ORDER_STATUS_TRANSITIONS_SQL, False),
    ("replay_order_history", audit.replay_order_history, audit.REPLAY_ORDER_HISTORY_SQL, False),
    ("build_order_versions", audit.build_order_versions, audit.BUILD_ORDER_VERSIONS_SQL, False),
    ("mask_persons", privacy.mask_persons, privacy.MASK_PERSONS_SQL, False),
    ("sample_per_group", privacy.sample_per_group, privacy.SAMPLE_PER_GROUP_SQL, False),
    ("retention_due_persons", privacy.retention_due_persons, privacy.RETENTION_DUE_PERSONS_SQL,
     False),
    ("write_snapshot", snapshots.write_snapshot, snapshots.WRITE_SNAPSHOT_SQL, False),
    ("assign_ids", snapshots.assign_ids, snapshots.ASSIGN_IDS_SQL, False),
    ("number_documents", snapshots.number_documents, snapshots.NUMBER_DOCUMENTS_SQL, False),
    ("stream_order_audit", streams.stream_order_audit, streams.STREAM_ORDER_AUDIT_SQL, False),
    ("stream_timesheet_line_validation", streams.stream_timesheet_line_validation,
     streams.STREAM_TIMESHEET_LINE_VALIDATION_SQL, False),
    ("stream_order_state", streams.stream_order_state, streams.STREAM_ORDER_STATE_SQL, False),
    ("order_field_changes", audit.order_field_changes, audit.ORDER_FIELD_CHANGES_SQL, False),
    ("merge_order_changes", audit.merge_order_changes, audit.MERGE_ORDER_CHANGES_SQL, False),
    ("synthesize_persons", privacy.synthesize_persons, privacy.SYNTHESIZE_PERSONS_SQL, False),
    ("export_role_extracts", snapshots.export_role_extracts, snapshots.EXPORT_ROLE_EXTRACTS_SQL, False),
    ("load_validated_snapshot", snapshots.load_validated_snapshot, snapshots.LOAD_VALIDATED_SNAPSHOT_SQL,
     False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small_dir, odd_dir, name, job, sql, ordered):
    for d in (small_dir, odd_dir):
        assert_same(job(spark, d), d, sql, ordered)


def test_fill_lead_time_matches_sql(spark, small_dir, odd_dir, mid_dir):
    for d in (small_dir, odd_dir, mid_dir):
        assert_same(audit.order_fill_lead_time(spark, d), d, audit.ORDER_FILL_LEAD_TIME_SQL)


def test_findings_of_rows_equal_all_checks(spark, odd_dir):
    from pyspark.sql import functions as F

    from shiftledger.operators import quality as Q
    from shiftledger.schema import PRIMARY_KEY, TABLE_NAMES
    from shiftledger.sources.tables import load_tables
    t = load_tables(spark, odd_dir)
    orphans = Q.check_foreign_keys(t).select("table_name", F.concat(F.lit("fk:"), "column_name").alias("rule"), "row_id")
    expected = Q.check_columns(t).unionByName(Q.check_rules(t)).unionByName(orphans).distinct()
    faults = Q.key_faults(t).cache()
    found = set()
    for name in TABLE_NAMES:
        rows = Q.with_findings(t[name], name, faults).select(F.explode("findings"), PRIMARY_KEY[name]).distinct().collect()
        found |= {(name, *r) for r in rows}
    assert found == set(map(tuple, expected.collect()))
