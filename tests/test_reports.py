"""Reports against their SQL statements, on the small and the odd tables."""

import pytest

from shiftledger.plans import reports as P

from .oracle import assert_same

CASES = [
    ("active_assignments", P.active_assignments, P.ACTIVE_ASSIGNMENTS_SQL, False),
    ("order_fill_rate", P.order_fill_rate, P.ORDER_FILL_RATE_SQL, False),
    ("billable_hours_monthly", P.billable_hours_monthly, P.BILLABLE_HOURS_MONTHLY_SQL, False),
    ("top_fill_rates", P.top_fill_rates, P.TOP_FILL_RATES_SQL, True),
    ("latest_active_assignments", P.latest_active_assignments, P.LATEST_ACTIVE_ASSIGNMENTS_SQL, True),
    ("latest_billable_months", P.latest_billable_months, P.LATEST_BILLABLE_MONTHS_SQL, True),
    ("latest_invoices", P.latest_invoices, P.LATEST_INVOICES_SQL, True),
    ("latest_changes", P.latest_changes, P.LATEST_CHANGES_SQL, True),
    ("table_audit_trail", P.table_audit_trail, P.TABLE_AUDIT_TRAIL_SQL, True),
    ("unstaffed_orders", P.unstaffed_orders, P.UNSTAFFED_ORDERS_SQL, True),
    ("unstaffed_orders_live", P.unstaffed_orders_live, P.UNSTAFFED_ORDERS_LIVE_SQL, True),
    ("top_employees_by_hours", P.top_employees_by_hours, P.TOP_EMPLOYEES_BY_HOURS_SQL, True),
    ("invoice_detail", P.invoice_detail, P.INVOICE_DETAIL_SQL, True),
    ("fillable_orders", P.fillable_orders, P.FILLABLE_ORDERS_SQL, True),
    ("recently_modified_orders", P.recently_modified_orders, P.RECENTLY_MODIFIED_ORDERS_SQL, True),
    ("table_row_counts", P.table_row_counts, P.TABLE_ROW_COUNTS_SQL, True),
    ("latest_persons", P.latest_persons, P.LATEST_PERSONS_SQL, True),
    ("employee_monthly_hours", P.employee_monthly_hours, P.EMPLOYEE_MONTHLY_HOURS_SQL, False),
    ("working_time_breaches", P.working_time_breaches, P.WORKING_TIME_BREACHES_SQL, False),
    ("client_monthly_workers", P.client_monthly_workers, P.CLIENT_MONTHLY_WORKERS_SQL, False),
    ("daily_live_headcount", P.daily_live_headcount, P.DAILY_LIVE_HEADCOUNT_SQL, False),
    ("late_timesheet_lines", P.late_timesheet_lines, P.LATE_TIMESHEET_LINES_SQL, False),
    ("order_staffing_gaps", P.order_staffing_gaps, P.ORDER_STAFFING_GAPS_SQL, False),
    ("assignment_hours_coverage", P.assignment_hours_coverage, P.ASSIGNMENT_HOURS_COVERAGE_SQL, False),
    ("timesheet_submission_backlog", P.timesheet_submission_backlog,
     P.TIMESHEET_SUBMISSION_BACKLOG_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, small_dir, odd_dir, name, job, sql, ordered):
    for d in (small_dir, odd_dir):
        assert_same(job(spark, d), d, sql, ordered)


def test_approx_workers_within_bounds(spark, small_dir):
    exact = {(r[0], r[1]): r[2] for r in P.client_monthly_workers(spark, small_dir).collect()}
    approx = P.approx_client_monthly_workers(spark, small_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        want = exact[(r[0], r[1])]
        assert abs(r[2] - want) <= 0.10 * want
