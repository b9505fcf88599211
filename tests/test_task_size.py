"""Tasks that take timesheet lines grow in number with the timesheets, and results stay the same."""

import datetime as dt

import pytest

from shiftledger.operators import billing, common, finance, reports
from shiftledger.plans import snapshots, upkeep
from shiftledger.sources.tables import load_tables

from .oracle import rows_of_spark

JOBS = {
    "employee_monthly_hours": reports.employee_monthly_hours,
    "billable_hours_monthly": reports.billable_hours_monthly,
    "latest_billable_months": reports.latest_billable_months,
    "payroll": lambda t: finance.payroll(finance.payroll_lines(t)),
    "back_pay": lambda t: finance.back_pay(t, dt.datetime(2026, 1, 15)),
    "reconcile_invoice_lines_to_hours": billing.reconcile_invoice_lines_to_hours,
    "rate_change_impact": finance.rate_change_impact,
    "client_monthly_workers": reports.client_monthly_workers,
    "client_margin_monthly": finance.client_margin_monthly,
    "uninvoiced_billable_hours": billing.uninvoiced_billable_hours,
    "approx_client_monthly_workers": reports.approx_client_monthly_workers,
    "working_time_breaches": reports.working_time_breaches,
}


@pytest.mark.parametrize("name", JOBS)
def test_lines_are_dealt_to_more_tasks(spark, small_dir, monkeypatch, name):
    t = load_tables(spark, small_dir)
    want = rows_of_spark(JOBS[name](t))
    monkeypatch.setattr(common, "SHEETS_PER_TASK", 20)
    dealt = JOBS[name](t)
    assert "REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
    assert sorted(rows_of_spark(dealt), key=str) == sorted(want, key=str)


def most_tasks(spark, run) -> int:
    """The number of tasks in the largest stage of all jobs that ``run`` starts."""
    tracker = spark.sparkContext.statusTracker()
    earlier = set(tracker.getJobIdsForGroup(None))
    run()
    stages = [tracker.getStageInfo(stage) for job in set(tracker.getJobIdsForGroup(None)) - earlier
              for stage in tracker.getJobInfo(job).stageIds]
    return max(stage.numTasks for stage in stages if stage)


@pytest.mark.parametrize("job", [snapshots.export_role_extracts, upkeep.shortlist_candidates])
def test_lines_are_dealt_to_more_tasks_before_results_are_stored(spark, small_dir, monkeypatch, job):
    want = sorted(rows_of_spark(job(spark, small_dir)), key=str)
    monkeypatch.setattr(common, "SHEETS_PER_TASK", 20)
    needed, got = common.tasks_for(load_tables(spark, small_dir).timesheet), []
    assert most_tasks(spark, lambda: got.extend(rows_of_spark(job(spark, small_dir)))) >= needed
    assert sorted(got, key=str) == want


def test_buckets_grow_in_number(spark, small_dir, monkeypatch):
    monkeypatch.setattr(common, "SHEETS_PER_TASK", 20)
    needed = common.tasks_for(load_tables(spark, small_dir).timesheet)
    assert needed > snapshots.BUCKETS
    plan = snapshots.bucketed_timesheet_lines(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert f"out of {needed}" in plan
