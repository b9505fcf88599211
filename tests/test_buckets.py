"""Timesheets and lines in buckets: equal reports, and no shuffle for their join."""

import os

from pyspark.sql import functions as F

from shiftledger.operators import reports
from shiftledger.operators.common import lines_with_timesheet
from shiftledger.plans import snapshots
from shiftledger.sources.buckets import with_buckets, write_buckets
from shiftledger.sources.tables import load_tables

from .oracle import assert_same, rows_of_spark
from .test_plans import no_broadcast


def exchanges_below_first_join(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    return plan[plan.index("SortMergeJoin"):].count("Exchange")


def test_lines_join_timesheets_without_a_shuffle(no_broadcast, small_dir, scratch):
    raw = load_tables(no_broadcast, small_dir)
    write_buckets(raw, os.path.join(scratch, "buckets"), 6)
    t = with_buckets(raw, os.path.join(scratch, "buckets"))
    plain, stored = (lines_with_timesheet(x.timesheet_line, x.timesheet, ["work_date"]) for x in (raw, t))
    assert exchanges_below_first_join(plain) == 2 and exchanges_below_first_join(stored) == 0
    assert "Exchange" not in stored._jdf.queryExecution().executedPlan().toString()
    assert sorted(rows_of_spark(stored), key=str) == sorted(rows_of_spark(plain), key=str)


def test_reports_from_buckets_are_equal(spark, odd_dir, scratch):
    raw = load_tables(spark, odd_dir)
    write_buckets(raw, scratch + "/it's here", 3)
    t = with_buckets(raw, scratch + "/it's here")
    assert sorted(rows_of_spark(reports.billable_hours_monthly(t)), key=str) == \
        sorted(rows_of_spark(reports.billable_hours_monthly(raw)), key=str)
    assert t.timesheet_line.filter(F.col("timesheet_id").isNull()).count() == raw.timesheet_line.filter(F.col("timesheet_id").isNull()).count()


def test_job_matches_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same(snapshots.bucketed_timesheet_lines(spark, d), d, snapshots.BUCKETED_TIMESHEET_LINES_SQL, False)
