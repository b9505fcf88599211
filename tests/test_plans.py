"""Physical plans of the batch jobs, with broadcast joins switched off so that
every join is planned as it would be for large tables."""

import pytest

from shiftledger.__main__ import available_jobs

BATCH_JOBS = sorted(n for n in available_jobs() if not n.startswith("stream_"))


@pytest.fixture()
def no_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield spark
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def global_windows(plan: str) -> int:
    """Window operators whose input is gathered into a single partition."""
    lines = plan.split("\n")
    found = 0
    for i, line in enumerate(lines):
        if "Window [" in line:
            for below in lines[i + 1:]:
                if "Exchange" in below or "Scan" in below or "Window [" in below:
                    found += "Exchange SinglePartition" in below
                    break
    return found


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_pairs_python_or_global_window(no_broadcast, small_dir, name):
    df = available_jobs()[name](no_broadcast, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert global_windows(plan) == 0, "window without partitioning"


def test_checker_sees_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("rn", F.row_number().over(Window.orderBy("id")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert global_windows(plan) == 1


def test_admission_plan(no_broadcast, small_dir):
    from pyspark.sql import functions as F

    from shiftledger.operators.workflows import admit_assignments
    from shiftledger.sources.tables import load_tables
    t = load_tables(no_broadcast, small_dir)
    a = t.staff_assignment
    df = admit_assignments(a.filter(F.col("assignment_status_id") == 1),
                           a.filter(F.col("assignment_status_id") == 2), t.job_order, t.employee)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert global_windows(plan) == 0
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan


def test_filters_reach_the_scan(no_broadcast, small_dir):
    from shiftledger.plans import reports
    plan = reports.billable_hours_monthly(no_broadcast, small_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "timesheet_line.parquet" in line)
    assert "PushedFilters: [" in scan and "pay_type_id" in scan.split("PushedFilters: [")[1]
    assert "created_at" not in scan.split("ReadSchema:")[1]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_fact_table_is_scanned_at_most_once(no_broadcast, small_dir, name):
    plan = available_jobs()[name](no_broadcast, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = sum("FileScan" in line and "timesheet_line.parquet" in line for line in plan.split("\n"))
    assert scans <= (2 if name == "check_foreign_keys" else 1)
