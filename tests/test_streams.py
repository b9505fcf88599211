"""Streams equal their batch jobs over several arriving files, repeats and a restart."""

import os

from pyspark.sql import functions as F

from shiftledger.operators import audit as A
from shiftledger.operators import reports as R
from shiftledger.sources.tables import load_tables
from shiftledger.streaming import jobs as S
from shiftledger.streaming.runner import current_sums

from .oracle import rows_of_spark


def split_into_files(spark, df, folder, parts=3):
    """Write ``df`` as ``parts`` files in its current row order, the last one
    repeating a few rows of the first, the way repeated deliveries arrive."""
    rows = df.collect()
    size = len(rows) // parts + 1
    chunks = [rows[i * size:(i + 1) * size] for i in range(parts)]
    chunks[-1] = chunks[-1] + chunks[0][:5]
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return os.path.join(folder, "part*")


def two_runs(run, folder):
    """Process the first file, stop, then resume over all files from the same checkpoint."""
    run(os.path.join(folder, "part0"))
    return run(os.path.join(folder, "part*"))


def test_order_audit_stream(spark, small_dir, scratch):
    log = load_tables(spark, small_dir).change_log
    split_into_files(spark, log, os.path.join(scratch, "src"))
    sink, cp = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    out = two_runs(lambda src: S.run_order_audit(spark, src, sink, cp, 1), os.path.join(scratch, "src"))
    assert out.count() == out.select("change_log_id").distinct().count()
    want = log.dropDuplicates(["change_log_id"]).select(
        "change_log_id", "change_at", "change_by", "action_type", "key_value", "old_data", "new_data")
    assert sorted(rows_of_spark(out.select(*want.columns)), key=str) == sorted(rows_of_spark(want), key=str)


def test_billable_hours_stream(spark, small_dir, scratch):
    t = load_tables(spark, small_dir)
    split_into_files(spark, t.timesheet_line, os.path.join(scratch, "src"))
    table, cp = os.path.join(scratch, "report"), os.path.join(scratch, "cp")
    out = two_runs(lambda src: S.run_billable_hours(spark, t, src, table, cp, 1, compact_every=2),
                   os.path.join(scratch, "src"))
    assert os.path.isdir(os.path.join(table, "compacted"))
    want = R.billable_hours_monthly(t)
    assert sorted(rows_of_spark(out.select(*want.columns)), key=str) == sorted(rows_of_spark(want), key=str)


def test_order_state_stream(spark, small_dir, scratch):
    log = load_tables(spark, small_dir).change_log
    shuffled = log.orderBy(F.col("change_log_id") % 7, "change_log_id")
    split_into_files(spark, shuffled, os.path.join(scratch, "src"))
    table, cp = os.path.join(scratch, "state"), os.path.join(scratch, "cp")
    out = two_runs(lambda src: S.run_order_state(spark, src, table, cp, 1, compact_every=2),
                   os.path.join(scratch, "src"))
    assert os.path.isdir(os.path.join(table, "compacted"))
    want = A.replay_order_history(log)
    assert sorted(rows_of_spark(out.select(*want.columns)), key=str) == sorted(rows_of_spark(want), key=str)


def test_line_validation_stream(spark, odd_dir, scratch):
    t = load_tables(spark, odd_dir)
    split_into_files(spark, t.timesheet_line, os.path.join(scratch, "src"))
    sink, cp = os.path.join(scratch, "sink"), os.path.join(scratch, "cp")
    out = two_runs(lambda src: S.run_line_validation(spark, t, src, sink, cp, 1),
                   os.path.join(scratch, "src"))
    assert out.count() == t.timesheet_line.select("timesheet_line_id").distinct().count()
    bad = out.filter(~F.col("accepted"))
    assert bad.filter(F.size("reasons") == 0).count() == 0
    assert out.filter(F.col("accepted") & (F.size("reasons") > 0)).count() == 0


def test_feeds_without_rows_give_empty_tables(spark, small_dir, scratch):
    t = load_tables(spark, small_dir)
    for name in ("change_log", "timesheet_line"):
        t[name].limit(0).write.parquet(os.path.join(scratch, name))
    state = S.run_order_state(spark, os.path.join(scratch, "change_log"), os.path.join(scratch, "state"), os.path.join(scratch, "cp1"))
    hours = S.run_billable_hours(spark, t, os.path.join(scratch, "timesheet_line"), os.path.join(scratch, "hours"), os.path.join(scratch, "cp2"))
    assert state.count() == hours.count() == 0


def test_a_batch_that_ran_twice_counts_once(spark, small_dir, scratch):
    """The first batch's result is appended again, as after a stop before its commit."""
    t = load_tables(spark, small_dir)
    folder = os.path.join(scratch, "src")
    split_into_files(spark, t.timesheet_line, folder)
    table = os.path.join(scratch, "report")
    S.run_billable_hours(spark, t, os.path.join(folder, "part*"), table, os.path.join(scratch, "cp"), 1)
    first = spark.read.parquet(os.path.join(table, "added", "_batch_id=0"))
    spark.createDataFrame(first.collect(), first.schema).write.mode("append").parquet(os.path.join(table, "added", "_batch_id=0"))
    again = current_sums(spark, table, S.BILLABLE_KEYS, S.BILLABLE_VALUES)
    want = R.billable_hours_monthly(t)
    assert sorted(rows_of_spark(again.select(*want.columns)), key=str) == sorted(rows_of_spark(want), key=str)


def joins_and_broadcasts(df):
    """How many joins a plan has, and how many of them may broadcast their static side."""
    joins = [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    return len(joins), sum("strategy=merge" not in line for line in joins)


def test_admission_never_broadcasts_a_static_table(spark, small_dir):
    t = load_tables(spark, small_dir)
    admitted = S.admission_stream(t.staff_assignment, t.staff_assignment, t.job_order, t.employee)
    assert joins_and_broadcasts(admitted) == (3, 0)


def test_line_validation_never_broadcasts_a_static_table(spark, small_dir):
    t = load_tables(spark, small_dir)
    assert joins_and_broadcasts(S.line_validation_stream(t.timesheet_line, t)) == (3, 0)
