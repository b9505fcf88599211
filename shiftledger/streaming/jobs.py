"""The five streaming jobs.

Each ``*_stream`` function turns a streaming DataFrame into the stream of
output rows; each ``run_*`` function starts it against a source folder and a
sink, and returns the final result read back from the sink.
"""

from __future__ import annotations

import bisect
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.columns import key_order_id, order_image_json, parse_order_image
from ..operators.common import INTERVAL_BUCKET_DAYS, join_hot
from ..operators.reports import billable_hours_monthly
from ..operators.workflows import flag_existing, first_failing
from ..schema import ORDER_AUDIT_FIELDS, PAY_TYPE, TABLES
from ..sources.tables import Tables
from .runner import (cached_static, current_sums, current_versions, read_stream, run_increments,
                     run_keyed_versions, run_to_sink, write_current)


def _shuffled(static: DataFrame) -> DataFrame:
    """A static table that meets a stream by a shuffle, never by a broadcast.

    Plans of streams are not revised while they run. They go by the packed size of
    the cached ids, a small fraction of what a broadcast takes on the driver.
    """
    return static.hint("merge")

# ---------------------------------------------------------------- order audit


def order_audit_stream(changes: DataFrame) -> DataFrame:
    """Change log rows from a stream of before/after order images.

    Each change id is written once however often it arrives: the
    de-duplication keeps every id seen, without a watermark, because
    repeats may come arbitrarily late.
    """
    once = changes.dropDuplicates(["change_log_id"])
    old, new = parse_order_image("old_data"), parse_order_image("new_data")
    with_images = once.select("change_log_id", "change_at", "change_by",
                              old.alias("_old"), new.alias("_new"))
    action = (F.when(F.col("_old").isNull(), F.lit("INSERT"))
              .when(F.col("_new").isNull(), F.lit("DELETE")).otherwise(F.lit("UPDATE")))
    oid = F.coalesce(F.col("_new.OrderId"), F.col("_old.OrderId"))
    return with_images.select(
        "change_log_id", "change_at", "change_by", action.alias("action_type"),
        F.concat(F.lit("OrderId="), oid.cast("string")).alias("key_value"),
        order_image_json(F.col("_old")).alias("old_data"),
        order_image_json(F.col("_new")).alias("new_data"))


def run_order_audit(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    stream = read_stream(spark, "change_log", source, max_files_per_trigger)
    run_to_sink(order_audit_stream(stream), sink, checkpoint)
    return spark.read.parquet(sink)

# ---------------------------------------------------------------- billable hours


BILLABLE_KEYS = ["client_company", "year_month"]
BILLABLE_VALUES = ["billable_hours", "net_huf"]
ORDER_STATE_KEYS = ["order_key"]
ORDER_STATE_VALUES = ["change_log_id", "action_type", "new_data"]


def run_billable_hours(spark: SparkSession, t: Tables, source: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       current_dir: str | None = None,
                       compact_every: int | None = 100) -> DataFrame:
    """Keep the monthly billable hours per client up to date; return their current
    content, also written to ``current_dir`` as a standalone report when given.

    Each line id counts once across micro-batches (de-duplication state
    without a watermark, so no line is dropped for lateness). The new lines of
    a micro-batch go through the batch report, which combines the lines of an order
    before it joins orders, and its sums are added to the table.
    """
    once = read_stream(spark, "timesheet_line", source, max_files_per_trigger).dropDuplicates(["timesheet_line_id"])
    with cached_static(t, {"timesheet": ["timesheet_id", "employee_id"],
                           "job_order": ["order_id", "client_company_id", "hourly_rate_huf"],
                           "client_company": ["client_company_id", "name"]}) as static:
        run_increments(once, table, checkpoint, lambda lines: billable_hours_monthly(static.replace(timesheet_line=lines)),
                       BILLABLE_KEYS, BILLABLE_VALUES, compact_every=compact_every)
    current = current_sums(spark, table, BILLABLE_KEYS, BILLABLE_VALUES)
    return write_current(spark, current, current_dir) if current_dir else current

# ---------------------------------------------------------------- line validation


def line_validation_stream(lines: DataFrame, t: Tables) -> DataFrame:
    """Every distinct line with the sorted list of reasons it fails (empty when good).

    One order may hold a large share of all lines, so its lines are spread over
    several tasks when orders are looked up.
    """
    once = lines.dropDuplicates(["timesheet_line_id"])
    v = flag_existing(once, _shuffled(t.timesheet), "timesheet_id", "timesheet_id", "_ts")
    v = flag_existing(v, _shuffled(t.staff_assignment), "assignment_id", "assignment_id", "_asg")
    orders = _shuffled(t.job_order).select("order_id").distinct().withColumn("_ord", F.lit(True))
    v = join_hot(v, orders, "order_id", "timesheet_line_id")
    checks = [
        ("hours", ~F.coalesce((F.col("hours") > 0) & (F.col("hours") <= 24), F.lit(False))),
        ("pay_type", ~F.coalesce(F.col("pay_type_id").isin(*PAY_TYPE), F.lit(False))),
        ("timesheet", ~F.col("_ts")),
        ("assignment", F.col("assignment_id").isNotNull() & ~F.col("_asg")),
        ("order", F.col("order_id").isNotNull() & F.col("_ord").isNull()),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(r)) for r, c in checks])))
    v = v.withColumn("reasons", reasons)
    return v.select(*TABLES["timesheet_line"].fieldNames(), "reasons",
                    (F.size("reasons") == 0).alias("accepted"))


def run_line_validation(spark: SparkSession, t: Tables, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Good lines land in ``<sink>/accepted=true`` (the clean line table), bad
    ones with their reasons in ``<sink>/accepted=false`` (the quarantine)."""
    stream = read_stream(spark, "timesheet_line", source, max_files_per_trigger)
    with cached_static(t, {"timesheet": ["timesheet_id"], "staff_assignment": ["assignment_id"],
                           "job_order": ["order_id"]}) as static:
        run_to_sink(line_validation_stream(stream, static), sink, checkpoint,
                    partition_by=["accepted"])
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES["timesheet_line"].fields)
    return spark.read.schema(f"{schema}, reasons array<string>, accepted boolean").parquet(sink) \
        .select("timesheet_line_id", "accepted", "reasons")

# ---------------------------------------------------------------- order state


def order_state_stream(changes: DataFrame) -> DataFrame:
    """Per order id the log entry with the highest change log id seen so far.

    A streaming ``max`` over a struct led by the log id: late rows with a
    lower id never win, repeated rows change nothing.
    """
    entries = changes.withColumn("_order", key_order_id("key_value"))
    return entries.groupBy("_order").agg(F.max(F.struct(
        "change_log_id", "action_type", "new_data")).alias("_e")).select(
        F.col("_order").alias("order_key"), F.col("_e.change_log_id").alias("change_log_id"),
        F.col("_e.action_type").alias("action_type"), F.col("_e.new_data").alias("new_data"))


def current_order_state(spark: SparkSession, table: str) -> DataFrame:
    latest = current_versions(spark, table, ORDER_STATE_KEYS, ORDER_STATE_VALUES)
    img = parse_order_image("new_data")
    return latest.filter(F.col("action_type") != "DELETE").select(
        F.col("order_key").alias("order_id"), *[img[k].cast(t).alias(c) for k, c, t in ORDER_AUDIT_FIELDS[1:]],
        F.col("change_log_id").alias("last_change_log_id"))


def run_order_state(spark: SparkSession, source: str, table: str, checkpoint: str,
                    max_files_per_trigger: int | None = None,
                    current_dir: str | None = None,
                    compact_every: int | None = 100) -> DataFrame:
    """Keep the order state's version table up to date; return the current
    orders (deleted ones removed), also written to ``current_dir`` as a
    standalone keyed table when given."""
    stream = read_stream(spark, "change_log", source, max_files_per_trigger)
    run_keyed_versions(order_state_stream(stream), table, checkpoint, keys=ORDER_STATE_KEYS,
                       columns=ORDER_STATE_VALUES, compact_every=compact_every)
    current = current_order_state(spark, table)
    return write_current(spark, current, current_dir) if current_dir else current

# ---------------------------------------------------------------- assignment admission

# The admission folds run in Python workers. Shipping this module's
# functions by value lets workers run them without importing the package,
# so it need not be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ADMISSION_OUT = ("assignment_id long, employee_id long, order_id long, start_date date, "
                 "end_date date, accepted boolean, reason string")
ADMISSION_STATE = "starts array<int>, ends array<int>"


def _admit_with_state(key, batches: Iterator[pd.DataFrame], state):
    """Fold one employee's requests of a micro-batch in id order, carrying the
    accepted intervals (sorted, pairwise disjoint) in the group state."""
    if state.exists:
        starts, ends = (list(x) for x in state.get)
    else:
        starts, ends = [], []
    frames = list(batches)
    pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    pdf = pdf.sort_values("assignment_id", kind="stable")
    ids = pdf["assignment_id"].to_numpy()
    first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    hits = np.logical_or.reduceat(pdf["hit"].to_numpy(dtype=bool), first)
    per_request = pdf.iloc[first].reset_index(drop=True)
    per_request["hit"] = hits
    accepted, reasons = [], []
    for s, e, reason, bad, hit in zip(per_request["s"], per_request["e"], per_request["reason"],
                                      per_request["bad"], per_request["hit"]):
        if isinstance(reason, str):
            accepted.append(False)
            reasons.append(reason)
            continue
        s, e = int(s), int(e)
        i = bisect.bisect_right(starts, e) - 1
        if bool(hit) or (i >= 0 and ends[i] >= s):
            accepted.append(False)
            reasons.append("50003")
        elif bool(bad):
            accepted.append(False)
            reasons.append("constraint")
        else:
            j = bisect.bisect_left(starts, s)
            starts.insert(j, s)
            ends.insert(j, e)
            accepted.append(True)
            reasons.append(None)
    state.update((starts, ends))
    yield pd.DataFrame({
        "assignment_id": per_request["assignment_id"], "employee_id": per_request["employee_id"],
        "order_id": per_request["order_id"], "start_date": per_request["start_date"],
        "end_date": per_request["end_date"], "accepted": accepted, "reason": reasons})


def admission_stream(requests: DataFrame, existing_live: DataFrame, orders: DataFrame,
                     employees: DataFrame, bucket_days: int = INTERVAL_BUCKET_DAYS) -> DataFrame:
    """First-come-first-served admission of a request stream.

    Checks against static tables are stream-static joins; the overlap with
    existing live rows is a bucketed stream-static interval join whose
    matches travel with the request. Each employee's accepted intervals are
    kept as group state without expiry, because requests may be back-dated.
    """
    o = _shuffled(orders).select("order_id", F.col("start_date").alias("_os"), F.col("end_date").alias("_oe"),
                      F.lit(True).alias("_order"))
    r = join_hot(requests.select("assignment_id", "order_id", "employee_id", "start_date", "end_date"),
                 o, "order_id", "assignment_id")
    r = flag_existing(r, _shuffled(employees), "employee_id", "employee_id", "_emp")
    r = r.withColumn("reason", first_failing([
        ("50001", F.col("_order").isNull()),
        ("50002", (F.col("start_date") < F.col("_os")) | (F.col("end_date") > F.col("_oe")))]))
    r = r.withColumn("bad", F.coalesce(F.col("start_date") > F.col("end_date"), F.lit(False))
                     | ~F.col("_emp"))
    r = r.withColumn("s", F.unix_date("start_date")).withColumn("e", F.unix_date("end_date"))

    def bucket(c):
        return F.floor(c / F.lit(bucket_days)).cast("long")

    r = r.withColumn("_b", F.explode(F.sequence(bucket(F.least("s", "e")), bucket(F.greatest("s", "e")))))
    live = _shuffled(existing_live).select(F.col("employee_id").alias("_le_emp"),
                                F.unix_date("start_date").alias("_ls"),
                                F.unix_date("end_date").alias("_le"))
    live = live.withColumn("_lb", F.explode(F.sequence(bucket(F.least("_ls", "_le")),
                                                       bucket(F.greatest("_ls", "_le")))))
    cond = ((F.col("employee_id") == F.col("_le_emp")) & (F.col("_b") == F.col("_lb"))
            & (F.col("s") <= F.col("_le")) & (F.col("_ls") <= F.col("e"))
            & (F.col("_b") == bucket(F.greatest("s", "_ls"))))
    joined = r.join(live, cond, "left").withColumn("hit", F.col("_le_emp").isNotNull())
    rows = joined.select("assignment_id", "employee_id", "order_id", "start_date", "end_date",
                         "s", "e", "reason", "bad", "hit")
    decided = rows.groupBy("employee_id").applyInPandasWithState(
        _admit_with_state, ADMISSION_OUT, ADMISSION_STATE, "append", GroupStateTimeout.NoTimeout)
    # A computed column makes Spark project the Arrow-backed rows of the Python
    # operator into its own row format, which the partitioned file sink needs.
    return decided.withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False)))


def run_admission(spark: SparkSession, t: Tables, source: str, sink: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted requests land in ``<sink>/accepted=true`` (the assignment sink),
    rejected ones with their reason in ``<sink>/accepted=false``."""
    requests = read_stream(spark, "staff_assignment", source, max_files_per_trigger) \
        .filter(F.col("assignment_status_id") == 1)
    live = t.replace(staff_assignment=t.staff_assignment.filter(F.col("assignment_status_id") == 2))
    with cached_static(live, {"staff_assignment": ["employee_id", "start_date", "end_date"],
                              "job_order": ["order_id", "start_date", "end_date"],
                              "employee": ["employee_id"]}) as static:
        out = admission_stream(requests, static.staff_assignment, static.job_order, static.employee)
        run_to_sink(out, sink, checkpoint, partition_by=["accepted"])
    return spark.read.schema(ADMISSION_OUT).parquet(sink).select("assignment_id", "accepted",
                                                                  "reason")


__all__ = ["admission_stream", "line_validation_stream",
           "order_audit_stream", "order_state_stream", "run_admission",
           "run_billable_hours", "run_line_validation", "run_order_audit", "run_order_state"]
