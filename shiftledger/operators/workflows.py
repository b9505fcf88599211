"""Workflows that insert or change rows: order creation, assignment admission
and status changes, timesheet submission, line entry, order status refresh,
employee onboarding, document numbering and insert defaults.

Each workflow takes a DataFrame of requests and returns a decision per
request (accepted, or the reason of rejection) together with the new rows;
the caller writes them as new snapshots.
"""

from __future__ import annotations

import bisect
import datetime as dt
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import code_of, document_number, ntz, pad_at_least, sha256_utf16le
from ..schema import DEFAULTS, ORDER_STATUS, PAY_TYPE, TABLES
from ..sources.tables import Tables
from .audit import audit_changes, touch_modified_at
from .common import assign_ids, interval_pairs, max_or, top_n
from .reports import fill_rate, fillable_candidates


def append_with_defaults(table: str, rows: DataFrame, now: dt.datetime,
                         actor: str = "etl") -> DataFrame:
    """Rows in the table's full column layout, omitted columns filled from the
    table's declared defaults (or NULL without a default). A column that is
    present keeps its values, explicit NULLs included."""
    bound = {"now": ntz(now), "actor": F.lit(actor)}
    cols = []
    for field in TABLES[table].fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = DEFAULTS.get(table, {}).get(field.name)
        value = bound.get(default, F.expr(default)) if default is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def number_documents(df: DataFrame, prefix: str, id_col: str, now: dt.datetime,
                     name: str = "document_number") -> DataFrame:
    """Add ``<prefix>-yyyyMMdd-<id in hex>`` document numbers on the UTC date of ``now``."""
    return df.withColumn(name, document_number(prefix, F.col(id_col), now))


def first_failing(checks: list[tuple[str, F.Column]]) -> F.Column:
    """Name of the first check, in order, whose condition holds; NULL when none
    does. A NULL condition counts as passing."""
    expr = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def _settled(df: DataFrame) -> DataFrame:
    """Checkpoint screened requests to the shared folder: they feed both the
    rejections and the id assignment, and their joins should run once."""
    from ..sources.output import output_root
    output_root(df.sparkSession)
    return df.checkpoint(eager=True)


def flag_existing(df: DataFrame, keys: DataFrame, left_col: str, key_col: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: does ``left_col`` occur among ``keys[key_col]``?"""
    k = keys.select(F.col(key_col).alias(left_col)).distinct().withColumn(flag, F.lit(True))
    return df.join(k, left_col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def create_orders(t: Tables, requests: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Validate order requests; accepted ones become OPEN orders with new ids and numbers.

    Returns ``(decisions, new_orders)``; decisions hold request_seq,
    accepted, reason, new_order_id and order_number.
    """
    r = flag_existing(requests, t.client_company, "client_company_id", "client_company_id", "_client")
    r = flag_existing(r, t.client_site, "client_site_id", "client_site_id", "_site")
    r = flag_existing(r, t.job_role, "job_role_id", "job_role_id", "_role")
    reason = first_failing([
        ("unknown_client", ~F.col("_client")), ("unknown_site", ~F.col("_site")),
        ("unknown_role", ~F.col("_role")),
        ("headcount", ~F.coalesce(F.col("headcount_requested").between(1, 10000), F.lit(False))),
        ("dates", F.col("start_date") > F.col("end_date")),
        ("rate", F.col("hourly_rate_huf") < 0), ("notes", F.length("notes") > 400)])
    r = _settled(r.withColumn("reason", reason))
    ok = assign_ids(r.filter(F.col("reason").isNull()), ["request_seq"],
                    max_or(t.job_order, "order_id"), "new_order_id")
    ok = number_documents(ok, "ORD", "new_order_id", now, "order_number")
    decisions = r.filter(F.col("reason").isNotNull()).select(
        "request_seq", F.lit(False).alias("accepted"), "reason",
        F.lit(None).cast("long").alias("new_order_id"), F.lit(None).cast("string").alias("order_number")
    ).unionByName(ok.select("request_seq", F.lit(True).alias("accepted"), "reason", "new_order_id",
                            "order_number"))
    new_orders = append_with_defaults("job_order", ok.select(
        F.col("new_order_id").alias("order_id"), "order_number", "client_company_id",
        "client_site_id", "job_role_id", F.lit(1).cast("smallint").alias("order_status_id"),
        "headcount_requested", "start_date", "end_date", "hourly_rate_huf", "notes"), now)
    return decisions, new_orders


def submit_timesheets(t: Tables, requests: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Validate timesheet headers; accepted ones get new ids and, when submitted, ``now``.

    Returns ``(decisions, new_headers)``.
    """
    r = flag_existing(requests, t.employee, "employee_id", "employee_id", "_emp")
    r = _settled(r.withColumn("reason", first_failing([
        ("unknown_employee", ~F.col("_emp")),
        ("period", F.col("period_start") > F.col("period_end"))])))
    ok = assign_ids(r.filter(F.col("reason").isNull()), ["request_seq"],
                    max_or(t.timesheet, "timesheet_id"), "new_timesheet_id")
    ok = ok.withColumn("submitted_at", F.when(F.coalesce(F.col("submit"), F.lit(True)),
                                              ntz(now)))
    decisions = r.filter(F.col("reason").isNotNull()).select(
        "request_seq", F.lit(False).alias("accepted"), "reason",
        F.lit(None).cast("long").alias("new_timesheet_id"),
        F.lit(None).cast("timestamp_ntz").alias("submitted_at")
    ).unionByName(ok.select("request_seq", F.lit(True).alias("accepted"), "reason",
                            "new_timesheet_id", "submitted_at"))
    headers = append_with_defaults("timesheet", ok.select(
        F.col("new_timesheet_id").alias("timesheet_id"), "employee_id", "period_start",
        "period_end", "submitted_at", F.lit(None).cast("timestamp_ntz").alias("approved_at")), now)
    return decisions, headers


def append_timesheet_lines(t: Tables, requests: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Validate timesheet lines, taking each line's order from its assignment.

    Returns ``(decisions, new_lines)``; decisions hold request_seq, accepted,
    reason, new_line_id and the derived order_id.
    """
    # Each assignment's order and whether that order exists are settled on
    # the (smaller) assignment side, so the lines are joined once for both.
    assignments = flag_existing(t.staff_assignment.select("assignment_id", "order_id"), t.job_order,
                          "order_id", "order_id", "_ord").withColumn("_asg", F.lit(True))
    r = requests.drop("order_id").join(assignments, "assignment_id", "left") \
        .withColumn("_asg", F.coalesce(F.col("_asg"), F.lit(False)))
    r = flag_existing(r, t.timesheet, "timesheet_id", "timesheet_id", "_ts")
    r = _settled(r.withColumn("reason", first_failing([
        ("timesheet", ~F.col("_ts")),
        ("pay_type", ~F.coalesce(F.col("pay_type_id").isin(*PAY_TYPE), F.lit(False))),
        ("hours", ~F.coalesce((F.col("hours") > 0) & (F.col("hours") <= 24), F.lit(False))),
        ("assignment", F.col("assignment_id").isNotNull() & ~F.col("_asg")),
        ("order", F.col("order_id").isNotNull() & ~F.col("_ord"))])))
    ok = assign_ids(r.filter(F.col("reason").isNull()), ["request_seq"],
                    max_or(t.timesheet_line, "timesheet_line_id"), "new_line_id")
    decisions = r.filter(F.col("reason").isNotNull()).select(
        "request_seq", F.lit(False).alias("accepted"), "reason",
        F.lit(None).cast("long").alias("new_line_id"), "order_id"
    ).unionByName(ok.select("request_seq", F.lit(True).alias("accepted"), "reason", "new_line_id",
                            "order_id"))
    lines = append_with_defaults("timesheet_line", ok.select(
        F.col("new_line_id").alias("timesheet_line_id"), "timesheet_id", "work_date", "hours",
        "pay_type_id", "order_id", "assignment_id"), now)
    return decisions, lines


def status_id(code: str, error: int) -> int:
    """Id of an order status code, compared ignoring case and surrounding spaces."""
    wanted = (code or "").strip().upper()
    for k, v in ORDER_STATUS.items():
        if v == wanted:
            return k
    raise ValueError(f"{error}: unknown order status code {code!r}")


def onboard_employees(persons: DataFrame, employees: DataFrame, start_date: dt.date,
                      now: dt.datetime) -> DataFrame:
    """New ACTIVE employees for persons without an employee record.

    Employee ids continue the table in person order; the number is ``EMP-``
    and the person id padded to at least 4 digits; the government id hash is
    the UTF-16LE SHA-256 of ``GOV-<person_id>``.
    """
    new = persons.select("person_id").join(employees.select("person_id"), "person_id", "left_anti")
    new = assign_ids(new, ["person_id"], max_or(employees, "employee_id"), "employee_id")
    return append_with_defaults("employee", new.select(
        "employee_id", "person_id",
        F.concat(F.lit("EMP-"), pad_at_least("person_id", 4)).alias("employee_number"),
        F.lit(2).cast("smallint").alias("employee_status_id"), F.lit(start_date).alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        sha256_utf16le(F.concat(F.lit("GOV-"), F.col("person_id").cast("string")))
        .alias("government_id_hash")), now)


def set_assignment_status(assignments: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply keyed status changes ``(assignment_id, assignment_status_id)`` as one batch.

    Returns ``(after_image, conflicts)``: conflicts are the pairs of a changed
    live row and another live row of the after-image that overlap. The batch
    may be applied only when there is no conflict.
    """
    from .quality import overlap_conflicts
    ch = changes.select("assignment_id", F.col("assignment_status_id").alias("_new"))
    after = assignments.join(ch, "assignment_id", "left").withColumn(
        "assignment_status_id", F.coalesce(F.col("_new"), F.col("assignment_status_id")))
    # The after-image feeds the overlap check twice and is what gets written.
    after = _settled(after)
    changed = after.filter(F.col("_new").isNotNull()).drop("_new")
    after = after.drop("_new").select(*assignments.columns)
    return after, overlap_conflicts(changed, after)


# The admission folds run in Python workers. Shipping this module's
# functions by value lets workers run them without importing the package,
# so it need not be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ADMISSION_SCHEMA = "assignment_id long, accepted boolean, reason string"


def _admit_sorted_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First come, first served over a partition sorted by (employee, island, id).

    Islands arrive whole and in order, so the fold keeps only the accepted
    intervals of the current island and streams batch by batch. Accepted
    intervals never overlap each other, so kept sorted by start they are
    sorted by end as well; a request overlaps an accepted interval exactly
    when the last accepted interval starting on or before its end reaches
    its start.
    """
    current = None
    starts: list[int] = []
    ends: list[int] = []
    for pdf in batches:
        accepted, reasons = [], []
        for emp, island, s, e, bad in zip(pdf["employee_id"].tolist(), pdf["island"].tolist(),
                                          pdf["s"].tolist(), pdf["e"].tolist(), pdf["bad"].tolist()):
            if (emp, island) != current:
                current, starts, ends = (emp, island), [], []
            i = bisect.bisect_right(starts, e) - 1
            if i >= 0 and ends[i] >= s:
                accepted.append(False)
                reasons.append("50003")
            elif bad:
                accepted.append(False)
                reasons.append("constraint")
            else:
                j = bisect.bisect_left(starts, s)
                starts.insert(j, s)
                ends.insert(j, e)
                accepted.append(True)
                reasons.append(None)
        yield pd.DataFrame({"assignment_id": pdf["assignment_id"].to_numpy(), "accepted": accepted,
                            "reason": pd.Series(reasons, dtype=object)})


def screen_requests(requests: DataFrame, existing_live: DataFrame, orders: DataFrame,
                    employees: DataFrame) -> DataFrame:
    """Checks of assignment requests that do not depend on other requests.

    Adds ``reason`` (50001 missing order, 50002 outside the order's dates,
    50003 overlap with an existing live row) and ``bad`` (start after end or
    unknown employee), applied later, after the overlap with earlier
    accepted requests.
    """
    o = orders.select("order_id", F.col("start_date").alias("_os"), F.col("end_date").alias("_oe"),
                      F.lit(True).alias("_order"))
    r = requests.join(o, "order_id", "left")
    r = flag_existing(r, employees, "employee_id", "employee_id", "_emp")
    r = r.withColumn("reason", first_failing([
        ("50001", F.col("_order").isNull()),
        ("50002", (F.col("start_date") < F.col("_os")) | (F.col("end_date") > F.col("_oe")))]))
    pending = r.filter(F.col("reason").isNull()).select("assignment_id", "employee_id",
                                                        "start_date", "end_date")
    live = existing_live.select("employee_id", F.col("start_date").alias("_ls"),
                                F.col("end_date").alias("_le"))
    hit = interval_pairs(pending, live, ["employee_id"], "start_date", "end_date", "_ls", "_le") \
        .select("assignment_id").distinct().withColumn("_hit", F.lit(True))
    r = r.join(hit, "assignment_id", "left")
    r = r.withColumn("reason", F.coalesce(F.col("reason"),
                                          F.when(F.col("_hit"), F.lit("50003"))))
    bad = F.coalesce(F.col("start_date") > F.col("end_date"), F.lit(False)) | ~F.col("_emp")
    return r.withColumn("bad", bad).select("assignment_id", "employee_id", "start_date", "end_date",
                                           "reason", "bad")


# Positions per bucket of the island search: two positions per day, 28 days.
ISLAND_BUCKET = 56


def _high_bit(x: F.Column) -> F.Column:
    """Index of the highest set bit of a positive long."""
    return (F.length(F.bin(x)) - 1).cast("long")


def request_islands(pending: DataFrame) -> DataFrame:
    """Island of every pending request: the start of the maximal run of
    chained intervals of its employee that contains it.

    Day ``d`` becomes positions ``2d``; a request covers ``[2 lo, 2 hi]``, so
    two requests share a position exactly when they share a day, and
    requests that only touch end to start leave an uncovered odd position
    between them. Coverage is OR-ed into one 56-bit mask per (employee,
    28-day bucket) with map-side combining; run starts are found with bit
    operations and a window over that table, whose size is bounded by the
    calendar, not by the number of requests. Each request takes the last run
    start at or before its own start.
    """
    w = ISLAND_BUCKET
    r = pending.withColumn("_p0", F.least("s", "e") * 2).withColumn("_p1", F.greatest("s", "e") * 2)
    spans = r.select("employee_id", "_p0", "_p1",
                     F.explode(F.sequence(F.floor(F.col("_p0") / w), F.floor(F.col("_p1") / w)))
                     .alias("_b"))
    lo = F.greatest("_p0", F.col("_b") * w) - F.col("_b") * w
    hi = F.least("_p1", F.col("_b") * w + (w - 1)) - F.col("_b") * w
    spans = spans.withColumn("_lo", lo.cast("int")).withColumn("_hi", hi.cast("int"))
    spans = spans.withColumn("_m", F.expr("shiftleft(shiftleft(CAST(1 AS BIGINT), _hi - _lo + 1) - 1, _lo)"))
    cover = spans.groupBy("employee_id", "_b").agg(F.bit_or("_m").alias("_m"))
    win = Window.partitionBy("employee_id").orderBy("_b")
    carried = ((F.lag("_b").over(win) == F.col("_b") - 1)
               & (F.shiftright(F.lag("_m").over(win), w - 1).bitwiseAND(F.lit(1)) == 1))
    previous = F.shiftleft(F.col("_m"), 1).bitwiseOR(F.when(carried, F.lit(1)).otherwise(F.lit(0)))
    cover = cover.withColumn("_starts", F.col("_m").bitwiseAND(F.bitwise_not(previous)))
    last_here = F.when(F.col("_starts") != 0, F.col("_b") * w + _high_bit(F.col("_starts")))
    cover = cover.withColumn("_before", F.max(last_here).over(
        win.rowsBetween(Window.unboundedPreceding, -1)))
    first = r.withColumn("_b", F.floor(F.col("_p0") / w)).join(
        cover.select("employee_id", "_b", "_starts", "_before"), ["employee_id", "_b"])
    upto = F.col("_starts").bitwiseAND(
        F.expr(f"shiftleft(CAST(1 AS BIGINT), CAST(_p0 - _b * {w} + 1 AS INT)) - 1"))
    island = F.when(upto != 0, F.col("_b") * w + _high_bit(upto)).otherwise(F.col("_before"))
    return first.withColumn("island", island.cast("long")).drop("_p0", "_p1", "_b", "_starts",
                                                                   "_before")


def admit_assignments(requests: DataFrame, existing_live: DataFrame, orders: DataFrame,
                      employees: DataFrame) -> DataFrame:
    """Admit assignment requests first come, first served, in ``assignment_id`` order.

    Checks that do not depend on other requests are joins. The sequential
    rule (a request is blocked only by earlier *accepted* requests of its
    employee) runs per island, a maximal run of chained intervals of one
    employee (see :func:`request_islands`), since requests of different
    islands cannot overlap. Islands are hash-partitioned, sorted
    and folded in one streaming pass per partition (``mapInPandas``), so one
    employee's history is spread over many partitions and no group is ever
    gathered in memory.
    """
    # The screened requests feed three branches.
    screened = _settled(screen_requests(requests, existing_live, orders, employees))
    decided = screened.filter(F.col("reason").isNotNull()).select(
        "assignment_id", F.lit(False).alias("accepted"), "reason")
    pending = screened.filter(F.col("reason").isNull()).select(
        "assignment_id", "employee_id",
        F.unix_date("start_date").alias("s"), F.unix_date("end_date").alias("e"), "bad")
    pending = request_islands(pending)
    keys = ["employee_id", "island"]
    folded = (pending.select("assignment_id", "employee_id", "island", "s", "e", "bad")
              .repartition(*keys).sortWithinPartitions(*keys, "assignment_id")
              .mapInPandas(_admit_sorted_partition, ADMISSION_SCHEMA))
    return decided.unionByName(folded)


def preview_orders(t: Tables, from_code: str = "OPEN", to_code: str = "FILLED", n: int | None = 100,
                   execute: bool = False) -> DataFrame:
    """Dry run of the status refresh: the ``n`` highest-id candidates whose client exists."""
    from_id = status_id(from_code, 50010)
    status_id(to_code, 50011)
    clients = t.client_company.select("client_company_id", F.col("name").alias("client_company"))
    cand = fillable_candidates(t, from_id).join(clients, "client_company_id")
    out = cand.select("order_id", "order_number", "client_company", "headcount_requested",
                      "assigned_count", fill_rate().alias("fill_rate_pct"),
                      F.lit("WILL UPDATE" if execute else "DRY RUN").alias("action_planned"))
    return top_n(out, n, F.col("order_id").desc())


@dataclass(frozen=True)
class RefreshResult:
    """Outcome of an order status refresh: the new order table, one row per
    changed order, and the change log rows auditing the changes."""

    orders: DataFrame
    changes: DataFrame
    audit: DataFrame

    def affected_rows(self) -> int:
        """Number of orders whose status changed."""
        return self.changes.count()


def refresh_orders(t: Tables, from_code: str, to_code: str, now: dt.datetime,
                   actor: str = "etl") -> RefreshResult:
    """Move every candidate order to ``to_code``, stamp and audit the change.

    Candidates are all orders in ``from_code`` whose live assignments reach
    the headcount, whatever their client and however many there are.
    """
    from_id, to_id = status_id(from_code, 50010), status_id(to_code, 50011)
    # The candidate ids (few) feed four joins; settling them counts the live
    # assignments once.
    keys = _settled(fillable_candidates(t, from_id).select("order_id"))
    moved = t.job_order.join(keys.withColumn("_c", F.lit(True)), "order_id", "left")
    moved = moved.withColumn("order_status_id", F.when(F.col("_c"), F.lit(to_id).cast("smallint"))
                             .otherwise(F.col("order_status_id"))).drop("_c")
    new_orders = touch_modified_at(moved.select(*TABLES["job_order"].fieldNames()), keys, now)
    before = t.job_order.join(keys, "order_id", "left_semi")
    after = new_orders.join(keys, "order_id", "left_semi")
    audit = audit_changes(before, after, now, actor, max_or(t.change_log, "change_log_id"))
    changes = before.select("order_id", "order_number",
                            code_of(ORDER_STATUS, "order_status_id").alias("old_status"),
                            F.lit(ORDER_STATUS[to_id]).alias("new_status"),
                            ntz(now).alias("changed_at"))
    return RefreshResult(new_orders, changes, audit)
