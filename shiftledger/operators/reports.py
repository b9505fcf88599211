"""Operational reports: staffing, fill rates, billable hours and health checks.

Every top-n report takes ``n`` (``None`` means all rows) and breaks ties on a
unique key, so its output is determined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import code_of, mask_email, mask_phone, year_month
from ..schema import ASSIGNMENT_STATUS, ORDER_STATUS
from ..sources.tables import Tables
from .common import (dealt_by, distinct_lines, lines_between, lines_with_timesheet, live_assignments,
                     live_counts, month_start, top_n, weighted_lines)


def _clients(t: Tables) -> DataFrame:
    return t.client_company.select("client_company_id", F.col("name").alias("client_company"))


def active_assignments(t: Tables) -> DataFrame:
    """Every ACTIVE assignment, whatever its dates, with employee, person names,
    order, client, site and the Hungarian job role name.

    Inner joins drop an assignment whose employee, person, order, client,
    site or role is missing. The smaller order-level (order, client, site,
    role) and employee-level (employee, person) tables are joined first, so
    the large assignment side is shuffled twice, not once per table. Job
    roles are a small fixed table and are broadcast; the other joins are
    left to adaptive execution.
    """
    a = t.staff_assignment.filter(F.col("assignment_status_id") == 2).select(
        "assignment_id", "order_id", "employee_id", "start_date", "end_date")
    return a.join(employee_names(t), "employee_id").join(order_labels(t), "order_id").select(
        "assignment_id", "start_date", "end_date",
        F.lit(ASSIGNMENT_STATUS[2]).alias("assignment_status"), "employee_number",
        "family_name", "given_name", "order_number", "client_company", "client_site",
        "job_role_hu")


def employee_names(t: Tables) -> DataFrame:
    """Employee number and person names per employee; employees without a person are left out."""
    emp = t.employee.select("employee_id", "person_id", "employee_number")
    per = t.person.select("person_id", "family_name", "given_name")
    return emp.join(per, "person_id").drop("person_id")


def order_labels(t: Tables) -> DataFrame:
    """Order number, client name, site name and Hungarian role name per order;
    orders whose client, site or role is missing are left out."""
    orders = t.job_order.select("order_id", "order_number", "client_company_id", "client_site_id",
                                "job_role_id")
    sites = t.client_site.select("client_site_id", F.col("site_name").alias("client_site"))
    roles = F.broadcast(t.job_role.select("job_role_id", F.col("name_hu").alias("job_role_hu")))
    out = (orders.join(_clients(t), "client_company_id").join(sites, "client_site_id")
           .join(roles, "job_role_id"))
    return out.select("order_id", "order_number", "client_company", "client_site", "job_role_hu")


def fill_rate(assigned: str = "assigned_count", requested: str = "headcount_requested"):
    """100 x assigned / requested, rounded half away from zero to 2 decimals, exactly.

    Integer arithmetic on hundredths avoids the double rounding of a decimal
    division; 0.00 when nothing was requested.
    """
    n, h = F.col(assigned).cast("long"), F.col(requested).cast("long")
    hundredths = F.signum(n * h).cast("long") * \
        F.floor((F.abs(n * 20000) + F.abs(h)) / (F.abs(h) * 2)).cast("long")
    return F.when(h == 0, F.lit(0).cast("decimal(12,2)")).otherwise(
        (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(12,2)"))


def order_fill_rate(t: Tables) -> DataFrame:
    """Live assignment rows per order as a percentage of the requested headcount.

    Live rows are counted per order before the join (partial aggregation
    collapses a hot order on the map side), then joined to every order whose
    client exists.
    """
    counts = live_counts(t.staff_assignment)
    orders = t.job_order.select("order_id", "order_number", "client_company_id",
                                "headcount_requested")
    out = (orders.join(_clients(t), "client_company_id").join(counts, "order_id", "left")
           .withColumn("assigned_count", F.coalesce(F.col("assigned_count"), F.lit(0)).cast("long")))
    return out.select("order_id", "order_number", "client_company", "headcount_requested",
                      "assigned_count", fill_rate().alias("fill_rate"))


def billable_hours_monthly(t: Tables) -> DataFrame:
    """Weighted hours and net amount per client name and month.

    Lines without a known order, or whose order's client is unknown, form the
    NULL-client group of their month, whose net amount is NULL.

    The net amount rounds each line's ``weighted hours x rate``. Lines of one
    order and month with equal weighted hours round to the same amount, so
    lines are first aggregated per (order, month, weighted hours) with a
    count. That pre-aggregation runs before the fact table is shuffled
    towards the orders and shrinks it to a few rows per order and month,
    which also defuses a hot order.
    """
    lines = weighted_lines(t.timesheet_line, t.timesheet, ["work_date", "order_id"], "wh")
    lines = dealt_by(lines.withColumn("month", month_start()), t.timesheet, "order_id", "month", "wh")
    pre = (lines.groupBy("order_id", "month", "wh")
           .agg(F.count(F.lit(1)).alias("n")))
    orders = t.job_order.select("order_id", "client_company_id", "hourly_rate_huf")
    clients = t.client_company.select("client_company_id", F.col("name").alias("client_company"))
    priced = (pre.join(orders, "order_id", "left").join(clients, "client_company_id", "left")
              .withColumn("amount", F.when(F.col("hourly_rate_huf").isNotNull(),
                                           F.round(F.col("wh") * F.col("hourly_rate_huf"), 2)
                                           * F.col("n"))))
    out = (priced.groupBy("client_company", "month")
           .agg(F.sum(F.col("wh") * F.col("n")).cast("decimal(38,5)").alias("billable_hours"),
                F.sum("amount").cast("decimal(38,2)").alias("net_huf")))
    return out.select("client_company", year_month("month").alias("year_month"), "billable_hours",
                      "net_huf")


def top_fill_rates(t: Tables, n: int | None = 10) -> DataFrame:
    return top_n(order_fill_rate(t), n, F.col("fill_rate").desc(), F.col("order_id").asc())


def latest_active_assignments(t: Tables, n: int | None = 10) -> DataFrame:
    return top_n(active_assignments(t), n, F.col("start_date").desc(), F.col("assignment_id").desc())


def latest_billable_months(t: Tables, n: int | None = 10) -> DataFrame:
    return top_n(billable_hours_monthly(t), n, F.col("year_month").desc(),
                 F.col("client_company").asc_nulls_first())


def latest_invoices(t: Tables, n: int | None = 10) -> DataFrame:
    inv = t.invoice.select("invoice_id", "invoice_number", "total_net_huf", "issue_date", "due_date")
    return top_n(inv, n, F.col("invoice_id").desc())


def newest_entries(log: DataFrame, n: int | None) -> DataFrame:
    """The ``n`` entries with the highest change log ids, each once.

    Only the ids are de-duplicated and ranked; the few winning entries are
    then picked out of the log with a semi-join, so the wide row images are
    never shuffled for the ranking.
    """
    if n is None:
        return log.dropDuplicates(["change_log_id"])
    ids = log.select("change_log_id").distinct().orderBy(F.col("change_log_id").desc()).limit(n)
    return log.join(F.broadcast(ids), "change_log_id", "left_semi").dropDuplicates(["change_log_id"])


def latest_changes(t: Tables, n: int | None = 10) -> DataFrame:
    """Newest change log entries by id; repeated deliveries are shown once."""
    log = t.change_log.select("change_log_id", "change_at", "action_type", "key_value")
    return top_n(newest_entries(log, n), n, F.col("change_log_id").desc())


def _norm(c) -> F.Column:
    return F.lower(F.rtrim(c))


def table_audit_trail(t: Tables, schema: str = "ops", table: str = "Order",
                      n: int | None = 20, payload: bool = True) -> DataFrame:
    """Newest entries of one table's audit log, with actor and, with
    ``payload``, the old and new row images.

    Schema and table names match ignoring case and trailing spaces.
    """
    log = t.change_log.filter((_norm(F.col("schema_name")) == schema.lower().rstrip(" "))
                              & (_norm(F.col("table_name")) == table.lower().rstrip(" ")))
    cols = ["change_log_id", "change_at", "change_by", "action_type", "key_value"]
    log = log.select(*cols, *(["old_data", "new_data"] if payload else []))
    return top_n(newest_entries(log, n), n, F.col("change_log_id").desc())


def unstaffed_orders(t: Tables, n: int | None = 10, live_only: bool = False) -> DataFrame:
    """Earliest-starting orders without assignments.

    By default an order with an assignment row of any status is staffed;
    with ``live_only`` only PLANNED and ACTIVE rows count.
    """
    a = t.staff_assignment
    if live_only:
        a = live_assignments(a)
    staffed = a.select("order_id").distinct()  # one row per order, however many assignments
    orders = t.job_order.select("order_id", "order_number", "client_company_id", "start_date",
                                "end_date", "headcount_requested")
    cand = orders.join(staffed, "order_id", "left_anti").join(_clients(t), "client_company_id")
    cand = cand.select("order_id", "order_number", "client_company", "start_date", "end_date",
                       "headcount_requested", F.lit(0).cast("long").alias("assigned_count"))
    return top_n(cand, n, F.col("start_date").asc(), F.col("order_id").asc())


def top_employees_by_hours(t: Tables, as_of: dt.date = dt.date(2026, 1, 15), days: int = 14,
                           n: int | None = 5) -> DataFrame:
    """Employees with the most weighted hours over the ``days`` days before ``as_of``.

    The date window is a literal range, so it reaches the Parquet scan as a
    pushed filter (and prunes month folders of a snapshot) before any join.
    """
    lo, hi = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    lines = weighted_lines(lines_between(t.timesheet_line, lo, hi), t.timesheet, [])
    per_emp = lines.groupBy("employee_id").agg(
        F.sum("hours").cast("decimal(38,2)").alias("raw_hours"),
        F.sum("weighted_hours").cast("decimal(38,5)").alias("weighted_hours"))
    emp = t.employee.select("employee_id", "person_id", "employee_number")
    per = t.person.select("person_id", "family_name", "given_name")
    out = per_emp.join(emp, "employee_id").join(per, "person_id").select(
        "employee_number", F.concat_ws(" ", "family_name", "given_name").alias("full_name"),
        "raw_hours", "weighted_hours")
    return top_n(out, n, F.col("weighted_hours").desc(), F.col("employee_number").asc())


def invoice_detail(t: Tables, invoice_id: int | None = None) -> DataFrame:
    """Lines of one invoice in line order; by default the invoice with the highest id."""
    inv = t.invoice.select("invoice_id", "invoice_number")
    if invoice_id is None:
        target = t.invoice.agg(F.max("invoice_id").alias("invoice_id"))
        inv = inv.join(F.broadcast(target), "invoice_id", "left_semi")
    else:
        inv = inv.filter(F.col("invoice_id") == invoice_id)
    lines = t.invoice_line.select("invoice_line_id", "invoice_id", "description", "quantity",
                                  "unit_price_huf", "line_net_huf")
    out = lines.join(inv, "invoice_id").select("invoice_number", "invoice_line_id", "description",
                                               "quantity", "unit_price_huf", "line_net_huf")
    return out.orderBy("invoice_line_id")


def fillable_candidates(t: Tables, status_id: int) -> DataFrame:
    """Orders in ``status_id`` whose live assignment rows reach the headcount."""
    orders = t.job_order.filter(F.col("order_status_id") == status_id).select(
        "order_id", "order_number", "client_company_id", "headcount_requested", "order_status_id")
    counts = live_counts(t.staff_assignment)
    cand = orders.join(counts, "order_id", "left").withColumn(
        "assigned_count", F.coalesce(F.col("assigned_count"), F.lit(0)).cast("long"))
    return cand.filter(F.col("assigned_count") >= F.col("headcount_requested"))


def fillable_orders(t: Tables, n: int | None = 20) -> DataFrame:
    """Highest-id OPEN orders whose live assignments already reach the headcount."""
    cand = fillable_candidates(t, 1).join(_clients(t), "client_company_id")
    out = cand.select("order_id", "order_number", "client_company", "headcount_requested",
                      "assigned_count", F.lit(1).alias("can_be_filled"))
    return top_n(out, n, F.col("order_id").desc())


def recently_modified_orders(t: Tables, n: int | None = 10) -> DataFrame:
    orders = t.job_order.filter(F.col("order_status_id").isin(*ORDER_STATUS)).select(
        "order_id", "order_number", "order_status_id", "headcount_requested", "client_company_id",
        "modified_at")
    out = orders.join(_clients(t), "client_company_id").select(
        "order_id", "order_number", code_of(ORDER_STATUS, "order_status_id").alias("order_status"),
        "headcount_requested", "client_company", "modified_at")
    return top_n(out, n, F.col("modified_at").desc(), F.col("order_id").desc())


def table_row_counts(t: Tables) -> DataFrame:
    """One row with the stored row counts of six tables.

    The six counts are stacked into (name, count) rows and pivoted into one
    row over a fixed list of names.
    """
    names = [("persons", "person"), ("employees", "employee"), ("orders", "job_order"),
             ("assignments", "staff_assignment"), ("timesheets", "timesheet"),
             ("invoices", "invoice")]
    stacked = None
    for label, table in names:
        c = t[table].select(F.lit(label).alias("name")).groupBy("name").agg(
            F.count(F.lit(1)).alias("rows"))
        stacked = c if stacked is None else stacked.unionByName(c)
    wide = stacked.groupBy().pivot("name", [label for label, _ in names]).agg(F.first("rows"))
    return wide.select(*[F.coalesce(F.col(label), F.lit(0)).cast("long").alias(label)
                         for label, _ in names])


def latest_persons(t: Tables, n: int | None = 10, unmask: bool = False) -> DataFrame:
    """Newest persons with contact data masked, unless ``unmask`` is set."""
    p = top_n(t.person.select("person_id", "given_name", "family_name", "email", "phone"), n,
              F.col("person_id").desc())
    if unmask:
        return p
    return p.select("person_id", "given_name", "family_name", mask_email("email").alias("email"),
                    mask_phone("phone").alias("phone"))


def employee_monthly_hours(t: Tables) -> DataFrame:
    """Raw and weighted hours, line count and days worked per employee and month."""
    lines = dealt_by(weighted_lines(t.timesheet_line, t.timesheet, ["work_date"]), t.timesheet, "employee_id")
    out = (lines.groupBy("employee_id", month_start().alias("month"))
           .agg(F.sum("hours").cast("decimal(38,2)").alias("raw_hours"),
                F.sum("weighted_hours").cast("decimal(38,5)").alias("weighted_hours"),
                F.count(F.lit(1)).alias("line_count"),
                F.countDistinct("work_date").alias("work_days")))
    return out.select("employee_id", year_month("month").alias("year_month"), "raw_hours",
                      "weighted_hours", "line_count", "work_days")


def working_time_breaches(t: Tables, max_hours: int = 48, days: int = 7) -> DataFrame:
    """Periods in which an employee's hours over ``days`` days in a row exceed ``max_hours``,
    over all clients: first and last such day, and the highest sum in between.

    Hours are summed per employee and day first. Each day's hours then count
    towards the sums of that day and of the ``days - 1`` after it, so the sums, also those
    of days off, come from one aggregate without comparing lines with each other.
    """
    lines = lines_with_timesheet(t.timesheet_line, t.timesheet, ["work_date", "hours"])
    daily = dealt_by(lines, t.timesheet, "employee_id") \
        .groupBy("employee_id", "work_date").agg(F.sum("hours").alias("hours"))
    later = F.explode(F.sequence("work_date", F.date_add("work_date", days - 1)))
    over = daily.select("employee_id", later.alias("day"), "hours").groupBy("employee_id", "day") \
        .agg(F.sum("hours").alias("hours")).filter(F.col("hours") > max_hours)
    # Days of an unbroken run are all equally far from their rank.
    rank = F.row_number().over(Window.partitionBy("employee_id").orderBy("day"))
    return over.withColumn("_run", F.date_sub("day", rank)).groupBy("employee_id", "_run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.max("hours").cast("decimal(38,2)").alias("peak_hours")).drop("_run")


def _client_month_employees(t: Tables) -> DataFrame:
    """Lines per (client, month, employee) for lines whose order is known.

    Lines are first counted per (order, month, employee) with map-side
    combining, so a framework order holding a large share of all lines
    reaches the join with the orders as one row per employee and month
    instead of as raw lines.
    """
    lines = lines_with_timesheet(t.timesheet_line.filter(F.col("order_id").isNotNull()),
                                 t.timesheet, ["work_date", "order_id"])
    pre = lines.groupBy("order_id", month_start().alias("month"), "employee_id").agg(
        F.count(F.lit(1)).alias("n"))
    orders = t.job_order.select("order_id", "client_company_id")
    return pre.join(orders, "order_id")


def client_monthly_workers(t: Tables) -> DataFrame:
    """Distinct employees and line count per client and month of work."""
    per_emp = _client_month_employees(t).groupBy("client_company_id", "month", "employee_id").agg(
        F.sum("n").alias("n"))
    out = per_emp.groupBy("client_company_id", "month").agg(
        F.count(F.lit(1)).alias("workers"), F.sum("n").cast("long").alias("line_count"))
    return out.select("client_company_id", year_month("month").alias("year_month"), "workers",
                      "line_count")


def approx_client_monthly_workers(t: Tables, rsd: float = 0.02) -> DataFrame:
    """Like :func:`client_monthly_workers`, with a HyperLogLog++ estimate of the
    distinct employees: one fixed-size sketch per group (about 3 KB at the
    default 2% relative error) instead of a set of employee ids."""
    # A task's sketches take memory for each of its groups, so every group goes to one task.
    out = (dealt_by(_client_month_employees(t), t.timesheet, "client_company_id", "month")
           .groupBy("client_company_id", "month")
           .agg(F.approx_count_distinct("employee_id", rsd).alias("approx_workers"),
                F.sum("n").cast("long").alias("line_count")))
    return out.select("client_company_id", year_month("month").alias("year_month"),
                      "approx_workers", "line_count")


def daily_live_headcount(t: Tables) -> DataFrame:
    """Live assignments covering each order and day, next to the requested headcount.

    Each live assignment is exploded into the days it covers and counted per
    (order, day) with map-side combining; a long framework order is spread
    over all tasks rather than swept in one.
    """
    a = live_assignments(t.staff_assignment).filter(F.col("start_date") <= F.col("end_date"))
    days = a.select("order_id", F.explode(F.sequence("start_date", "end_date")).alias("day"))
    counts = days.groupBy("order_id", "day").agg(F.count(F.lit(1)).alias("live_count"))
    orders = t.job_order.select("order_id", "headcount_requested")
    return counts.join(orders, "order_id", "left").select("order_id", "day", "live_count",
                                                          "headcount_requested")


def late_timesheet_lines(t: Tables, late_after_days: int = 7) -> DataFrame:
    """Per work month: lines, lines entered more than a week late, their hours and the longest delay."""
    lines = distinct_lines(t.timesheet_line.select("timesheet_line_id", "work_date", "hours",
                                                   "created_at"))
    lines = lines.withColumn("delay_days", F.datediff(F.to_date("created_at"), F.col("work_date")))
    late = F.col("delay_days") > late_after_days
    out = (lines.groupBy(month_start().alias("month"))
           .agg(F.count(F.lit(1)).alias("line_count"),
                F.count(F.when(late, 1)).alias("late_count"),
                F.coalesce(F.sum(F.when(late, F.col("hours"))), F.lit(0))
                .cast("decimal(38,2)").alias("late_hours"),
                F.max("delay_days").cast("int").alias("max_delay_days")))
    return out.select(year_month("month").alias("year_month"), "line_count", "late_count",
                      "late_hours", "max_delay_days")


def order_staffing_gaps(t: Tables) -> DataFrame:
    """Per order, the days of its own date range staffed below the requested headcount.

    Every day from the order's start to its end counts, including days no
    live assignment covers. Live coverage per (order, day) comes from
    :func:`daily_live_headcount`'s exploded, map-side combined counts; the
    order's own days are exploded once per order, which is bounded by the
    order's length, not by its assignments.
    """
    orders = t.job_order.filter(F.col("start_date") <= F.col("end_date")).select(
        "order_id", "headcount_requested", F.explode(F.sequence("start_date", "end_date")).alias("day"))
    live = daily_live_headcount(t).select("order_id", "day", "live_count")
    days = orders.join(live, ["order_id", "day"], "left").withColumn(
        "live_count", F.coalesce(F.col("live_count"), F.lit(0)))
    short = F.greatest(F.col("headcount_requested") - F.col("live_count"), F.lit(0))
    out = days.groupBy("order_id", "headcount_requested").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.count(F.when(F.col("live_count") < F.col("headcount_requested"), 1)).alias("understaffed_days"),
        F.count(F.when(F.col("live_count") == 0, 1)).alias("unstaffed_days"),
        F.sum(short).cast("long").alias("missing_person_days"))
    return out.select("order_id", "headcount_requested", "order_days", "understaffed_days",
                      "unstaffed_days", "missing_person_days")


def assignment_hours_coverage(t: Tables) -> DataFrame:
    """Per live assignment: the days it covers, the days with hours logged
    against it inside its dates, and the lines and hours logged outside them.

    Lines are reduced to one row per (assignment, work date) with map-side
    combining before they meet the assignments, so a heavily booked
    assignment never brings its raw lines into one task.
    """
    a = live_assignments(t.staff_assignment).filter(F.col("start_date") <= F.col("end_date")).select(
        "assignment_id", "employee_id", "start_date", "end_date")
    lines = distinct_lines(t.timesheet_line.filter(F.col("assignment_id").isNotNull()).select(
        "timesheet_line_id", "assignment_id", "work_date", "hours"))
    daily = lines.groupBy("assignment_id", "work_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("hours").alias("h"))
    j = a.join(daily, "assignment_id", "left")
    inside = F.col("work_date").between(F.col("start_date"), F.col("end_date"))
    out = j.groupBy("assignment_id", "employee_id", "start_date", "end_date").agg(
        F.count(F.when(inside, 1)).alias("days_logged"),
        F.coalesce(F.sum(F.when(inside, F.col("h"))), F.lit(0)).cast("decimal(38,2)").alias("hours_inside"),
        F.coalesce(F.sum(F.when(~inside, F.col("n"))), F.lit(0)).cast("long").alias("lines_outside"),
        F.coalesce(F.sum(F.when(~inside, F.col("h"))), F.lit(0)).cast("decimal(38,2)").alias("hours_outside"))
    return out.select("assignment_id", "employee_id",
                      (F.datediff("end_date", "start_date") + 1).alias("days_covered"),
                      "days_logged", "hours_inside", "lines_outside", "hours_outside")


def timesheet_submission_backlog(t: Tables) -> DataFrame:
    """Per period month: timesheets never submitted, submitted but not approved,
    and approved, with the hours of their distinct lines.

    Lines are summed per timesheet before they meet the headers, so the
    fact table is shuffled once for its de-duplication and then reduced to
    one row per timesheet.
    """
    lines = distinct_lines(t.timesheet_line.select("timesheet_line_id", "timesheet_id", "hours"))
    per_sheet = lines.groupBy("timesheet_id").agg(F.sum("hours").alias("h"))
    heads = t.timesheet.select("timesheet_id", month_start("period_start").alias("month"),
                               "submitted_at", "approved_at")
    j = heads.join(per_sheet, "timesheet_id", "left")
    waiting = F.col("submitted_at").isNull()
    pending = F.col("submitted_at").isNotNull() & F.col("approved_at").isNull()
    done = F.col("submitted_at").isNotNull() & F.col("approved_at").isNotNull()

    def hours(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("h"))), F.lit(0)).cast("decimal(38,2)")

    out = j.groupBy("month").agg(
        F.count(F.lit(1)).alias("timesheets"),
        F.count(F.when(waiting, 1)).alias("not_submitted"),
        F.count(F.when(pending, 1)).alias("awaiting_approval"),
        F.count(F.when(done, 1)).alias("approved"),
        hours(waiting).alias("hours_not_submitted"),
        hours(pending).alias("hours_awaiting_approval"))
    return out.select(year_month("month").alias("year_month"), "timesheets", "not_submitted",
                      "awaiting_approval", "approved", "hours_not_submitted", "hours_awaiting_approval")
