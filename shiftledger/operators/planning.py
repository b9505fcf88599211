"""Planning ahead: who to offer an order to first, and how many hours clients will need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ntz
from ..sources.output import stored
from ..sources.tables import Tables
from .common import assign_ids, distinct_lines, lines_with_timesheet, live_assignments, live_counts
from .proposals import ACTIVE_EMPLOYEE, OPEN_ORDER

# Employees of a role looked up at a time, and how much further each next look goes.
BLOCK, WIDER = 64, 8

HISTORY_MONTHS = 6
# Booked days of company-wide experience that a client's own is mixed with.
PRIOR_DAYS = 200


def role_ranking(t: Tables, as_of: dt.date) -> DataFrame:
    """``job_role_id, place, employee_id, role_hours, busy``: active employees with
    hours in a role, numbered from 0 by hours, and their live assignments from ``as_of`` on.

    Hours are summed per employee and order before they meet the orders.
    Places come from consecutive ids, so no role is sorted in a single task.
    """
    worked = lines_with_timesheet(t.timesheet_line.filter(F.col("order_id").isNotNull()), t.timesheet, ["order_id", "hours"]) \
        .groupBy("employee_id", "order_id").agg(F.sum("hours").alias("hours"))
    hours = worked.join(t.job_order.select("order_id", "job_role_id"), "order_id").groupBy("job_role_id", "employee_id") \
        .agg(F.sum("hours").cast("decimal(38,2)").alias("role_hours")).filter("role_hours > 0")
    active = t.employee.filter(F.col("employee_status_id") == ACTIVE_EMPLOYEE).select("employee_id")
    # Of assignments that start on one day, the longest rules out all that the others do.
    busy = live_assignments(t.staff_assignment).filter(F.col("end_date") >= F.lit(as_of)) \
        .groupBy("employee_id", F.greatest("start_date", F.lit(as_of)).alias("s")).agg(F.max("end_date").alias("e")) \
        .groupBy("employee_id").agg(F.collect_list(F.struct("s", "e")).alias("busy"))
    people = hours.join(active, "employee_id", "left_semi").join(busy, "employee_id", "left") \
        .withColumn("_least", -F.col("role_hours"))
    ranked = stored(assign_ids(people, ["job_role_id", "_least", "employee_id"], -1, "_place"), "role-ranking")
    first = ranked.groupBy("job_role_id").agg(F.min("_place").alias("_first"))
    return ranked.join(first, "job_role_id").select(
        "job_role_id", (F.col("_place") - F.col("_first")).alias("place"), "employee_id", "role_hours", "busy")


def shortlist_candidates(t: Tables, as_of: dt.date, n: int = 10) -> DataFrame:
    """The ``n`` free employees with the most hours in its role, for every open order with vacancies.

    Orders of one role with the same remaining dates share a list. Employees
    are looked up in blocks from the top of their role, and only lists that are
    still short look further, so most lists never meet more than the first block.
    """
    wanted = t.job_order.filter(F.col("order_status_id") == OPEN_ORDER) \
        .filter((F.col("end_date") >= F.col("start_date")) & (F.col("end_date") >= F.lit(as_of))) \
        .join(live_counts(t.staff_assignment), "order_id", "left") \
        .filter(F.coalesce("assigned_count", F.lit(0)) < F.col("headcount_requested")) \
        .select("order_id", "job_role_id", F.greatest("start_date", F.lit(as_of)).alias("first"), F.col("end_date").alias("last"))
    wanted = stored(wanted, "vacancies")
    need = ["job_role_id", "first", "last"]
    ranking = stored(role_ranking(t, as_of).withColumn("block", F.floor(F.col("place") / BLOCK)), "role-places")
    blocks = (ranking.agg(F.max("block")).first()[0] or 0) + 1
    is_free = ~F.coalesce(F.exists("busy", lambda b: (b["s"] <= F.col("last")) & (b["e"] >= F.col("first"))), F.lit(False))
    by_place = Window.partitionBy(*need).orderBy("place")

    short, found, at, width = wanted.select(*need).distinct().withColumn("had", F.lit(0)), [], 0, 1
    while at < blocks:
        ahead = short.withColumn("block", F.explode(F.sequence(F.lit(at).cast("long"), F.lit(min(at + width, blocks) - 1).cast("long"))))
        hits = ahead.join(ranking, ["job_role_id", "block"]).filter(is_free) \
            .withColumn("nth", F.row_number().over(by_place)).filter(F.col("nth") <= n) \
            .withColumn("rank", F.col("had") + F.col("nth")).filter(F.col("rank") <= n)
        found.append(stored(hits.select(*need, "rank", "employee_id", "role_hours"), "shortlists"))
        at, width = at + width, width * WIDER
        new = found[-1].groupBy(*need).agg(F.max("rank").alias("_now"))
        short = stored(short.join(new, need, "left").withColumn("had", F.coalesce("_now", "had")).drop("_now")
                       .filter(F.col("had") < n), "short-lists")
        if short.isEmpty():
            break
    lists = found[0]
    for more in found[1:]:
        lists = lists.unionByName(more)
    return wanted.join(lists, need).select("order_id", "rank", "employee_id", "role_hours")


def _days_in(month: dt.date) -> Column:
    """Days of an assignment in ``month``, if it was booked before the month began; else 0."""
    last = F.last_day(F.lit(month))
    days = F.datediff(F.least("end_date", last), F.greatest("start_date", F.lit(month))) + 1
    return F.when((F.col("created_at") < F.lit(month).cast("timestamp_ntz")) & (days > 0), days).otherwise(0)


def forecast_client_hours(t: Tables, month: dt.date, months: int = HISTORY_MONTHS, prior_days: int = PRIOR_DAYS) -> DataFrame:
    """Hours that each client will need in ``month``, forecast from what is known when it begins.

    The days booked for the month are multiplied with the hours that followed
    from a booked day in the last ``months`` months. Each client has its own
    rate, since some book late; clients with little history lean towards the rate
    of all. Bookings count whatever became of them, in the past as in ``month``.
    Clients without bookings for the month get 0.
    """
    start = ntz(dt.datetime.combine(month, dt.time()))
    past = [dt.date(y, m + 1, 1) for y, m in (divmod(month.year * 12 + month.month - 1 - back, 12) for back in range(1, months + 1))]
    known = {name: t[name].filter(F.col("created_at") < start) for name in ("job_order", "staff_assignment", "timesheet_line")}
    recent = known["timesheet_line"].filter((F.col("work_date") >= F.lit(past[-1])) & (F.col("work_date") < F.lit(month)))
    hours = distinct_lines(recent.select("timesheet_line_id", "order_id", "hours")).groupBy("order_id").agg(F.sum("hours").alias("hours"))
    booked = known["staff_assignment"].filter(F.col("end_date") >= F.lit(past[-1])).groupBy("order_id").agg(
        F.sum(sum((_days_in(m) for m in past), F.lit(0))).alias("past_days"), F.sum(_days_in(month)).alias("days"))
    clients = known["job_order"].select("order_id", "client_company_id").join(hours, "order_id", "left") \
        .join(booked, "order_id", "left").groupBy("client_company_id").agg(
            *(F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in ("hours", "past_days", "days")))
    clients = stored(clients, "client-bookings")
    overall = clients.agg(F.try_divide(F.sum("hours"), F.sum("past_days"))).first()[0] or 0.0
    rate = (F.col("hours") + prior_days * overall) / (F.col("past_days") + prior_days)
    return clients.select(
        "client_company_id", F.greatest(F.col("days") * rate, F.lit(0.0)).cast("decimal(12,2)").alias("forecast_hours"))
