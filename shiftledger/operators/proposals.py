"""Proposals of free employees for the open places of orders.

Places that share their dates are interchangeable, and so are employees who are
free over the same days. Who could go where is therefore settled on counts per
date range, whose number is bounded by the calendar, and Spark then gives each
place its employee by number.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.output import stored
from ..sources.tables import Tables
from .common import assign_ids, live_assignments, live_counts

OPEN_ORDER, ACTIVE_EMPLOYEE = 1, 2
# Places looked up together when they get their stretches.
BLOCK = 256
RANGES = "array<struct<first:int,last:int>>"
Range = tuple[int, int]


def free_stretches(employees: DataFrame, live: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """``employee_id, ranges``: the date ranges from ``first_day`` to ``last_day``
    in which an employee can take a period, as days since 1970.

    A period fits if it lies inside one range. Ranges in one row may overlap,
    which happens only around live rows that end before they start; those of
    different rows never do.
    """
    # Of rows that start on one day, the longest one rules out all that the others do.
    busy = live.select("employee_id", F.greatest(F.unix_date("start_date"), F.lit(first_day)).alias("s"),
                       F.unix_date("end_date").alias("e")).filter(F.col("e") >= first_day) \
        .groupBy("employee_id", "s").agg(F.max("e").alias("e")) \
        .groupBy("employee_id").agg(F.collect_list(F.struct("s", "e")).alias("busy"))
    rows = employees.select("employee_id").distinct().join(busy, "employee_id", "left") \
        .withColumn("busy", F.coalesce("busy", F.array().cast("array<struct<s:int,e:int>>")))

    def last_free(day: Column) -> Column:
        ahead = F.filter("busy", lambda b: b["e"] >= day)
        return F.least(F.array_min(F.transform(ahead, lambda b: b["s"])) - 1, F.lit(last_day))

    starts = F.array_distinct(F.concat(F.array(F.lit(first_day)), F.transform("busy", lambda b: b["e"] + 1)))
    ranges = F.filter(F.transform(starts, lambda d: F.struct(d.alias("first"), last_free(d).alias("last"))),
                      lambda r: r["first"] <= r["last"])

    def add(rows: Column, r: Column) -> Column:
        latest = F.get(rows, F.size(rows) - 1)
        touches = F.coalesce(F.get(latest, F.size(latest) - 1)["last"] >= r["first"], F.lit(False))
        return F.when(touches, F.concat(F.slice(rows, F.lit(1), F.greatest(F.size(rows) - 1, F.lit(0))),
                                        F.array(F.concat(latest, F.array(r))))) \
            .otherwise(F.concat(rows, F.array(F.array(r))))

    apart = F.aggregate(F.array_sort(ranges), F.array().cast(f"array<{RANGES}>"), add)
    return rows.select("employee_id", F.explode(apart).alias("ranges"))


def match_periods(periods: Sequence[tuple[Range, int]],
                  stretches: Sequence[tuple[tuple[Range, ...], int]]) -> list[tuple[int, int, int]]:
    """Which places get which stretches, from how many there are of each kind.

    Both are numbered from 0 in the order given, ``periods`` by ascending
    dates. Each row of the result (first place, how many, first stretch) gives
    consecutive places consecutive stretches. Earlier periods choose first and take the
    stretch that ends soonest; what follows the period stays free. Nothing that
    is left over could fill a place that is left over.
    """
    plan, place, free, number = [], 0, [], 0
    for ranges, n in stretches:
        free.append((tuple(ranges), number, n))
        number += n
    for start, same in groupby(periods, key=lambda p: p[0][0]):
        waiting, open_until = [], defaultdict(list)
        for run in free:
            last = max((b for a, b in run[0] if a <= start <= b), default=None)
            if last is not None:
                open_until[last].append(run)
            elif run[0][-1][1] > start:
                waiting.append(run)
        for (_, end), wanted in same:
            at, place = place, place + wanted
            for last in sorted(d for d in open_until if d >= end):
                while wanted and open_until[last]:
                    ranges, first, n = open_until[last].pop()
                    taken = min(wanted, n)
                    plan.append((at, taken, first))
                    at, wanted = at + taken, wanted - taken
                    if taken < n:
                        open_until[last].append((ranges, first + taken, n - taken))
                    rest = tuple((max(a, end + 1), b) for a, b in ranges if b > end)
                    if rest:
                        waiting.append((rest, first, taken))
                if not wanted:
                    break
        free = waiting + [run for runs in open_until.values() for run in runs]
    return plan


def propose_assignments(t: Tables, as_of: dt.date) -> DataFrame:
    """``order_id, employee_id, start_date, end_date``: active employees for the
    missing headcount of open orders, each free for all that remains of the order.

    Orders that start first are served first. No further proposal could be
    added, and the same tables always give the same proposals.
    """
    today = (as_of - dt.date(1970, 1, 1)).days
    active = t.employee.filter(F.col("employee_status_id") == ACTIVE_EMPLOYEE)
    missing = F.col("headcount_requested") - F.coalesce("assigned_count", F.lit(0))
    orders = t.job_order.filter((F.col("order_status_id") == OPEN_ORDER) & (F.col("end_date") >= F.col("start_date"))
                                & (F.col("end_date") >= F.lit(as_of))) \
        .join(live_counts(t.staff_assignment), "order_id", "left") \
        .select("order_id", F.greatest(F.unix_date("start_date"), F.lit(today)).alias("first"),
                F.unix_date("end_date").alias("last"), F.least(missing, F.lit(active.count())).cast("int").alias("missing")) \
        .filter("missing > 0")
    orders = stored(orders, "open-orders")
    horizon = orders.agg(F.max("last")).first()[0] or today
    stretches = stored(free_stretches(active, live_assignments(t.staff_assignment), today, horizon), "free-stretches")

    # One row per range of dates, however many orders and employees there are.
    periods = orders.groupBy("first", "last").agg(F.sum("missing").alias("n")).collect()
    kinds = stretches.groupBy("ranges").agg(F.count(F.lit(1)).alias("n")).collect()
    plan = match_periods(sorted(((r["first"], r["last"]), r["n"]) for r in periods),
                         sorted((tuple(map(tuple, r["ranges"])), r["n"]) for r in kinds))

    places = orders.select("order_id", "first", "last", F.explode(F.sequence(F.lit(1), F.col("missing"))).alias("nth"))
    places = assign_ids(places, ["first", "last", "order_id", "nth"], -1, "place").withColumn("block", F.expr(f"place div {BLOCK}"))
    given = t.job_order.sparkSession.createDataFrame(plan, "at long, n long, stretch long").withColumn(
        "block", F.explode(F.sequence(F.expr(f"at div {BLOCK}"), F.expr(f"(at + n - 1) div {BLOCK}"))))
    numbered = assign_ids(stretches, ["ranges", "employee_id"], -1, "stretch").select("stretch", "employee_id")
    return places.join(given, "block").filter("place >= at and place < at + n") \
        .withColumn("stretch", F.col("stretch") + F.col("place") - F.col("at")).join(numbered, "stretch").select(
            "order_id", "employee_id", F.date_from_unix_date("first").alias("start_date"),
            F.date_from_unix_date("last").alias("end_date"))
