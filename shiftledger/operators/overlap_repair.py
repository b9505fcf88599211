"""Repair of overlapping assignments: which ones an employee keeps.

The assignments that stay are those with the most timesheet lines that fit
beside each other. That is decided per island, a run of one employee's chained
assignments, in one pass over sorted rows.
"""

from __future__ import annotations

import bisect
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import ASSIGNMENT_STATUS
from ..sources.output import stored
from ..sources.tables import Tables
from .common import live_assignments
from .workflows import request_islands

# Workers get this module's functions by value, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CANCELLED = next(status for status, code in ASSIGNMENT_STATUS.items() if code == "CANCEL")


def _keep_best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The assignments to keep, from rows sorted by (employee, island, end, start, id).

    ``best[i]`` holds the most lines, then the most assignments, that fit up to
    day ``ends[i]``, with a chain of the ids chosen. There is one entry per day
    at most, so an island needs no more memory than the calendar has days.
    """
    island, ends, best = None, [], [(0, 0, None)]

    def chosen() -> pd.DataFrame:
        ids, chain = [], best[-1][2]
        while chain:
            assignment, chain = chain
            ids.append(assignment)
        return pd.DataFrame({"assignment_id": pd.Series(ids, dtype="int64")})

    for rows in batches:
        done = []
        for employee, run, start, end, lines, assignment in zip(*(rows[c].tolist() for c in (
                "employee_id", "island", "s", "e", "lines", "assignment_id"))):
            if (employee, run) != island:
                done.append(chosen())
                island, ends, best = (employee, run), [], [(0, 0, None)]
            most, count, chain = best[bisect.bisect_left(ends, start)]
            if (most + lines, count + 1) > best[-1][:2]:
                entry = (most + lines, count + 1, (assignment, chain))
                if ends and ends[-1] == end:
                    best[-1] = entry
                else:
                    ends.append(end)
                    best.append(entry)
        if done:
            yield pd.concat(done)
    yield chosen()


@dataclass(frozen=True)
class OverlapRepair:
    """``assignments``, the whole new table, and ``repaired``, one row per employee who had overlaps."""

    assignments: DataFrame
    repaired: DataFrame


def repair_overlaps(t: Tables) -> OverlapRepair:
    """Cancel live assignments until no employee has two that share a day.

    Those that stay have the most timesheet lines in total and, among such
    choices, are the most. Rows that end before they start take no part.
    Without timesheet lines an assignment counts as one with none.
    """
    lines = t.timesheet_line.filter(F.col("assignment_id").isNotNull()).select("assignment_id", "timesheet_line_id") \
        .distinct().groupBy("assignment_id").agg(F.count(F.lit(1)).alias("lines"))
    live = live_assignments(t.staff_assignment).filter("start_date <= end_date and employee_id is not null").select(
        "assignment_id", "employee_id", F.unix_date("start_date").alias("s"), F.unix_date("end_date").alias("e"))
    live = stored(live.join(lines, "assignment_id", "left").fillna(0, ["lines"]), "live-assignments")
    keys = ["employee_id", "island"]
    kept = request_islands(live).select(*keys, "s", "e", "lines", "assignment_id") \
        .repartition(*keys).sortWithinPartitions(*keys, "e", "s", "assignment_id").mapInPandas(_keep_best, "assignment_id long")
    judged = stored(live.join(kept.withColumn("_kept", F.lit(True)), "assignment_id", "left")
                    .select("employee_id", "assignment_id", "lines", F.col("_kept").isNull().alias("cancelled")), "judged-assignments")
    cancelled = F.col("cancelled")
    repaired = judged.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("live_count"), F.count_if(cancelled).alias("cancelled_count"),
        F.sum(F.when(cancelled, F.col("lines")).otherwise(0)).alias("cancelled_lines"),
        F.sort_array(F.collect_list(F.when(cancelled, F.col("assignment_id")))).alias("cancelled_ids")).filter("cancelled_count > 0")
    gone = judged.filter(cancelled).select("assignment_id", F.lit(True).alias("_gone"))
    status = F.when(F.col("_gone"), F.lit(CANCELLED).cast("smallint")).otherwise(F.col("assignment_status_id"))
    after = t.staff_assignment.join(gone, "assignment_id", "left").withColumn("assignment_status_id", status)
    return OverlapRepair(after.select(*t.staff_assignment.columns), repaired)
