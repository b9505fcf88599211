"""Complete workflows: check a batch of requests, write the changed tables and audit them.

Each takes the current tables, a batch of requests and a new folder. The tables it
changes are written to ``<out_dir>/<table>`` as whole snapshots, and one
row per request to ``<out_dir>/decisions``, which is returned. Nothing is written over:
once a workflow has returned, its snapshots can take the place of the old tables.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import TABLES
from ..sources.snapshots import write_snapshot
from ..sources.tables import Tables
from . import workflows as W
from .audit import audit_changes
from .billing import generate_invoices as make_invoices
from .common import live_assignments, max_or


def _decided(decisions: DataFrame, out_dir: str) -> DataFrame:
    """Decisions are stored first, so that what is written follows from one reading of the tables."""
    path = write_snapshot(decisions, os.path.join(out_dir, "decisions"))
    return decisions.sparkSession.read.schema(decisions.schema).parquet(path)


def _append(t: Tables, table: str, rows: DataFrame, out_dir: str) -> None:
    write_snapshot(t[table].unionByName(rows), os.path.join(out_dir, table))


def create_orders(t: Tables, requests: DataFrame, out_dir: str, now: dt.datetime, actor: str) -> DataFrame:
    """Insert the valid order requests as OPEN orders and log each insert."""
    decisions, orders = W.create_orders(t, requests, now)
    decisions = _decided(decisions, out_dir)
    _append(t, "job_order", orders, out_dir)
    _append(t, "change_log", audit_changes(orders.limit(0), orders, now, actor, max_or(t.change_log, "change_log_id")), out_dir)
    return decisions


def admit_assignments(t: Tables, requests: DataFrame, out_dir: str, now: dt.datetime, actor: str) -> DataFrame:
    """Insert the assignments that fit, first come first served, as PLANNED."""
    decisions = _decided(W.admit_assignments(requests, live_assignments(t.staff_assignment), t.job_order, t.employee), out_dir)
    accepted = requests.join(decisions.filter("accepted").select("assignment_id"), "assignment_id", "left_semi") \
        .withColumn("assignment_status_id", F.lit(1).cast("smallint"))
    _append(t, "staff_assignment", accepted.select(*TABLES["staff_assignment"].fieldNames()), out_dir)
    return decisions


def set_assignment_status(t: Tables, requests: DataFrame, out_dir: str, now: dt.datetime, actor: str) -> DataFrame:
    """Apply status changes if no changed assignment would overlap another live
    one. The decisions are the conflicts; if there is any, nothing is changed."""
    after, conflicts = W.set_assignment_status(t.staff_assignment, requests)
    conflicts = _decided(conflicts, out_dir)
    if conflicts.isEmpty():
        write_snapshot(after, os.path.join(out_dir, "staff_assignment"))
    return conflicts


def submit_timesheets(t: Tables, requests: DataFrame, out_dir: str, now: dt.datetime, actor: str) -> DataFrame:
    """Insert the valid timesheets."""
    decisions, headers = W.submit_timesheets(t, requests, now)
    decisions = _decided(decisions, out_dir)
    _append(t, "timesheet", headers, out_dir)
    return decisions


def append_timesheet_lines(t: Tables, requests: DataFrame, out_dir: str, now: dt.datetime, actor: str) -> DataFrame:
    """Insert the valid timesheet lines."""
    decisions, lines = W.append_timesheet_lines(t, requests, now)
    decisions = _decided(decisions, out_dir)
    _append(t, "timesheet_line", lines, out_dir)
    return decisions


def generate_invoices(t: Tables, requests: DataFrame, out_dir: str, now: dt.datetime, actor: str) -> DataFrame:
    """Insert one invoice with its lines per billing run. The decisions are the
    invoice headers with their ``line_count``."""
    headers, lines = make_invoices(t, requests, now)
    headers = _decided(headers, out_dir)
    _append(t, "invoice", headers.drop("line_count"), out_dir)
    _append(t, "invoice_line", lines, out_dir)
    return headers


WORKFLOWS: dict[str, Callable[[Tables, DataFrame, str, dt.datetime, str], DataFrame]] = {
    f.__name__: f for f in (create_orders, admit_assignments, set_assignment_status, submit_timesheets,
                            append_timesheet_lines, generate_invoices)}
