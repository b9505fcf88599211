"""Billing that can be repeated: a ledger remembers which timesheet lines were billed.

The ledger is a folder. Every run writes its billed lines, priced orders and
invoices to a new folder of its own, and is entered in ``<ledger>/runs`` with one small
file at the end. A run that stops before that has billed nothing; one that is
repeated after it changes nothing. Runs must not overlap in time.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import TABLES
from ..sources.output import stored
from ..sources.snapshots import write_snapshot
from ..sources.tables import Tables
from .billing import invoices_of, priced_lines
from .common import interval_pairs, lines_between, max_or, weighted_lines

RUN = ["client_company_id", "period_start", "period_end"]
LEDGER = {
    "lines": "run_id int, timesheet_line_id long, order_id long, work_date date, weighted_hours decimal(12,5)",
    "orders": "run_id int, client_company_id long, period_start date, period_end date, order_id long, description string, "
              "quantity decimal(12,2), unit_price_huf decimal(12,2), line_net_huf decimal(24,2), line_count long",
    "invoice": TABLES["invoice"],
    "invoice_line": TABLES["invoice_line"],
}


def read_ledger(spark: SparkSession, ledger: str, part: str) -> DataFrame:
    """What all finished runs have written: billed ``lines``, priced ``orders``,
    ``invoice`` or ``invoice_line``. A ledger without runs is empty."""
    folders = [os.path.join(ledger, name, part) for name in _finished(spark, ledger).values()]
    return spark.read.schema(LEDGER[part]).parquet(*folders) if folders else spark.createDataFrame([], LEDGER[part])


def _finished(spark: SparkSession, ledger: str) -> dict[int, str]:
    """Folder name of every finished run; one row per run."""
    try:
        rows = spark.read.schema("run_id int, folder string").parquet(os.path.join(ledger, "runs")).collect()
    except AnalysisException:  # no run has finished yet
        return {}
    return {r["run_id"]: r["folder"] for r in rows}


def invoiced_days(t: Tables) -> DataFrame:
    """``order_id, work_date, invoiced_at``: days on which an invoice of the order's
    client bills the order, and when the latest of these invoices was made."""
    billed = t.invoice_line.select("invoice_id", "order_id").filter("order_id IS NOT NULL").distinct() \
        .join(t.invoice.filter("period_start <= period_end"), "invoice_id") \
        .join(t.job_order.select("order_id", "client_company_id"), ["order_id", "client_company_id"]) \
        .groupBy("order_id", "period_start", "period_end").agg(F.max("created_at").alias("created_at"))
    return billed.select("order_id", F.explode(F.sequence("period_start", "period_end")).alias("work_date"), "created_at") \
        .groupBy("order_id", "work_date").agg(F.max("created_at").alias("invoiced_at"))


def open_lines(t: Tables, runs: DataFrame, billed: DataFrame) -> DataFrame:
    """Payable timesheet lines in the periods of ``runs`` that neither a stored
    invoice nor ``billed`` holds, with their run's client and period.

    An invoice holds only lines entered before it was made. What depends on the order is
    worked out per order and day, so that a large order's lines are looked up
    day by day and never meet in one task. A day in several periods of a client counts in the first.
    """
    first, last = runs.agg(F.min("period_start"), F.max("period_end")).first()
    lines = t.timesheet_line.filter(F.lit(False)) if first is None or last is None else lines_between(t.timesheet_line, first, last)
    lines = weighted_lines(lines.filter("order_id IS NOT NULL"), t.timesheet, ["work_date", "order_id", "created_at"])
    days = lines.select("order_id", "work_date").distinct() \
        .join(t.job_order.select("order_id", "client_company_id"), "order_id") \
        .withColumns({"_first": F.col("work_date"), "_last": F.col("work_date")})
    due = interval_pairs(runs.select(*RUN), days, ["client_company_id"], "period_start", "period_end", "_first", "_last") \
        .groupBy("order_id", "work_date").agg(F.min(F.struct("period_start", "period_end", "client_company_id")).alias("_run")) \
        .join(invoiced_days(t), ["order_id", "work_date"], "left")
    return lines.join(due, ["order_id", "work_date"]) \
        .filter(F.col("invoiced_at").isNull() | (F.col("created_at") > F.col("invoiced_at"))) \
        .join(billed.select("timesheet_line_id"), "timesheet_line_id", "left_anti") \
        .select("timesheet_line_id", "order_id", "work_date", "weighted_hours", *[F.col(f"_run.{c}").alias(c) for c in RUN])


def bill_open_hours(t: Tables, runs: DataFrame, run_id: int, ledger: str, issue_date: dt.date, now: dt.datetime,
                    due_days: int = 15) -> DataFrame:
    """Bill the open hours of ``runs`` (one row per client and period) once, and
    return the priced orders of run ``run_id``.

    An order is billed if its open lines have more than zero weighted hours in
    total; lines of other orders stay open. Clients with any such order get an
    invoice. If the run has finished before, its stored result is returned.
    """
    spark = t.spark
    if run_id not in _finished(spark, ledger):
        folder = f"run-{run_id}-{uuid.uuid4().hex[:12]}"

        def write(df: DataFrame, part: str) -> DataFrame:
            path = write_snapshot(df, os.path.join(ledger, folder, part))
            return spark.read.schema(LEDGER[part]).parquet(path)

        found = stored(open_lines(t, runs, read_ledger(spark, ledger, "lines")), "open-lines")
        totals = stored(found.groupBy(*RUN, "order_id").agg(F.sum("weighted_hours").alias("_q"), F.count(F.lit(1)).alias("line_count")),
                        "open-hours")
        # Few orders have hours that cancel out, so their lines are left out without a shuffle.
        idle = totals.filter("_q <= 0").select("order_id", "period_start", "period_end")
        write(found.join(idle, idle.columns, "left_anti").select(F.lit(run_id).alias("run_id"), "timesheet_line_id", "order_id", "work_date",
                                                                "weighted_hours"), "lines")
        priced = priced_lines(t, totals.filter("_q > 0")).join(totals.select(*RUN, "order_id", "line_count"), [*RUN, "order_id"])
        orders = write(priced.select(F.lit(run_id).alias("run_id"), *RUN, "order_id", "description", "quantity", "unit_price_huf",
                                     "line_net_huf", "line_count"), "orders")
        invoices, lines = (max(max_or(t[name], f"{name}_id"), max_or(read_ledger(spark, ledger, name), f"{name}_id"))
                           for name in ("invoice", "invoice_line"))
        headers, lines = invoices_of(orders.drop("run_id", "line_count"), orders.select(*RUN, F.lit(issue_date).alias("issue_date")).distinct(),
                                     now, due_days, invoices, lines)
        write(headers.drop("line_count"), "invoice")
        write(lines, "invoice_line")
        spark.createDataFrame([(run_id, folder)], "run_id int, folder string").coalesce(1).write.mode("append").parquet(os.path.join(ledger, "runs"))
    return read_ledger(spark, ledger, "orders").filter(F.col("run_id") == run_id)
