"""Billing: pricing invoice lines from worked hours, generating invoices, and
checking invoices against the hours and against each other.

Hours are first aggregated per (order, work date), which bounds the rows of
one order by its calendar days before any join with invoice periods, however
many lines the order has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import document_number, ntz, year_month
from ..sources.tables import Tables
from .common import assign_ids, dealt_by, interval_pairs, lines_between, max_or, month_start, weighted_lines

DESCRIPTION_PREFIX = "Szolgáltatás (óra) - "


def daily_order_hours(t: Tables, periods: DataFrame | None = None) -> DataFrame:
    """Weighted hours and line count per (order, work date) of the distinct
    lines with an existing timesheet, pay type 1 to 4 and a non-null order.

    With ``periods`` (``period_start``, ``period_end``), only days from the
    earliest start to the latest end are read: the two dates are looked up
    first, so they reach the scan of the lines as a filter.
    """
    all_lines = t.timesheet_line
    if periods is not None:
        first, last = periods.agg(F.min("period_start"), F.max("period_end")).first()
        all_lines = all_lines.filter(F.lit(False)) if first is None or last is None else \
            lines_between(all_lines, first, last)
    lines = weighted_lines(all_lines.filter(F.col("order_id").isNotNull()), t.timesheet,
                           ["work_date", "order_id"])
    return dealt_by(lines, t.timesheet, "order_id", "work_date").groupBy("order_id", "work_date").agg(
        F.sum("weighted_hours").alias("weighted_hours"), F.count(F.lit(1)).alias("lines"))


def _day_span(df: DataFrame, start: str, end: str) -> DataFrame:
    """Hours rows as one-day intervals, for the interval join with periods."""
    return df.withColumn(start, F.col("work_date")).withColumn(end, F.col("work_date"))


def price_invoice_lines(t: Tables, runs: DataFrame) -> DataFrame:
    """One priced line per (run, order of the run's client with work in the period).

    ``runs`` has ``client_company_id``, ``period_start`` and ``period_end``.
    Quantity is the weighted hours rounded to 2 decimals; the net amount is
    the rounded quantity times the order's rate, rounded again. Lines whose
    hours sum to zero or less are not produced.
    """
    hours = daily_order_hours(t, runs)
    worked = hours.join(t.job_order.select("order_id", "client_company_id"), "order_id")
    days = _day_span(worked, "_d0", "_d1").select("client_company_id", "order_id", "_d0", "_d1",
                                                  "weighted_hours")
    r = runs.select("client_company_id", F.col("period_start").alias("_p0"),
                    F.col("period_end").alias("_p1"))
    matched = interval_pairs(r, days, ["client_company_id"], "_p0", "_p1", "_d0", "_d1")
    per = matched.groupBy("client_company_id", "_p0", "_p1", "order_id").agg(
        F.sum("weighted_hours").alias("_q")).filter(F.col("_q") > 0)
    return priced_lines(t, per.withColumnsRenamed({"_p0": "period_start", "_p1": "period_end"}))


def priced_lines(t: Tables, hours: DataFrame) -> DataFrame:
    """Price rows of ``client_company_id``, ``period_start``, ``period_end``,
    ``order_id`` and the weighted hours ``_q``."""
    # Order number and rate are looked up once per priced line, after the
    # aggregation, instead of travelling with every order-day.
    per = hours.join(t.job_order.select("order_id", "order_number",
                                        F.col("hourly_rate_huf").alias("unit_price_huf")), "order_id")
    qty = F.round(F.col("_q"), 2).cast("decimal(12,2)")
    return per.select(
        "client_company_id", "period_start", "period_end",
        "order_id", F.concat(F.lit(DESCRIPTION_PREFIX), F.col("order_number")).alias("description"),
        qty.alias("quantity"), F.col("unit_price_huf").cast("decimal(12,2)").alias("unit_price_huf"),
        F.round(qty * F.col("unit_price_huf"), 2).cast("decimal(24,2)").alias("line_net_huf"))


def generate_invoices(t: Tables, runs: DataFrame, now: dt.datetime,
                      due_days: int = 15) -> tuple[DataFrame, DataFrame]:
    """Invoice headers and lines for billing runs, one header per run even without work.

    ``runs`` has ``client_company_id``, ``period_start``, ``period_end`` and
    ``issue_date``. Invoice ids continue the invoice table in client order,
    line ids continue the line table by client then order. The header total
    is the sum of its lines' amounts, so every invoice reconciles.
    Returns ``(headers, lines)`` in the stored column layout plus
    ``line_count`` on the headers.
    """
    priced = price_invoice_lines(t, runs.select("client_company_id", "period_start", "period_end"))
    return invoices_of(priced, runs, now, due_days, max_or(t.invoice, "invoice_id"),
                       max_or(t.invoice_line, "invoice_line_id"))


def invoices_of(priced: DataFrame, runs: DataFrame, now: dt.datetime, due_days: int,
                last_invoice: int, last_line: int) -> tuple[DataFrame, DataFrame]:
    """Number priced lines and make one header per run; ids continue after the last ones given."""
    heads = assign_ids(runs, ["client_company_id", "period_start", "period_end"], last_invoice, "invoice_id")
    heads = heads.withColumn("invoice_number", document_number("INV", F.col("invoice_id"), now))
    keyed = priced.join(heads.select("client_company_id", "period_start", "period_end", "invoice_id"),
                        ["client_company_id", "period_start", "period_end"])
    lines = assign_ids(keyed, ["client_company_id", "period_start", "period_end", "order_id"],
                       last_line, "invoice_line_id")
    totals = lines.groupBy("invoice_id").agg(F.sum("line_net_huf").alias("_total"),
                                             F.count(F.lit(1)).alias("line_count"))
    headers = heads.join(totals, "invoice_id", "left").select(
        "invoice_id", "invoice_number", "client_company_id", "period_start", "period_end",
        "issue_date", F.date_add("issue_date", due_days).alias("due_date"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(14,2)").alias("total_net_huf"),
        ntz(now).alias("created_at"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"))
    out_lines = lines.select("invoice_line_id", "invoice_id", "order_id", "description",
                             "quantity", "unit_price_huf", "line_net_huf")
    return headers, out_lines


def uninvoiced_billable_hours(t: Tables) -> DataFrame:
    """Weighted hours per order and month that no invoice of the order's client covers.

    A day is covered when an invoice of the order's client spans it and
    bills that order on one of its lines. Covered days are listed by
    expanding each billed period into its days (bounded by invoice lines
    times period length, far fewer than timesheet lines), so the hours need
    only one equi anti-join and the fact table is read once.
    """
    hours = daily_order_hours(t)
    orders = t.job_order.select("order_id", "client_company_id")
    worked = dealt_by(hours, t.timesheet, "order_id").join(orders, "order_id")
    billed = (t.invoice_line.filter(F.col("order_id").isNotNull()).select("invoice_id", "order_id")
              .join(t.invoice.filter(F.col("period_start") <= F.col("period_end"))
                    .select("invoice_id", "client_company_id", "period_start", "period_end"),
                    "invoice_id")
              .join(orders, ["order_id", "client_company_id"])
              .select("order_id", "period_start", "period_end").distinct())
    covered = dealt_by(billed, t.timesheet, "order_id").select("order_id", F.explode(F.sequence("period_start", "period_end"))
                            .alias("work_date")).distinct()
    open_days = worked.join(covered, ["order_id", "work_date"], "left_anti")
    out = open_days.groupBy("order_id", "client_company_id", month_start().alias("month")).agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("weighted_hours").cast("decimal(38,5)").alias("weighted_hours"))
    return out.select("order_id", "client_company_id", year_month("month").alias("year_month"),
                      "lines", "weighted_hours")


def double_billed_periods(t: Tables) -> DataFrame:
    """Pairs of one client's invoices with overlapping periods that bill the same order.

    Invoices are paired per (client, order) through a bucketed interval join
    on their periods, not by comparing all invoices of a client.
    """
    billed = (t.invoice_line.filter(F.col("order_id").isNotNull()).select("invoice_id", "order_id")
              .distinct()
              .join(t.invoice.select("invoice_id", "client_company_id", "period_start", "period_end"),
                    "invoice_id"))
    a = billed.select("client_company_id", "order_id", F.col("invoice_id").alias("invoice_id_1"),
                      F.col("period_start").alias("s1"), F.col("period_end").alias("e1"))
    b = billed.select("client_company_id", "order_id", F.col("invoice_id").alias("invoice_id_2"),
                      F.col("period_start").alias("s2"), F.col("period_end").alias("e2"))
    pairs = interval_pairs(a, b, ["client_company_id", "order_id"], "s1", "e1", "s2", "e2")
    pairs = pairs.filter(F.col("invoice_id_1") < F.col("invoice_id_2"))
    return pairs.select("invoice_id_1", "invoice_id_2", "client_company_id", "order_id",
                        F.greatest("s1", "s2").alias("overlap_start"),
                        F.least("e1", "e2").alias("overlap_end"))


def reconcile_invoice_lines_to_hours(t: Tables) -> DataFrame:
    """Each stored invoice line's quantity against the weighted hours its order
    logged in the invoice's period (rounded to 2 decimals, 0.00 without work)."""
    lines = (t.invoice_line.filter(F.col("order_id").isNotNull())
             .select("invoice_line_id", "invoice_id", "order_id", "quantity")
             .join(t.invoice.select("invoice_id", F.col("period_start").alias("_p0"),
                                    F.col("period_end").alias("_p1")), "invoice_id"))
    hours = daily_order_hours(t, t.invoice).join(lines.select("order_id").distinct(), "order_id", "left_semi")
    days = _day_span(hours, "_d0", "_d1").select(
        "order_id", "_d0", "_d1", "weighted_hours")
    hits = interval_pairs(lines.select("invoice_line_id", "order_id", "_p0", "_p1"), days,
                          ["order_id"], "_p0", "_p1", "_d0", "_d1")
    sums = hits.groupBy("invoice_line_id").agg(F.sum("weighted_hours").alias("_q"))
    out = lines.join(sums, "invoice_line_id", "left")
    recomputed = F.round(F.coalesce(F.col("_q"), F.lit(0)), 2).cast("decimal(38,2)")
    return out.select("invoice_line_id", "invoice_id", "order_id",
                      F.col("quantity").alias("stored_quantity"),
                      recomputed.alias("recomputed_quantity"),
                      (F.col("quantity") - recomputed).cast("decimal(38,2)").alias("diff"))
