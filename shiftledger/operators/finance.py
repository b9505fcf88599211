"""Money: open invoices, margins, payroll and the effect of changed rates.

Rates in force on a date come from short histories, one array per employee or
order, so a line meets its history once and no pair of line and rate is ever
built. Amounts are rounded per line, half away from zero.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import key_order_id, ntz, pay_multiplier, year_month
from ..schema import PAY_TYPE
from ..sources.tables import Tables
from .common import dealt_by, lines_with_timesheet, month_start, weighted_lines

AGING_BUCKETS = ((0, "not due"), (31, "0-30"), (61, "31-60"), (91, "61-90"))
# Day of the next month on which payroll runs.
PAYDAY = 10


def _money(c: Column, places: int = 2) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(f"decimal(38,{places})")


def invoice_aging(t: Tables, as_of: dt.date) -> DataFrame:
    """Open invoices and amounts per client and days past due.

    Payments up to ``as_of`` count once per payment id. Overpaid invoices do
    not offset others, and payments without a known invoice count nowhere.
    """
    paid = t.invoice_payment.filter(F.to_date("paid_at") <= F.lit(as_of)).filter(F.col("invoice_id").isNotNull()) \
        .dropDuplicates(["invoice_payment_id"]).groupBy("invoice_id").agg(F.sum("amount_huf").alias("_paid"))
    late, bucket = F.datediff(F.lit(as_of), F.col("due_date")), F.lit("over 90")
    for below, name in reversed(AGING_BUCKETS):
        bucket = F.when(late < below, name).otherwise(bucket)
    due = t.invoice.join(paid, "invoice_id", "left").select(
        "client_company_id", bucket.alias("bucket"),
        (F.col("total_net_huf") - F.coalesce("_paid", F.lit(0))).alias("_open")).filter("_open > 0")
    return due.groupBy("client_company_id", "bucket").agg(
        F.count(F.lit(1)).alias("invoice_count"), _money(F.col("_open")).alias("open_huf"))


def with_pay_rate(lines: DataFrame, rates: DataFrame, known: Mapping[str, Column | None] | None = None) -> DataFrame:
    """Add ``pay_rate``: the hourly pay of ``employee_id`` with the latest
    ``valid_from`` on or before ``work_date``, the highest id on a tie, or null.

    ``known`` names other columns to add instead, each with a moment; rates
    entered at or after it are left out there."""
    history = rates.groupBy("employee_id").agg(F.sort_array(F.collect_list(
        F.struct("valid_from", "employee_pay_rate_id", "hourly_pay_huf", "created_at"))).alias("_rates"))

    def rate(before: Column | None) -> Column:
        valid = F.filter("_rates", lambda r: (r["valid_from"] <= F.col("work_date"))
                         & (F.lit(True) if before is None else r["created_at"] < before))
        return F.get(valid, F.size(valid) - 1)["hourly_pay_huf"]

    return lines.join(history, "employee_id", "left").withColumns({name: rate(at) for name, at in (known or {"pay_rate": None}).items()}).drop("_rates")


def client_margin_monthly(t: Tables) -> DataFrame:
    """Billed net amount against the pay cost of the hours worked, per client and month.

    Hours are summed per order and month before they meet the orders, so a
    busy order travels as one row per month.
    """
    lines = dealt_by(weighted_lines(t.timesheet_line, t.timesheet, ["work_date", "order_id"]), t.timesheet, "employee_id")
    lines = with_pay_rate(lines, t.employee_pay_rate)
    hours = F.col("weighted_hours")
    worked = lines.groupBy("order_id", month_start().alias("month")).agg(
        F.sum(hours).alias("h"), F.sum(F.when(F.col("pay_rate").isNull(), hours)).alias("u"),
        F.sum(F.round(hours * F.col("pay_rate"), 2)).alias("c"))
    worked = worked.join(t.job_order.select("order_id", "client_company_id"), "order_id", "left") \
        .select("client_company_id", "month", F.lit(None).cast("decimal(14,2)").alias("b"), "h", "u", "c")
    billed = t.invoice.groupBy("client_company_id", month_start("period_end").alias("month")) \
        .agg(F.sum("total_net_huf").alias("b"))
    both = worked.unionByName(billed, allowMissingColumns=True).groupBy("client_company_id", "month").agg(
        _money(F.col("b")).alias("billed_net_huf"), _money(F.col("h"), 5).alias("weighted_hours"),
        _money(F.col("u"), 5).alias("unpriced_hours"), _money(F.col("c")).alias("pay_cost_huf"))
    return both.select("client_company_id", year_month("month").alias("year_month"), "billed_net_huf", "weighted_hours",
                       "unpriced_hours", "pay_cost_huf",
                       (F.col("billed_net_huf") - F.col("pay_cost_huf")).cast("decimal(38,2)").alias("margin_huf"))


def payroll_lines(t: Tables) -> DataFrame:
    """Every distinct line of a submitted timesheet with its ``pay_huf``, or
    with the reasons in ``held`` for which it cannot be paid."""
    sheets = t.timesheet.filter(F.col("submitted_at").isNotNull())
    lines = dealt_by(lines_with_timesheet(t.timesheet_line, sheets, ["work_date", "hours", "pay_type_id"]), sheets, "employee_id")
    lines = with_pay_rate(lines, t.employee_pay_rate)
    known = t.employee.select("employee_id").distinct().withColumn("_known", F.lit(True))
    reasons = {"employee": F.col("_known").isNull(), "hours": ~F.col("hours").between(F.lit(0.01), F.lit(24)),
               "pay_type": ~F.col("pay_type_id").isin(*PAY_TYPE), "rate": ~F.coalesce(F.col("pay_rate") > 0, F.lit(False))}
    held = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(True)), name) for name, c in reasons.items()]))
    pay = F.round(F.col("hours") * pay_multiplier("pay_type_id") * F.col("pay_rate"), 2).cast("decimal(20,2)")
    return lines.join(known, "employee_id", "left").withColumn("held", held).drop("_known") \
        .withColumn("pay_huf", F.when(F.size("held") == 0, pay))


def payroll(lines: DataFrame) -> DataFrame:
    """Gross pay, paid and held lines per employee and month of :func:`payroll_lines`."""
    months = lines.groupBy("employee_id", month_start().alias("month")).agg(
        F.count_if(F.size("held") == 0).alias("paid_lines"), _money(F.col("pay_huf")).alias("gross_pay_huf"),
        F.count_if(F.size("held") > 0).alias("held_lines"))
    return months.select("employee_id", year_month("month").alias("year_month"), "paid_lines", "gross_pay_huf", "held_lines")


def back_pay(t: Tables, now: dt.datetime) -> DataFrame:
    """What payroll paid per employee and month against what was due, as known at ``now``.

    Payroll for a month runs on day :data:`PAYDAY` of the next one and sees only
    what was entered before. Only months paid by ``now`` whose amounts differ
    are returned. Lines of equal date, hours and pay type earn the same, so they
    are counted before they meet the pay rates.
    """
    payday = F.date_add(F.add_months(month_start(), 1), PAYDAY - 1).cast("timestamp_ntz")
    fit = t.timesheet_line.filter(F.col("hours").between(F.lit(0.01), F.lit(24)) & F.col("pay_type_id").isin(*PAY_TYPE)) \
        .filter((F.col("created_at") < ntz(now)) & (payday <= ntz(now)))
    sheets = t.timesheet.filter(F.col("submitted_at") < ntz(now))
    lines = lines_with_timesheet(fit, sheets, ["work_date", "hours", "pay_type_id", "created_at"], ["submitted_at"])
    in_time = F.greatest("created_at", "submitted_at") < payday
    alike = dealt_by(lines, sheets, "employee_id").groupBy("employee_id", "work_date", "hours", "pay_type_id").agg(
        F.count(F.lit(1)).alias("due"), F.count_if(in_time).alias("paid")).join(t.employee, "employee_id", "left_semi")

    def pay(rate: str, count: str) -> Column:
        amount = F.round(F.col("hours") * pay_multiplier("pay_type_id") * F.col(rate), 2).cast("decimal(20,2)")
        return _money(F.when(F.col(rate) > 0, amount * F.col(count)))

    rates = t.employee_pay_rate.filter(F.col("created_at") < ntz(now))
    months = with_pay_rate(alike, rates, {"_rate_now": None, "_rate_then": payday}) \
        .groupBy("employee_id", month_start().alias("month")).agg(
            pay("_rate_then", "paid").alias("paid_huf"), pay("_rate_now", "due").alias("due_huf"))
    return months.filter("paid_huf <> due_huf").select(
        "employee_id", year_month("month").alias("year_month"), "paid_huf", "due_huf",
        (F.col("due_huf") - F.col("paid_huf")).cast("decimal(38,2)").alias("back_pay_huf"))


def rate_change_impact(t: Tables) -> DataFrame:
    """Hours valued at each order's current rate against the rate in force on
    each work date, per order and month.

    Lines are counted per (order, date, weighted hours) before the join with
    orders and rates, which bounds the rows of a busy order by the calendar.
    """
    lines = weighted_lines(t.timesheet_line.filter(F.col("order_id").isNotNull()), t.timesheet, ["work_date", "order_id"])
    worked = dealt_by(lines, t.timesheet, "order_id", "work_date") \
        .groupBy("order_id", "work_date", "weighted_hours").agg(F.count(F.lit(1)).alias("n"))
    worked = dealt_by(worked, t.timesheet, "order_id")

    def rate(image: str) -> Column:
        return F.get_json_object(image, "$.HourlyRateHuf").cast("decimal(12,2)")

    entries = t.change_log.select(key_order_id("key_value").alias("order_id"), "change_log_id", F.to_date("change_at").alias("day"),
                                  rate("new_data").alias("new"), rate("old_data").alias("old")) \
        .filter("new is not null").dropDuplicates(["change_log_id"])
    history = entries.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct("change_log_id", "day", "new", "old"))).alias("_log"))
    past = F.filter("_log", lambda e: e["day"] <= F.col("work_date"))
    first = F.get("_log", F.lit(0))
    dated = F.coalesce(F.get(past, F.size(past) - 1)["new"], first["old"], first["new"], F.col("hourly_rate_huf"))
    valued = worked.join(t.job_order.select("order_id", "hourly_rate_huf"), "order_id").join(history, "order_id", "left") \
        .withColumn("_dated", dated)
    hours, n = F.col("weighted_hours"), F.col("n")
    months = valued.groupBy("order_id", month_start().alias("month")).agg(
        _money(hours * n, 5).alias("weighted_hours"), _money(F.round(hours * F.col("hourly_rate_huf"), 2) * n).alias("current_net_huf"),
        _money(F.round(hours * F.col("_dated"), 2) * n).alias("dated_net_huf"))
    return months.select("order_id", year_month("month").alias("year_month"), "weighted_hours", "current_net_huf", "dated_net_huf",
                         (F.col("dated_net_huf") - F.col("current_net_huf")).cast("decimal(38,2)").alias("difference_huf"))
