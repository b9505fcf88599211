"""Repeated, stopped and overlapping billing runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shiftledger.operators import billing_ledger as L
from shiftledger.sources.tables import load_tables

NOW = dt.datetime(2026, 1, 15)


def bill(t, ledger, run_id, first, last):
    runs = t.client_company.select("client_company_id", F.lit(first).alias("period_start"), F.lit(last).alias("period_end"))
    return L.bill_open_hours(t, runs, run_id, ledger, NOW.date(), NOW)


def test_no_line_is_billed_twice(spark, small_dir, scratch, monkeypatch):
    t = load_tables(spark, small_dir)
    ledger = os.path.join(scratch, "ledger")
    spring, year = (dt.date(2025, 1, 1), dt.date(2025, 5, 31)), (dt.date(2025, 1, 1), dt.date(2025, 12, 31))
    first = sorted(map(tuple, bill(t, ledger, 1, *spring).collect()))
    assert first and sorted(map(tuple, bill(t, ledger, 1, *year).collect())) == first

    # The next run stops after it has written its billed lines and orders.
    with monkeypatch.context() as stopped:
        stopped.setattr(L, "invoices_of", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            bill(t, ledger, 2, *year)
    assert {r["run_id"] for r in L.read_ledger(spark, ledger, "lines").select("run_id").distinct().collect()} == {1}

    # Lines entered since then are billed with the rest, and nothing is left for a third run.
    late = t.timesheet_line.filter("work_date BETWEEN '2025-02-01' AND '2025-02-28' AND order_id IS NOT NULL AND hours > 0").limit(5) \
        .withColumns({"timesheet_line_id": F.col("timesheet_line_id") + 10_000_000, "created_at": F.lit("2030-01-01").cast("timestamp_ntz")})
    t = t.replace(timesheet_line=t.timesheet_line.unionByName(late))
    assert bill(t, ledger, 2, *year).count() > 0 and bill(t, ledger, 3, *year).count() == 0
    lines = L.read_ledger(spark, ledger, "lines").cache()
    assert lines.count() == lines.select("timesheet_line_id").distinct().count()
    assert lines.filter("run_id = 2 AND timesheet_line_id > 10000000").count() > 0

    orders, invoices = (L.read_ledger(spark, ledger, part) for part in ("orders", "invoice"))
    assert orders.agg(F.sum("line_count")).first()[0] == lines.count()
    sums = L.read_ledger(spark, ledger, "invoice_line").groupBy("invoice_id").agg(F.sum("line_net_huf").alias("net"))
    assert invoices.join(sums, "invoice_id").filter("net = total_net_huf").count() == invoices.count() == \
        orders.select("run_id", "client_company_id").distinct().count()
    ids = [r[0] for r in invoices.select("invoice_id").collect()]
    assert len(set(ids)) == len(ids) and min(ids) == t.invoice.agg(F.max("invoice_id")).first()[0] + 1


def test_tables_without_rows(spark, small_dir, scratch):
    t = load_tables(spark, small_dir)
    day = dt.date(2025, 1, 1)
    assert bill(t.replace(client_company=t.client_company.limit(0)), scratch, 1, day, day).count() == 0
    assert bill(t.replace(timesheet_line=t.timesheet_line.limit(0)), scratch, 2, day, day).count() == 0
