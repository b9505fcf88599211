"""Order status preview and refresh, hashing salt and the audit trail variants."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shiftledger.functions.columns import ntz
from shiftledger.operators import privacy as P
from shiftledger.operators import reports as R
from shiftledger.operators import workflows as W
from shiftledger.schema import TABLES
from shiftledger.sources.tables import Tables, load_tables

NOW = dt.datetime(2026, 1, 15)


def orders_with_candidates(spark, count):
    """Made-up OPEN orders of headcount 1, each with one live assignment."""
    d = dt.date(2025, 1, 1)
    orders = spark.createDataFrame(
        [(i, f"ORD-{i}", 1, 1, 1, 1, 1, d, d, Decimal("1000.00"), None, dt.datetime(2025, 1, 1),
          dt.datetime(2025, 1, 1)) for i in range(1, count + 1)], TABLES["job_order"])
    assignments = spark.createDataFrame(
        [(i, i, 100 + i, 2, d, d, dt.datetime(2025, 1, 1)) for i in range(1, count + 1)],
        TABLES["staff_assignment"])
    clients = spark.createDataFrame([(1, "Acme", None, True, dt.datetime(2025, 1, 1))],
                                    TABLES["client_company"])
    log = spark.createDataFrame([], TABLES["change_log"])
    return Tables(spark, None, job_order=orders, staff_assignment=assignments, client_company=clients,
                  change_log=log)


def test_unknown_codes_fail(spark):
    t = orders_with_candidates(spark, 1)
    with pytest.raises(ValueError, match="50010"):
        W.preview_orders(t, "NOPE", "FILLED")
    with pytest.raises(ValueError, match="50011"):
        W.refresh_orders(t, " open ", "nope", NOW)


def test_preview_caps_and_refresh_moves_all(spark):
    t = orders_with_candidates(spark, 101)
    preview = W.preview_orders(t, " open", "filled ", 100)
    assert preview.count() == 100
    assert preview.agg(F.min("order_id")).first()[0] == 2
    result = W.refresh_orders(t, "OPEN", "FILLED", NOW)
    assert result.affected_rows() == 101
    moved = result.orders.filter(F.col("order_status_id") == 2)
    assert moved.count() == 101 and moved.filter(F.col("modified_at") != ntz(NOW)).count() == 0
    assert result.audit.filter(F.col("action_type") == "UPDATE").count() == 101
    again = W.refresh_orders(t.replace(job_order=result.orders), "OPEN", "FILLED", NOW)
    assert again.affected_rows() == 0


def test_salted_hash_differs(spark):
    df = spark.createDataFrame([(1, "TAX-1")], "id long, raw string")
    plain = P.hash_identifiers(df, {"raw": "h"}).first()["h"]
    salted = P.hash_identifiers(df, {"raw": "h"}, salt="s3cret").first()["h"]
    assert len(plain) == 32 and len(salted) == 32 and plain != salted
    assert "raw" not in P.hash_identifiers(df, {"raw": "h"}).columns


def test_audit_trail_without_payload(spark, small_dir):
    t = load_tables(spark, small_dir)
    short = R.table_audit_trail(t, "OPS ", "order", 10, payload=False)
    assert short.columns == ["change_log_id", "change_at", "change_by", "action_type", "key_value"]
    full = R.table_audit_trail(t, "ops", "Order", 10)
    assert [r[0] for r in short.collect()] == [r[0] for r in full.collect()]
