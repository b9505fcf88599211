"""Worked cases of rounding, intervals, masks, hashes, JSON images and ids."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shiftledger.functions.columns import (document_number, mask_email, mask_phone, overlaps,
                                           sha256_utf16le)
from shiftledger.operators import audit as A
from shiftledger.operators import billing as B
from shiftledger.operators import reports as R
from shiftledger.operators.common import assign_ids, interval_pairs, join_hot
from shiftledger.operators.quality import check_rules
from shiftledger.schema import TABLES
from shiftledger.sources.tables import Tables


def frame(spark, table, rows):
    """A table of made-up rows; missing trailing columns are NULL."""
    schema = TABLES[table]
    full = [tuple(r) + (None,) * (len(schema.fields) - len(r)) for r in rows]
    return spark.createDataFrame(full, schema)


def test_fill_rate_examples(spark):
    df = spark.createDataFrame([(0, 3), (1, 3), (1, 32), (3, 2), (0, 0), (2, 3)],
                               "assigned_count long, headcount_requested int")
    got = [r[0] for r in df.select(R.fill_rate()).collect()]
    assert got == [Decimal("0.00"), Decimal("33.33"), Decimal("3.13"), Decimal("150.00"),
                   Decimal("0.00"), Decimal("66.67")]


def test_rounding_points_of_report_and_invoice(spark):
    ts = dt.datetime(2025, 3, 1)
    d = dt.date(2025, 3, 3)
    t = Tables(spark, None,
               timesheet=frame(spark, "timesheet", [(1, 5, dt.date(2025, 3, 1), dt.date(2025, 3, 31))]),
               timesheet_line=frame(spark, "timesheet_line", [
                   (1, 1, d, Decimal("7.25"), 2, 10, 100, ts),
                   (2, 1, d, Decimal("8.00"), 1, None, None, ts)]),
               job_order=frame(spark, "job_order", [
                   (10, "ORD-1", 3, 1, 1, 1, 1, d, d, Decimal("2000.50"))]),
               client_company=frame(spark, "client_company", [(3, "Acme")]))
    rep = {r["client_company"]: (r["billable_hours"], r["net_huf"])
           for r in R.billable_hours_monthly(t).collect()}
    assert rep == {"Acme": (Decimal("9.06250"), Decimal("18129.53")), None: (Decimal("8.00000"), None)}
    runs = spark.createDataFrame([(3, dt.date(2025, 3, 1), dt.date(2025, 3, 31))],
                                 "client_company_id long, period_start date, period_end date")
    line = B.price_invoice_lines(t, runs).collect()
    assert [(r["quantity"], r["line_net_huf"]) for r in line] == [(Decimal("9.06"), Decimal("18124.53"))]


def test_closed_intervals_and_inverted_rows(spark):
    d = dt.date
    df = spark.createDataFrame([(d(2025, 1, 1), d(2025, 1, 5), d(2025, 1, 5), d(2025, 1, 9)),
                                (d(2025, 1, 1), d(2025, 1, 4), d(2025, 1, 5), d(2025, 1, 9)),
                                (None, d(2025, 1, 4), d(2025, 1, 1), d(2025, 1, 9))],
                               "a date, b date, c date, e date")
    assert [r[0] for r in df.select(overlaps("a", "b", "c", "e")).collect()] == [True, False, False]
    left = spark.createDataFrame([(1, 1, d(2025, 3, 10), d(2025, 1, 5))], "k long, i long, s date, e date")
    right = spark.createDataFrame([(1, 2, d(2025, 1, 1), d(2025, 6, 1)), (1, 3, d(2025, 3, 11), d(2025, 4, 1))],
                                  "k long, j long, s2 date, e2 date")
    pairs = interval_pairs(left, right, ["k"], "s", "e", "s2", "e2").select("i", "j").collect()
    assert sorted(tuple(r) for r in pairs) == [(1, 2)]


def test_interval_pairs_equal_brute_force(spark, small_dir):
    from shiftledger.sources.tables import load_tables
    a = load_tables(spark, small_dir).staff_assignment.select("employee_id", "assignment_id",
                                                                "start_date", "end_date")
    b = a.select("employee_id", F.col("assignment_id").alias("other"),
                 F.col("start_date").alias("s2"), F.col("end_date").alias("e2"))
    fast = interval_pairs(a, b, ["employee_id"], "start_date", "end_date", "s2", "e2", bucket_days=7)
    slow = a.join(b, "employee_id").filter((F.col("start_date") <= F.col("e2"))
                                           & (F.col("s2") <= F.col("end_date")))
    cols = ["assignment_id", "other"]
    assert sorted(map(tuple, fast.select(*cols).collect())) == sorted(map(tuple, slow.select(*cols).collect()))


def test_masks_and_hash(spark):
    # Made-up contact data for the test.
    df = spark.createDataFrame([("anna.kiss1@example.invalid", "+36123456789"), (None, "1234"), ("x", None)],
                               "email string, phone string")
    got = [tuple(r) for r in df.select(mask_email("email"), mask_phone("phone")).collect()]
    assert got == [("aXXX@XXXX.com", "+3XXXXXXX89"), (None, "XXXXXXX"), ("xXXX@XXXX.com", None)]
    h = spark.range(1).select(F.hex(sha256_utf16le(F.lit("DEMO-ACME-TAX")))).first()[0]
    assert h.lower() == "450e83a66674c1cc4fb262f09d484f921721a80002f8d93917d12bc4e32a6cf2"


def test_document_numbers_never_truncate(spark):
    df = spark.createDataFrame([(1,), (0xABCDEF1,)], "id long")
    got = [r[0] for r in df.select(document_number("ORD", F.col("id"), dt.datetime(2026, 1, 15))).collect()]
    assert got == ["ORD-20260115-000001", "ORD-20260115-ABCDEF1"]


def test_audit_insert_without_notes(spark):
    d = dt.date(2025, 1, 2)
    after = frame(spark, "job_order", [(7, "ORD-7", 1, 2, 3, 1, 4, d, d, Decimal("2000.50"), None)])
    rows = A.audit_changes(after.limit(0), after, dt.datetime(2026, 1, 15), "etl", 99).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["change_log_id"], r["action_type"], r["key_value"], r["old_data"]) == (100, "INSERT", "OrderId=7", None)
    assert r["new_data"] == ('{"OrderId":7,"OrderNumber":"ORD-7","ClientCompanyId":1,"ClientSiteId":2,'
                             '"JobRoleId":3,"OrderStatusId":1,"HeadcountRequested":4,'
                             '"StartDate":"2025-01-02","EndDate":"2025-01-02","HourlyRateHuf":2000.50}')


def test_assign_ids_consecutive_and_partition_independent(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7919 % 1000).alias("k"))
    out = assign_ids(df.repartition(5), ["k"], 41, "new_id").collect()
    assert sorted((r["k"], r["new_id"]) for r in out) == [(k, 42 + k) for k in range(1000)]


def test_ids_of_many_partitions_keep_the_plan_small(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = []
    try:
        for partitions in (10, 1500):
            spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
            out = assign_ids(spark.range(3000).selectExpr("id * 7 as k"), ["k"], 0, "new_id")
            assert out.filter("new_id <> k div 7 + 1").count() == 0
            assert out.count() == 3000
            sizes.append(len(out._jdf.queryExecution().optimizedPlan().toString()))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert abs(sizes[0] - sizes[1]) < 20
    assert assign_ids(spark.range(0).selectExpr("id as k"), ["k"], 5).schema["new_id"].dataType.simpleString() == "bigint"


def test_hot_join_spreads_one_key(spark):
    rows = spark.range(2000).selectExpr("id", "if(id % 10 = 0, id, 42) as k", "'x' as v")
    known = spark.createDataFrame([(42, "hot"), (10, "ten")], "k long, name string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_hot(rows, known, "k", "id").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted((r["id"], r["k"], r["name"]) for r in joined) == \
        sorted((i, k, {42: "hot", 10: "ten"}.get(k)) for i in range(2000) for k in [42 if i % 10 else i])


def test_hours_bounds(spark):
    ts = dt.datetime(2025, 1, 1)
    d = dt.date(2025, 1, 1)
    lines = frame(spark, "timesheet_line", [(i, 1, d, Decimal(h), 1, None, None, ts)
                                            for i, h in enumerate(["0", "0.01", "24", "24.01"])])
    t = Tables(spark, None, timesheet_line=lines, employee=frame(spark, "employee", []),
               job_order=frame(spark, "job_order", []), staff_assignment=frame(spark, "staff_assignment", []),
               timesheet=frame(spark, "timesheet", []), invoice=frame(spark, "invoice", []),
               invoice_line=frame(spark, "invoice_line", []))
    failed = sorted(r["row_id"] for r in check_rules(t).collect())
    assert failed == [0, 3]
