"""Replaying logged changes of persons and assignments, and order versions at past times."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftledger.operators import audit as A
from shiftledger.schema import TABLES, audited_fields
from shiftledger.sources.tables import load_tables

from .oracle import rows_of_spark

NOW = dt.datetime(2026, 1, 15)


def sorted_rows(df):
    return sorted(rows_of_spark(df), key=str)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_replaying_a_log_gives_the_later_snapshot(spark, request, which):
    t = load_tables(spark, request.getfixturevalue(which))
    a, p = t.staff_assignment, t.person
    snapshots = {
        "staff_assignment": (a.filter("assignment_id % 3 > 0"), a.filter("assignment_id % 5 > 0").withColumn(
            "end_date", F.when(F.col("assignment_id") % 2 == 0, F.col("start_date")).otherwise(F.col("end_date")))),
        "person": (p.filter("person_id % 3 > 0"), p.filter("person_id % 5 > 0").withColumn(
            "email", F.when(F.col("person_id") % 7 > 0, F.col("email"))))}
    first = A.audit_tables({name: (before.limit(0), before) for name, (before, _) in snapshots.items()}, NOW, "etl", 0)
    log = first.unionByName(A.audit_tables(snapshots, NOW, "etl", first.count())).cache()
    ids = log.agg(F.count(F.lit(1)), F.countDistinct("change_log_id"), F.min("change_log_id"), F.max("change_log_id")).first()
    assert ids[0] == ids[1] == ids[3] and ids[2] == 1
    for name, (_, after) in snapshots.items():
        columns = [c for _, c, _ in audited_fields(name)]
        assert sorted_rows(A.replay_table(log, name).select(columns)) == sorted_rows(after.select(columns))


def test_versions_give_the_replayed_orders_at_any_time(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        log = load_tables(spark, d).change_log
        versions = A.build_order_versions(log).cache()
        some = [r[0] for r in log.select("change_at").orderBy(F.xxhash64("change_log_id")).limit(2).collect()]
        for at in [*some, dt.datetime(2025, 6, 30, 23, 59, 59), dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1)]:
            columns = [c for _, c, _ in audited_fields("job_order")]
            assert sorted_rows(A.orders_as_of(versions, at).select(columns)) == \
                sorted_rows(A.replay_order_history(log, at).select(columns))


def test_late_and_unchanged_entries_make_no_version(spark):
    """Made-up entries: an unchanged update, one logged late, a deletion and a return."""
    def entry(i, hour, action, rate):
        return (i, dt.datetime(2025, 1, 1, hour), "x", "ops", "Order", action, "OrderId=7", None,
                None if rate is None else '{"OrderId":7,"HourlyRateHuf":%s}' % rate)
    log = spark.createDataFrame([entry(1, 1, "INSERT", "5.00"), entry(2, 2, "UPDATE", "5.00"), entry(3, 9, "UPDATE", "6.00"),
                                 entry(4, 5, "UPDATE", "7.00"), entry(5, 6, "DELETE", None), entry(6, 8, "INSERT", "7.00"),
                                 entry(6, 8, "INSERT", "7.00")],
                                TABLES["change_log"])
    found = A.build_order_versions(log).orderBy("valid_from").collect()
    assert [(r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour, float(r["hourly_rate_huf"]), r["change_log_id"]) for r in found] == \
        [(1, 5, 5.0, 1), (5, 6, 7.0, 4), (8, None, 7.0, 6)]
