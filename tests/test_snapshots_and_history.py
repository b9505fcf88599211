"""Validated load, role extracts, merging and field-level history, against plain models."""

import hashlib
import json
import os
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shiftledger.operators import quality as Q
from shiftledger.plans import audit, privacy, snapshots
from shiftledger.schema import ORDER_AUDIT_FIELDS, TABLE_NAMES
from shiftledger.sources.extracts import load_validated_snapshot
from shiftledger.sources.tables import SchemaMismatch, load_tables


def test_validated_snapshot_counts_and_layout(spark, odd_dir, scratch):
    out = os.path.join(scratch, "validated")
    stats = {r["table_name"]: r for r in load_validated_snapshot(spark, odd_dir, out).collect()}
    assert set(stats) == set(TABLE_NAMES)
    t = load_tables(spark, odd_dir)
    findings = Q.check_columns(t).select("table_name", "row_id").unionByName(
        Q.check_rules(t).select("table_name", "row_id")).unionByName(
        Q.check_foreign_keys(t).select("table_name", "row_id")).distinct()
    for name, r in stats.items():
        pk = t[name].columns[0]
        assert r["rows_read"] == pq.ParquetFile(os.path.join(odd_dir, f"{name}.parquet")).metadata.num_rows
        assert r["rows_distinct"] == t[name].select(pk).distinct().count()
        assert r["rows_quarantined"] == findings.filter(F.col("table_name") == name).count()
        assert r["rows_written"] == r["rows_distinct"] - r["rows_quarantined"]
    assert any(p.startswith("work_month=") for p in os.listdir(os.path.join(out, "timesheet_line")))
    assert spark.read.parquet(os.path.join(out, "_duplicate_keys")).count() == Q.check_unique(t).count()


def test_validated_snapshot_rejects_wrong_types(spark, small_dir, scratch):
    bad_dir = os.path.join(scratch, "bad")
    os.makedirs(bad_dir)
    for name in TABLE_NAMES:
        table = pq.read_table(os.path.join(small_dir, f"{name}.parquet"))
        if name == "job_role":
            table = table.set_column(0, "job_role_id", table.column(0).cast(pa.int32()))
        pq.write_table(table, os.path.join(bad_dir, f"{name}.parquet"))
    with pytest.raises(SchemaMismatch):
        load_validated_snapshot(spark, bad_dir, os.path.join(scratch, "out"))


def test_role_extracts(spark, small_dir):
    rows = {(r["role"], r["dataset"]): r["rows"] for r in snapshots.export_role_extracts(spark, small_dir).collect()}
    assert len(rows) == 7 and not any(role == "operations" for role, _ in rows)
    t = load_tables(spark, small_dir)
    for table in ("timesheet", "timesheet_line"):
        assert rows[("payroll", table)] == t[table].count()
    assert rows[("finance", "invoice_line")] == t.invoice_line.count()


def _raw_value(text, key):
    if text is None:
        return None
    m = re.search(r'[{,]"' + key + r'":(-?[0-9][0-9.eE+\-]*)', text)
    if m:
        return m.group(1)
    v = json.loads(text).get(key)
    return None if v is None else str(v)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_field_changes_equal_plain_model(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    log = pq.read_table(os.path.join(d, "change_log.parquet")).to_pylist()
    want = set()
    for r in {r["change_log_id"]: r for r in log if r["action_type"] == "UPDATE"}.values():
        oid = int(re.search(r"OrderId=(-?\d+)", r["key_value"]).group(1))
        for key, _, _ in ORDER_AUDIT_FIELDS:
            old, new = _raw_value(r["old_data"], key), _raw_value(r["new_data"], key)
            if old != new:
                want.add((r["change_log_id"], oid, key, old, new))
    got = {(r["change_log_id"], r["order_id"], r["field"], r["old_value"], r["new_value"])
           for r in audit.order_field_changes(spark, d).collect()}
    assert got == want


def test_merge_is_idempotent_and_applies_latest(spark, small_dir):
    t = load_tables(spark, small_dir)
    from shiftledger.operators import audit as A
    once = A.merge_order_changes(t.job_order, t.change_log, audit.CUT_OFF)
    twice = A.merge_order_changes(once, t.change_log.unionByName(t.change_log), audit.CUT_OFF)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == once.select("order_id").distinct().count()
    log = pq.read_table(os.path.join(small_dir, "change_log.parquet")).to_pylist()
    latest = {}
    for r in log:
        if r["change_at"] > audit.CUT_OFF:
            oid = int(re.search(r"OrderId=(-?\d+)", r["key_value"]).group(1))
            if oid not in latest or r["change_log_id"] > latest[oid]["change_log_id"]:
                latest[oid] = r
    merged = {r["order_id"]: r for r in once.collect()}
    for oid, r in latest.items():
        if r["action_type"] == "DELETE":
            assert oid not in merged
        else:
            img = json.loads(r["new_data"])
            assert merged[img["OrderId"]]["modified_at"] == r["change_at"]
            assert merged[img["OrderId"]]["order_number"] == img.get("OrderNumber")


GIVEN = ["Zodor", "Mirka", "Kelin", "Ravenna", "Dábor", "Tizső", "Velta", "Gálin", "Nódor", "Péla",
         "Szaró", "Csekó", "Gyudett", "Őrka", "Ülenke", "Aramér", "Elinelle", "Orikó", "Zsóla", "Bérián"]
FAMILY = ["Karányi", "Velesi", "Toródi", "Méánd", "Szőovits", "Bákai", "Holnár", "Rudös", "Fenely", "Zuári",
          "Lőffy", "Nyényi", "Greorgó", "Pálesi", "Dobányi", "Ecsódi", "Űránd", "Tüskai", "Karffy", "Velényi"]


def test_stand_ins_equal_plain_model(spark, odd_dir):
    import datetime as dt

    def h(pid, tag):
        return int(hashlib.md5(f"42:{pid}{tag}".encode()).hexdigest()[:8], 16)

    persons = pq.read_table(os.path.join(odd_dir, "person.parquet")).to_pylist()
    want = set()
    for p in persons:
        if p["data_retention_until"] is not None and p["data_retention_until"] < dt.date(2026, 1, 15):
            pid = p["person_id"]
            g, f = GIVEN[h(pid, ":g") % 20], FAMILY[h(pid, ":f") % 20]
            want.add((pid, g, f, f"{g.lower()}.{f.lower()}{pid}@example.invalid",
                      "+36" + str(h(pid, ":p") % 1000000000).zfill(9), True, False, dt.date(2027, 1, 15)))
    got = {tuple(r) for r in privacy.synthesize_persons(spark, odd_dir).collect()}
    assert got == want


def test_snapshot_files_are_sorted_and_complete(spark, odd_dir, scratch):
    from shiftledger.functions.columns import year_month
    from shiftledger.sources.snapshots import write_snapshot
    lines = load_tables(spark, odd_dir).timesheet_line
    out = os.path.join(scratch, "lines")
    write_snapshot(lines.withColumn("work_month", year_month("work_date")), out,
                   partition_by=["work_month"], sort_by=["timesheet_id", "timesheet_line_id"])
    files = [os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs if f.endswith(".parquet")]
    total = 0
    for f in files:
        keys = pq.read_table(f, columns=["timesheet_id", "timesheet_line_id"]).to_pylist()
        pairs = [(k["timesheet_id"], k["timesheet_line_id"]) for k in keys]
        assert pairs == sorted(pairs)
        total += len(pairs)
    assert total == lines.count()
    with pytest.raises(Exception):
        write_snapshot(lines, out)


def test_reports_run_on_the_validated_snapshot(spark, small_dir, scratch):
    from shiftledger.operators import reports as R
    out = os.path.join(scratch, "validated")
    stats = {r["table_name"]: r for r in load_validated_snapshot(spark, small_dir, out).collect()}
    clean = load_tables(spark, out, layout="folders")
    lines = clean.timesheet_line
    assert "work_month" in lines.columns
    assert lines.count() == stats["timesheet_line"]["rows_written"]
    month = lines.filter(F.col("work_month") == "2025-01")
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(work_month" in plan
    assert month.count() == lines.filter(F.date_format("work_date", "yyyy-MM") == "2025-01").count()
    assert R.billable_hours_monthly(clean).count() > 0


def test_date_window_prunes_month_folders(spark, small_dir, scratch):
    import datetime as dt

    from shiftledger.functions.columns import year_month
    from shiftledger.operators.common import lines_between
    from shiftledger.sources.snapshots import write_snapshot
    lines = load_tables(spark, small_dir).timesheet_line
    out = os.path.join(scratch, "by_month")
    write_snapshot(lines.withColumn("work_month", year_month("work_date")), out, partition_by=["work_month"])
    snap = spark.read.parquet(out)
    window = lines_between(snap, dt.date(2026, 1, 1), dt.date(2026, 1, 14))
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(work_month" in plan
    assert window.count() == lines_between(lines, dt.date(2026, 1, 1), dt.date(2026, 1, 14)).count()
