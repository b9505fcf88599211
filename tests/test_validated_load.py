"""The validated load on tables without faults or rows, and on its own output."""

import os

from pyspark.sql import functions as F

from shiftledger.functions.columns import sha256_utf16le
from shiftledger.plans import audit
from shiftledger.schema import TABLE_NAMES, TABLES
from shiftledger.sources import extracts
from shiftledger.sources.extracts import load_validated_snapshot
from shiftledger.sources.output import output_root


def counts(df):
    return {r["table_name"]: (r["rows_read"], r["rows_quarantined"], r["rows_written"]) for r in df.collect()}


def test_clean_output_loads_again_without_findings(spark, small_dir, scratch):
    first = load_validated_snapshot(spark, small_dir, os.path.join(scratch, "a"))
    written = {name: c[2] for name, c in counts(first).items()}
    again = counts(load_validated_snapshot(spark, os.path.join(scratch, "a"), os.path.join(scratch, "b"), layout="folders"))
    third = counts(load_validated_snapshot(spark, os.path.join(scratch, "b"), os.path.join(scratch, "c"), layout="folders"))
    assert {name: c[0] for name, c in again.items()} == written
    assert sum(c[1] for c in third.values()) <= sum(c[1] for c in again.values())


def test_tables_without_rows(spark, scratch):
    for name in TABLE_NAMES:
        spark.createDataFrame([], TABLES[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    found = counts(load_validated_snapshot(spark, scratch, os.path.join(scratch, "out")))
    assert found == {name: (0, 0, 0) for name in TABLE_NAMES}


def test_rows_without_a_key_are_quarantined(spark, small_dir, scratch):
    """Two made-up rows without a key in every table, one of them delivered twice."""
    before = {}
    for name in TABLE_NAMES:
        df = spark.read.schema(TABLES[name]).parquet(os.path.join(small_dir, f"{name}.parquet"))
        other = next(f.name for f in TABLES[name] if f.dataType.simpleString() in ("string", "date"))
        first = df.orderBy(df.columns[0]).limit(1).withColumn(df.columns[0], F.lit(None).cast("long"))
        second = first.withColumn(other, F.lit("2020-01-01").cast(TABLES[name][other].dataType))
        before[name] = df.count()
        df.union(first).union(second).union(second).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    usual = counts(load_validated_snapshot(spark, small_dir, os.path.join(scratch, "usual")))
    out = os.path.join(scratch, "out")
    for name, (read, quarantined, written) in counts(load_validated_snapshot(spark, scratch, out)).items():
        key = TABLES[name].fieldNames()[0]
        assert (read, quarantined, written) == (before[name] + 3, usual[name][1] + 2, usual[name][2])
        assert spark.read.schema(TABLES[name]).parquet(os.path.join(out, name)).filter(F.col(key).isNull()).isEmpty()
        held = spark.read.parquet(os.path.join(out, "_quarantined_rows", name)).filter(F.col(key).isNull())
        assert held.filter(F.array_contains("findings", f"required:{key}")).count() == 2


def test_fact_table_rows_are_read_three_times(spark, small_dir, scratch, monkeypatch):
    plans = []

    def recorded(write):
        def run(df, *args, **kwargs):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return write(df, *args, **kwargs)
        return run

    monkeypatch.setattr(extracts, "write_snapshot", recorded(extracts.write_snapshot))
    monkeypatch.setattr(extracts, "stored", recorded(extracts.stored))
    load_validated_snapshot(spark, small_dir, os.path.join(scratch, "out"))
    assert sum("FileScan" in line and "timesheet_line.parquet" in line for plan in plans for line in plan.split("\n")) == 3


def test_refresh_stores_the_number_of_affected_rows(spark, mid_dir):
    folder = os.path.join(output_root(spark), "outputs")
    changed = audit.refresh_order_status(spark, mid_dir).count()
    newest = max((f for f in os.listdir(folder) if f.endswith("-summary")), key=lambda f: os.path.getmtime(os.path.join(folder, f)))
    assert spark.read.parquet(os.path.join(folder, newest)).first()["affected_rows"] == changed > 0


def test_long_identifiers_have_digests_of_their_own(spark):
    texts = spark.createDataFrame([("x" * 150 + "a",), ("x" * 150 + "b",)], "id string")
    assert texts.select(sha256_utf16le("id")).distinct().count() == 2
    assert texts.select(sha256_utf16le("id", 200)).distinct().count() == 1
