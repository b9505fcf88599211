"""Workflows from a file of requests to new snapshots, by way of the command line."""

import os

from pyspark.sql import functions as F

import shiftledger.__main__ as cli
from shiftledger.schema import TABLES
from shiftledger.sources.tables import load_tables


def test_order_requests_become_orders_and_log_rows(spark, small_dir, scratch, monkeypatch):
    t = load_tables(spark, small_dir)
    requests = t.job_order.limit(40).select(
        F.col("order_id").alias("request_seq"), "client_company_id", "client_site_id", "job_role_id", "headcount_requested",
        "start_date", "end_date", "hourly_rate_huf", "notes")
    requests.write.parquet(os.path.join(scratch, "requests"))
    out = os.path.join(scratch, "out")
    monkeypatch.setattr(cli, "build_session", lambda name, **conf: spark)
    assert cli.main(["apply", "create_orders", small_dir, os.path.join(scratch, "requests"), out, "--actor", "me"]) == 0
    accepted = spark.read.parquet(os.path.join(out, "decisions")).filter("accepted").count()
    orders, log = (spark.read.schema(TABLES[n]).parquet(os.path.join(out, n)) for n in ("job_order", "change_log"))
    assert accepted > 0 and orders.count() == t.job_order.count() + accepted
    assert log.filter("change_by = 'me' AND action_type = 'INSERT'").count() == accepted == log.count() - t.change_log.count()
