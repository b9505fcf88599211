"""Timesheets and their lines stored so that they join without a shuffle.

Both tables are split by a hash of ``timesheet_id`` into the same number of
buckets, one file each. Spark then joins bucket with bucket, and
removing repeated lines needs no shuffle either. Every job that takes
:class:`~.tables.Tables` gains from that without a change.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..schema import TABLES
from .snapshots import run_concurrently
from .tables import Tables

BUCKETED = ("timesheet", "timesheet_line")
BUCKET_KEY = "timesheet_id"


def write_buckets(t: Tables, out_dir: str, buckets: int) -> None:
    """Write both tables to new folders below ``out_dir``, in ``buckets`` buckets.

    Choose as many buckets as leave a bucket of lines at a few hundred megabytes.
    """
    def write(name: str) -> None:
        table = f"{name}_{uuid.uuid4().hex}"
        t[name].repartition(buckets, BUCKET_KEY).write.bucketBy(buckets, BUCKET_KEY).sortBy(BUCKET_KEY) \
            .option("path", os.path.join(out_dir, name)).saveAsTable(table)
        t.spark.sql(f"DROP TABLE {table}")  # the files of a table with a path stay

    run_concurrently([lambda n=n: write(n) for n in BUCKETED])
    t.spark.createDataFrame([(buckets,)], "buckets int").write.parquet(os.path.join(out_dir, "_buckets"))


def _bucketed(spark: SparkSession, path: str, name: str, buckets: int) -> DataFrame:
    """The files of one table, registered in the session's catalog so that Spark knows their buckets."""
    table = f"{name}_{uuid.uuid4().hex}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[name])
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) "
              f"INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(table).withMetadata(BUCKET_KEY, {"bucketed": True})


def with_buckets(t: Tables, out_dir: str) -> Tables:
    """``t`` with its timesheets and lines read from the buckets in ``out_dir``."""
    buckets = t.spark.read.parquet(os.path.join(out_dir, "_buckets")).first()[0]
    return t.replace(**{name: _bucketed(t.spark, os.path.join(out_dir, name), name, buckets) for name in BUCKETED})
