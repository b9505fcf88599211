"""Writing tables as new Parquet snapshots.

Parquet files cannot be updated in place, so every change produces a new
snapshot directory. The physical layout takes over the role of indexes:
partition folders prune whole months, sorting within files keeps the
row-group statistics tight on the sort keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                   sort_by: Sequence[str] = (), repartition: bool = True) -> str:
    """Write ``df`` to a new directory ``path`` and return the path.

    With ``partition_by`` the rows are range-partitioned on the partition
    columns followed by ``sort_by``: Spark samples the keys, so tasks get
    balanced, contiguous key ranges even when one month holds far more rows
    than another, and each task writes into few partition folders. Rows are
    then sorted within each task. An existing path fails the write.
    """
    out = df
    if partition_by and repartition:
        out = out.repartitionByRange(*partition_by, *sort_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a snapshot written by :func:`write_snapshot`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def run_concurrently(writes: Sequence[Callable[[], object]], max_parallel: int = 4) -> list:
    """Run independent write jobs at the same time from a few driver threads.

    Spark schedules jobs of different threads side by side, so small tables
    do not wait for one another and the cluster stays busy.
    """
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        return [f.result() for f in [pool.submit(w) for w in writes]]
