"""Starting a streaming query over the files of a folder and reading keyed tables back."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import TABLES


def read_stream(spark: SparkSession, table: str, source: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table's Parquet files, in file order."""
    reader = spark.readStream.schema(TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_sink(df: DataFrame, sink: str, checkpoint: str, partition_by: Sequence[str] = (),
                available_now: bool = True, name: str | None = None):
    """Append a stream to a Parquet file sink; with ``available_now`` process
    what has arrived and stop. Returns the finished (or running) query."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint) \
        .outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start(sink)
    if available_now:
        q.awaitTermination()
    return q


def run_keyed_versions(df: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                       keys: Sequence[str] = (), columns: Sequence[str] = (),
                       compact_every: int | None = None):
    """Run a stream in update mode and keep a keyed version table at ``table``.

    Each micro-batch appends its changed keys, tagged with the batch id, to
    ``<table>/versions`` (partitioned by batch id). With ``compact_every``,
    every so many batches the current content (latest version per key) is
    appended to ``<table>/compacted`` under that batch id, so readers start
    from the newest compaction and read only the versions written after it.
    A replayed micro-batch appends rows equal to those it wrote before, which
    readers take once. An empty version is written first, so that a feed without
    rows leaves a readable, empty table.
    """
    spark = df.sparkSession
    spark.createDataFrame([], df.schema).write.mode("append").parquet(os.path.join(table, "versions", "_batch_id=-1"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("append") \
            .partitionBy("_batch_id").parquet(os.path.join(table, "versions"))
        if compact_every and (batch_id + 1) % compact_every == 0:
            current = current_versions(spark, table, keys, columns)
            current.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("append") \
                .partitionBy("_batch_id").parquet(os.path.join(table, "compacted"))

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def run_increments(df: DataFrame, table: str, checkpoint: str, summarise: Callable[[DataFrame], DataFrame],
                   keys: Sequence[str], sums: Sequence[str], available_now: bool = True, compact_every: int | None = None):
    """Run a stream whose batches are summarised by themselves and add up.

    ``summarise`` turns the new rows of a micro-batch into ``keys`` and ``sums``, as a
    batch job would, so hot keys are combined before anything is joined, and the
    totals need no streaming state. What a batch adds is appended to
    ``<table>/added`` under its batch id; every ``compact_every`` batches the totals are
    appended to ``<table>/compacted``. :func:`current_sums` reads the totals.
    """
    spark = df.sparkSession
    empty = summarise(spark.createDataFrame([], df.schema)).select(*keys, *sums)
    spark.createDataFrame([], empty.schema).write.mode("append").parquet(os.path.join(table, "added", "_batch_id=-1"))

    def append(rows: DataFrame, batch_id: int, name: str) -> None:
        rows.withColumn("_batch_id", F.lit(batch_id).cast("long")).write.mode("append") \
            .partitionBy("_batch_id").parquet(os.path.join(table, name))

    def add(batch: DataFrame, batch_id: int) -> None:
        append(summarise(batch).select(*keys, *sums), batch_id, "added")
        if compact_every and (batch_id + 1) % compact_every == 0:
            append(current_sums(spark, table, keys, sums), batch_id, "compacted")

    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(add)
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


def current_sums(spark: SparkSession, table: str, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Totals per key of a table written by :func:`run_increments`. A batch that
    ran again after a stop has appended the same rows twice; they count once."""
    added = spark.read.parquet(os.path.join(table, "added")).select(*keys, *sums, "_batch_id")
    types = {c: added.schema[c].dataType for c in sums}
    compacted = _read_or_none(spark, os.path.join(table, "compacted"))
    if compacted is not None:
        base = compacted.agg(F.max("_batch_id")).first()[0]
        added = added.filter(F.col("_batch_id") > base) \
            .unionByName(compacted.filter(F.col("_batch_id") == base).select(*added.columns))
    return added.dropDuplicates([*keys, "_batch_id"]).groupBy(*keys).agg(*[F.sum(c).cast(types[c]).alias(c) for c in sums])


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def current_versions(spark: SparkSession, table: str, keys: Sequence[str],
                     columns: Sequence[str]) -> DataFrame:
    """Latest version of every key of a table written by :func:`run_keyed_versions`."""
    versions = spark.read.parquet(os.path.join(table, "versions")).select(*keys, *columns, "_batch_id")
    compacted = _read_or_none(spark, os.path.join(table, "compacted"))
    if compacted is not None:
        base = compacted.agg(F.max("_batch_id")).first()[0]
        start = compacted.filter(F.col("_batch_id") == base).select(*keys, *columns, "_batch_id")
        versions = start.unionByName(versions.filter(F.col("_batch_id") > base))
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("_batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns])


def write_current(spark: SparkSession, current: DataFrame, path: str) -> DataFrame:
    """Write the current content of a keyed table as a standalone snapshot and read it back.

    This is the compacted form of a version table: one row per live key,
    readable without knowing about batch ids.
    """
    current.write.mode("errorifexists").parquet(path)
    return spark.read.schema(current.schema).parquet(path)


@contextmanager
def cached_static(t, columns: Mapping[str, Sequence[str]]) -> Iterator:
    """The bundle ``t`` with narrow projections of its static tables persisted.

    A stream-static join re-reads its static side in every micro-batch;
    persisting the few needed columns once (memory, spilling to disk, and
    recomputed if an executor is lost) saves each micro-batch the scan. Static
    sides too large to broadcast are still shuffled in every micro-batch. The projections are released when the block
    ends, so a query that keeps running should run inside the block.
    """
    frames = {name: t[name].select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
              for name, cols in columns.items()}
    try:
        yield t.replace(**frames)
    finally:
        for frame in frames.values():
            frame.unpersist()
