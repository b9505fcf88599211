"""Spark settings the jobs are designed for, and a session builder that applies them.

The values are starting points for a large cluster; each can be overridden.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large inputs, with the reason for each.
RECOMMENDED_CONF: dict[str, str] = {
    # Adaptive execution re-plans from measured shuffle sizes: it coalesces
    # small partitions, broadcasts sides that turn out small and splits
    # skewed join partitions (a framework order or a hot client).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even when the split costs one extra
    # shuffle (the timesheet join shares its partitioning with the line
    # de-duplication); this only happens when skew is measured.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Broadcast only sides measured below this size; everything larger is
    # shuffled.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Scan splits of about 256 MB keep the number of scan tasks near the
    # data size divided by a comfortable task size.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state (de-duplication keys, accepted intervals, running
    # aggregates) lives in RocksDB on local disk, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Wall-clock timestamps are stored without zone; keep the session in UTC.
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions_for(largest_shuffle_bytes: int, target_bytes: int = 256 << 20) -> int:
    """Initial shuffle partition count for a largest shuffle of the given size.

    Adaptive execution coalesces partitions that turn out small, so the
    initial count should be large enough for the largest shuffle, which is
    the de-duplication of timesheet lines.
    """
    return max(1, -(-largest_shuffle_bytes // target_bytes))


def build_session(app_name: str = "shiftledger", **overrides: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`, overridden by ``overrides``
    (keys with dots are passed as ``**{"spark.x.y": "v"}``).

    The web UI stays off unless ``spark.ui.enabled`` is set to ``true``:
    batch jobs of this library need no open port.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {"spark.ui.enabled": "false", **RECOMMENDED_CONF, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
