"""Where jobs write their snapshots and sinks.

Outputs go below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach. Each run takes a
new, uniquely named folder, so no job ever writes over earlier output or
over its input.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own; a
    cluster session must name a shared folder.
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="shiftledger-")
    if not context_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder for one output of one run."""
    return os.path.join(output_root(spark), "outputs", f"{label}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to a new shared folder and read back.

    The files cut the lineage, so a lost executor never repeats the work before
    them, and give the optimizer the true size of the
    result, so a join with a small one is planned as a broadcast from the start.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
