"""Typed loading of the twelve staffing tables from Parquet.

Each table is read with its declared schema, so Catalyst prunes columns and
pushes filters into the Parquet scan. ``verify=True`` compares the file
footer's schema with the declaration first and fails on any difference.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schema import LEDGER_TABLES, TABLE_NAMES, TABLES


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declaration."""


def table_path(data_dir: str, name: str, layout: str = "files") -> str:
    """Where a table lives: ``<name>.parquet`` (``files``, the raw extracts) or
    a folder ``<name>`` (``folders``, the snapshots this library writes)."""
    if layout == "folders":
        return os.path.join(data_dir, name)
    if layout != "files":
        raise ValueError(f"unknown layout {layout!r}")
    return os.path.join(data_dir, f"{name}.parquet")


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern matching exactly the table's file (stream sources need a pattern)."""
    return os.path.join(data_dir, f"{name}.parque[t]")


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def load_table(spark: SparkSession, data_dir: str, name: str, verify: bool = False,
               layout: str = "files") -> DataFrame:
    """Read one table with its declared schema.

    With ``layout="folders"`` a snapshot folder is read; its partition
    columns (such as ``work_month`` of the timesheet lines) come along after
    the declared columns, and filters on them prune whole folders.
    """
    declared = {**TABLES, **LEDGER_TABLES}[name]
    path = table_path(data_dir, name, layout)
    if verify:
        try:
            stored = _shape(spark.read.parquet(path).schema)
        except AnalysisException as error:
            if layout == "files" or "UNABLE_TO_INFER_SCHEMA" not in str(error):
                raise
            stored = _shape(declared)  # a partitioned snapshot without rows has no files
        if layout == "folders":
            stored = stored[:len(declared)]  # partition columns come last
        if stored != _shape(declared):
            raise SchemaMismatch(f"{name}: stored columns {stored} differ from declared {_shape(declared)}")
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazily loaded bundle of the staffing tables of one folder.

    ``t.job_order`` reads ``<data_dir>/job_order.parquet`` on first use; a
    table can also be replaced, e.g. by a filtered or modified snapshot.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, verify: bool = False,
                 layout: str = "files", **frames: DataFrame):
        self.spark = spark
        self.data_dir = data_dir
        self.verify = verify
        self.layout = layout
        self._frames: dict[str, DataFrame] = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in (*TABLE_NAMES, *LEDGER_TABLES):
            raise AttributeError(name)
        if name not in self._frames:
            if self.data_dir is None:
                raise AttributeError(f"table {name} was not given")
            self._frames[name] = load_table(self.spark, self.data_dir, name, self.verify,
                                            self.layout)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle with some tables replaced and the others shared."""
        merged = {**self._frames, **frames}
        return Tables(self.spark, self.data_dir, self.verify, self.layout, **merged)


def load_tables(spark: SparkSession, data_dir: str, verify: bool = False,
                layout: str = "files") -> Tables:
    """Bundle of the twelve tables of ``data_dir``; each is read when first used.

    ``layout="folders"`` reads snapshots written by this library, such as the
    clean tables of the validated load.
    """
    return Tables(spark, data_dir, verify, layout)
