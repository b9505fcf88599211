"""Role extracts and the validated load of the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import year_month
from ..schema import PRIMARY_KEY, REPEATED_DELIVERY, TABLE_NAMES, TABLES
from .output import stored
from .snapshots import run_concurrently, write_snapshot
from .tables import Tables, load_table

# What each reader role may see: role -> dataset names. Raw tables are
# published as stored; reports as their jobs compute them.
ROLE_DATASETS: dict[str, tuple[str, ...]] = {
    "readonly": ("active_assignments", "order_fill_rate", "billable_hours_monthly"),
    "payroll": ("timesheet", "timesheet_line"),
    "finance": ("invoice", "invoice_line"),
    "operations": (),
}


def _dataset(t: Tables, name: str) -> DataFrame:
    from ..operators import reports as R
    if name in TABLE_NAMES:
        return t[name]
    return getattr(R, name)(t)


def _stacked(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _count_row(df: DataFrame, **labels: str) -> DataFrame:
    """One row: the labels and the number of rows of ``df``."""
    return df.groupBy().count().select(*[F.lit(v).alias(k) for k, v in labels.items()],
                                       F.col("count").cast("long").alias("rows"))


def export_role_extracts(t: Tables, out_dir: str, roles=tuple(ROLE_DATASETS)) -> DataFrame:
    """Write every dataset a role may read to ``<out_dir>/<role>/<dataset>``.

    Returns one row per published dataset with the number of rows written,
    counted from the written files. A role without datasets gets no folder.
    """
    spark = t.spark
    targets = [(role, name, os.path.join(out_dir, role, name))
               for role in roles for name in ROLE_DATASETS[role]]
    run_concurrently([lambda n=name, p=path: write_snapshot(_dataset(t, n), p)
                      for _, name, path in targets])
    return _stacked([_count_row(spark.read.parquet(path), role=role, dataset=name)
                     for role, name, path in targets])


def load_validated_snapshot(spark: SparkSession, data_dir: str, out_dir: str,
                            layout: str = "files") -> DataFrame:
    """Read the raw tables with their declared schemas, quarantine failing rows
    and write a clean snapshot of every table.

    A table whose stored columns or types differ from the declaration fails
    the job. Repeated deliveries of timesheet lines and change log rows are
    kept once. A distinct row is quarantined when a column, row or foreign
    key check flags it (foreign keys against the raw parents): it goes to
    ``<out_dir>/_quarantined_rows/<table>`` with its ``findings``, which
    ``<out_dir>/_quarantine`` lists by table, rule and row id. Rows without a key
    are quarantined like others, each for itself. Duplicate key
    values are reported in ``<out_dir>/_duplicate_keys`` but quarantine
    nothing, since no single row of a duplicate is wrong. Accepted rows go
    to ``<out_dir>/<table>``, timesheet lines partitioned by work month.
    With ``layout="folders"`` the tables of an earlier snapshot are loaded.

    The rows of a table with repeated deliveries are read three times: for its
    keys and references, for the few rows to quarantine, and for the rest. Tables are
    written concurrently. Returns the row counts per table, which come from
    the files' footers and so are right even if tasks had to run again.
    """
    from ..operators import quality as Q
    checked = run_concurrently([lambda n=n: load_table(spark, data_dir, n, verify=True, layout=layout)
                                for n in TABLE_NAMES], max_parallel=6)
    raw = Tables(spark, None, **dict(zip(TABLE_NAMES, checked)))
    faults = stored(Q.key_faults(raw, unique=REPEATED_DELIVERY), "key-faults")
    repeated = _stacked([faults.filter((F.col("table_name") == name) & (F.col("column_name") == PRIMARY_KEY[name]))
                         for name in REPEATED_DELIVERY])
    duplicates = Q.check_unique(raw, [n for n in TABLE_NAMES if n not in REPEATED_DELIVERY]).unionByName(
        repeated.select("table_name", F.lit("pk").alias("rule"), F.col("value").cast("string").alias("value"), "rows"))

    def paths(name: str) -> tuple[str, str]:
        return os.path.join(out_dir, name), os.path.join(out_dir, "_quarantined_rows", name)

    def write_accepted(name: str) -> None:
        # A row without a key is never accepted, so equal keys are repeats.
        key = [PRIMARY_KEY[name]] if name in REPEATED_DELIVERY else None
        good = Q.with_findings(raw[name], name, faults).filter(F.size("findings") == 0).drop("findings").dropDuplicates(key)
        if name == "timesheet_line":
            write_snapshot(good.withColumn("work_month", year_month("work_date")), paths(name)[0],
                           partition_by=["work_month"], sort_by=["timesheet_id", "timesheet_line_id"])
        else:
            write_snapshot(good, paths(name)[0])

    def write_quarantined(name: str) -> None:
        write_snapshot(Q.with_findings(raw[name], name, faults).filter(F.size("findings") > 0).dropDuplicates(), paths(name)[1])

    run_concurrently([lambda: write_snapshot(duplicates, os.path.join(out_dir, "_duplicate_keys")),
                      *[lambda n=n, w=w: w(n) for n in TABLE_NAMES for w in (write_accepted, write_quarantined)]])

    # Tables without such rows leave no file to take the schema from.
    with_rules = {n: T.StructType(TABLES[n].fields + [T.StructField("findings", T.ArrayType(T.StringType()))]) for n in TABLE_NAMES}
    quarantined = {n: spark.read.schema(with_rules[n]).parquet(paths(n)[1]) for n in TABLE_NAMES}
    listed = _stacked([df.select(F.explode("findings").alias("rule"), F.col(PRIMARY_KEY[n]).alias("row_id"),
                                 F.lit(n).alias("table_name")) for n, df in quarantined.items()])
    write_snapshot(listed.distinct(), os.path.join(out_dir, "_quarantine"), partition_by=["table_name"], sort_by=["rule", "row_id"])

    counts = []
    for name in TABLE_NAMES:
        counts += [_count_row(raw[name], table_name=name, metric="rows_read"),
                   _count_row(quarantined[name], table_name=name, metric="rows_quarantined"),
                   _count_row(spark.read.schema(TABLES[name]).parquet(paths(name)[0]), table_name=name, metric="rows_written")]
    metrics = ["rows_read", "rows_quarantined", "rows_written"]
    wide = _stacked(counts).groupBy("table_name").pivot("metric", metrics).agg(F.first("rows"))
    return wide.select("table_name", F.col("rows_read").cast("long").alias("rows_read"),
                       (F.col("rows_written") + F.col("rows_quarantined")).cast("long")
                       .alias("rows_distinct"),
                       F.col("rows_quarantined").cast("long").alias("rows_quarantined"),
                       F.col("rows_written").cast("long").alias("rows_written"))
