"""Snapshot, extract and id jobs over one folder of staffing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import year_month
from ..operators.common import assign_ids as assign_consecutive_ids
from ..operators.common import distinct_lines, lines_with_timesheet, max_or, tasks_for
from ..operators.workflows import number_documents as add_document_numbers
from ..schema import TABLES
from ..sources import extracts
from ..sources.buckets import with_buckets, write_buckets
from ..sources.output import new_output_dir
from ..sources.snapshots import write_snapshot as write_table
from ..sources.tables import load_tables

NOW = dt.datetime(2026, 1, 15)
BUCKETS = 16


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the timesheet lines, repeats included, partitioned by work month and
    sorted by timesheet and line id within files; return what is read back."""
    lines = load_tables(spark, data_dir).timesheet_line
    out = new_output_dir(spark, "timesheet_line-snapshot")
    write_table(lines.withColumn("work_month", year_month("work_date")), out,
                partition_by=["work_month"], sort_by=["timesheet_id", "timesheet_line_id"])
    schema = T.StructType(TABLES["timesheet_line"].fields + [T.StructField("work_month", T.StringType())])
    return spark.read.schema(schema).parquet(out)


def export_role_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.export_role_extracts(load_tables(spark, data_dir),
                                         new_output_dir(spark, "role-extracts"))


def load_validated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.load_validated_snapshot(spark, data_dir, new_output_dir(spark, "validated"))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-key the distinct timesheet lines in (work date, line id) order above the current maximum."""
    lines = load_tables(spark, data_dir).timesheet_line
    batch = distinct_lines(lines.select("timesheet_line_id", "work_date"))
    out = assign_consecutive_ids(batch, ["work_date", "timesheet_line_id"],
                                 max_or(lines, "timesheet_line_id"), "new_id")
    return out.select("timesheet_line_id", "new_id")


def number_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and invoice numbers on the date of ``NOW`` with the id in hexadecimal."""
    t = load_tables(spark, data_dir)
    orders = t.job_order.select(F.lit("job_order").alias("source_table"),
                                F.col("order_id").alias("id"))
    invoices = t.invoice.select(F.lit("invoice").alias("source_table"),
                                F.col("invoice_id").alias("id"))
    return add_document_numbers(orders, "ORD", "id", NOW).unionByName(
        add_document_numbers(invoices, "INV", "id", NOW))


def bucketed_timesheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store timesheets and lines in buckets of one timesheet key; return every
    distinct line with its employee, joined bucket by bucket without a shuffle."""
    raw = load_tables(spark, data_dir)
    out = new_output_dir(spark, "buckets")
    write_buckets(raw, out, max(BUCKETS, tasks_for(raw.timesheet)))
    t = with_buckets(raw, out)
    return lines_with_timesheet(t.timesheet_line, t.timesheet, ["work_date", "hours"])


BUCKETED_TIMESHEET_LINES_SQL = """
SELECT DISTINCT timesheet_id, timesheet_line_id, work_date, hours, employee_id
FROM timesheet_line JOIN timesheet USING (timesheet_id)
"""

WRITE_SNAPSHOT_SQL = """
SELECT *, strftime(work_date, '%Y-%m') AS work_month FROM timesheet_line
"""

ASSIGN_IDS_SQL = """
WITH b AS (SELECT DISTINCT timesheet_line_id, work_date FROM timesheet_line)
SELECT timesheet_line_id,
       (SELECT max(timesheet_line_id) FROM timesheet_line)
         + row_number() OVER (ORDER BY work_date, timesheet_line_id) AS new_id
FROM b
"""

NUMBER_DOCUMENTS_SQL = """
SELECT 'job_order' AS source_table, order_id AS id,
       'ORD-20260115-' || CASE WHEN length(printf('%X', order_id)) < 6
                               THEN lpad(printf('%X', order_id), 6, '0')
                               ELSE printf('%X', order_id) END AS document_number
FROM job_order
UNION ALL
SELECT 'invoice', invoice_id,
       'INV-20260115-' || CASE WHEN length(printf('%X', invoice_id)) < 6
                               THEN lpad(printf('%X', invoice_id), 6, '0')
                               ELSE printf('%X', invoice_id) END
FROM invoice
"""


def _role_extracts_sql() -> str:
    from . import reports
    sql = {"active_assignments": reports.ACTIVE_ASSIGNMENTS_SQL,
           "order_fill_rate": reports.ORDER_FILL_RATE_SQL,
           "billable_hours_monthly": reports.BILLABLE_HOURS_MONTHLY_SQL}
    parts = []
    for role, names in extracts.ROLE_DATASETS.items():
        for name in names:
            source = sql.get(name, f"SELECT * FROM {name}")
            parts.append(f"SELECT '{role}' AS role, '{name}' AS dataset, "
                         f"(SELECT count(*) FROM ({source})) AS rows")
    return "\nUNION ALL ".join(parts)


EXPORT_ROLE_EXTRACTS_SQL = _role_extracts_sql()


def _validated_counts_sql() -> str:
    from ..schema import PRIMARY_KEY, TABLE_NAMES
    from . import quality
    flagged = (f"SELECT table_name, row_id FROM ({quality.CHECK_COLUMNS_SQL}) "
               f"UNION SELECT table_name, row_id FROM ({quality.CHECK_RULES_SQL}) "
               f"UNION SELECT table_name, row_id FROM ({quality.CHECK_FOREIGN_KEYS_SQL})")
    parts = []
    for name in TABLE_NAMES:
        pk = PRIMARY_KEY[name]
        parts.append(f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS rows_distinct,
       (SELECT count(DISTINCT {pk}) FROM {name} WHERE {pk} IN
          (SELECT row_id FROM flagged WHERE table_name = '{name}')) AS rows_quarantined""")
    body = "\nUNION ALL ".join(parts)
    return f"""
WITH flagged AS ({flagged}), c AS (
{body}
)
SELECT table_name, rows_read, rows_distinct, rows_quarantined,
       rows_distinct - rows_quarantined AS rows_written
FROM c
"""


LOAD_VALIDATED_SNAPSHOT_SQL = _validated_counts_sql()
