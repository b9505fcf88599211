"""Invoice cross-check jobs over one folder of staffing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import billing as B
from ..sources.tables import load_tables


def uninvoiced_billable_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.uninvoiced_billable_hours(load_tables(spark, data_dir))


def double_billed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.double_billed_periods(load_tables(spark, data_dir))


def reconcile_invoice_lines_to_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.reconcile_invoice_lines_to_hours(load_tables(spark, data_dir))


_HOURS_SQL = """
lines AS (
  SELECT l.*, l.hours * CASE l.pay_type_id WHEN 1 THEN 1.000 WHEN 2 THEN 1.250
                                           WHEN 3 THEN 1.500 WHEN 4 THEN 2.000 END AS wh
  FROM (SELECT DISTINCT * FROM timesheet_line) l
  WHERE l.pay_type_id BETWEEN 1 AND 4
    AND EXISTS (SELECT 1 FROM timesheet ts WHERE ts.timesheet_id = l.timesheet_id)
)"""

UNINVOICED_BILLABLE_HOURS_SQL = f"""
WITH {_HOURS_SQL}
SELECT l.order_id, o.client_company_id, strftime(l.work_date, '%Y-%m') AS year_month,
       count(*) AS lines, CAST(sum(l.wh) AS DECIMAL(38,5)) AS weighted_hours
FROM lines l JOIN job_order o ON o.order_id = l.order_id
WHERE NOT EXISTS (
  SELECT 1 FROM invoice i JOIN invoice_line il ON il.invoice_id = i.invoice_id
  WHERE i.client_company_id = o.client_company_id AND il.order_id = l.order_id
    AND l.work_date BETWEEN i.period_start AND i.period_end)
GROUP BY 1, 2, 3
"""

DOUBLE_BILLED_PERIODS_SQL = """
WITH billed AS (SELECT DISTINCT invoice_id, order_id FROM invoice_line WHERE order_id IS NOT NULL)
SELECT a.invoice_id AS invoice_id_1, b.invoice_id AS invoice_id_2, a.client_company_id,
       ba.order_id, greatest(a.period_start, b.period_start) AS overlap_start,
       least(a.period_end, b.period_end) AS overlap_end
FROM invoice a
JOIN invoice b ON a.client_company_id = b.client_company_id AND a.invoice_id < b.invoice_id
 AND a.period_start <= b.period_end AND b.period_start <= a.period_end
JOIN billed ba ON ba.invoice_id = a.invoice_id
JOIN billed bb ON bb.invoice_id = b.invoice_id AND bb.order_id = ba.order_id
"""

RECONCILE_INVOICE_LINES_TO_HOURS_SQL = f"""
WITH {_HOURS_SQL}
SELECT il.invoice_line_id, il.invoice_id, il.order_id, il.quantity AS stored_quantity,
       CAST(round(coalesce((SELECT sum(l.wh) FROM lines l WHERE l.order_id = il.order_id
                             AND l.work_date BETWEEN i.period_start AND i.period_end), 0), 2)
            AS DECIMAL(38,2)) AS recomputed_quantity,
       CAST(il.quantity - round(coalesce((SELECT sum(l.wh) FROM lines l WHERE l.order_id = il.order_id
                             AND l.work_date BETWEEN i.period_start AND i.period_end), 0), 2)
            AS DECIMAL(38,2)) AS diff
FROM invoice_line il JOIN invoice i ON i.invoice_id = il.invoice_id
WHERE il.order_id IS NOT NULL
"""
