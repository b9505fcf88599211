"""Credit control, margin, payroll and rate jobs over one folder of staffing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import finance as M
from ..sources.output import new_output_dir, stored
from ..sources.snapshots import write_snapshot
from ..sources.tables import load_tables

AS_OF = dt.date(2026, 1, 15)


def invoice_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.invoice_aging(load_tables(spark, data_dir), AS_OF)


def client_margin_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.client_margin_monthly(load_tables(spark, data_dir))


def run_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the paid lines with their pay and the held lines with their
    reasons, and return gross pay per employee and month."""
    lines = stored(M.payroll_lines(load_tables(spark, data_dir)), "payroll-lines")
    out = new_output_dir(spark, "payroll")
    write_snapshot(lines.filter(F.size("held") == 0).drop("held"), out + "/paid")
    write_snapshot(lines.filter(F.size("held") > 0).drop("pay_huf"), out + "/held")
    return M.payroll(lines)


def rate_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rate_change_impact(load_tables(spark, data_dir))


def settle_back_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.back_pay(load_tables(spark, data_dir), dt.datetime(2026, 1, 15))


INVOICE_AGING_SQL = """
WITH paid AS (
  SELECT invoice_id, sum(amount_huf) AS paid FROM (SELECT DISTINCT * FROM invoice_payment)
  WHERE paid_at < TIMESTAMP '2026-01-16' GROUP BY invoice_id
), due AS (
  SELECT i.client_company_id, i.total_net_huf - coalesce(p.paid, 0) AS open_huf,
         date_diff('day', i.due_date, DATE '2026-01-15') AS late
  FROM invoice i LEFT JOIN paid p ON p.invoice_id = i.invoice_id
)
SELECT client_company_id,
       CASE WHEN late < 0 THEN 'not due' WHEN late <= 30 THEN '0-30' WHEN late <= 60 THEN '31-60'
            WHEN late <= 90 THEN '61-90' ELSE 'over 90' END AS bucket,
       count(*) AS invoice_count, CAST(sum(open_huf) AS DECIMAL(38,2)) AS open_huf
FROM due WHERE open_huf > 0 GROUP BY 1, 2
"""

_RATED_SQL = """
WITH heads AS (
  SELECT l.*, t.employee_id, t.submitted_at,
         CASE l.pay_type_id WHEN 1 THEN 1.000 WHEN 2 THEN 1.250 WHEN 3 THEN 1.500 WHEN 4 THEN 2.000 END AS m
  FROM (SELECT DISTINCT * FROM timesheet_line) l JOIN timesheet t ON t.timesheet_id = l.timesheet_id
), rated AS (
  SELECT h.*, r.hourly_pay_huf AS rate
  FROM heads h LEFT JOIN employee_pay_rate r ON r.employee_id = h.employee_id AND r.valid_from <= h.work_date
  QUALIFY row_number() OVER (PARTITION BY h.timesheet_line_id
                             ORDER BY r.valid_from DESC NULLS LAST, r.employee_pay_rate_id DESC) = 1
)"""

CLIENT_MARGIN_MONTHLY_SQL = _RATED_SQL + """, both_sides AS (
  SELECT o.client_company_id, strftime(r.work_date, '%Y-%m') AS year_month, 0 AS b, r.hours * r.m AS h,
         CASE WHEN r.rate IS NULL THEN r.hours * r.m ELSE 0 END AS u, coalesce(round(r.hours * r.m * r.rate, 2), 0) AS c
  FROM rated r LEFT JOIN job_order o ON o.order_id = r.order_id WHERE r.m IS NOT NULL
  UNION ALL
  SELECT client_company_id, strftime(period_end, '%Y-%m'), total_net_huf, 0, 0, 0 FROM invoice
)
SELECT client_company_id, year_month, CAST(sum(b) AS DECIMAL(38,2)) AS billed_net_huf,
       CAST(sum(h) AS DECIMAL(38,5)) AS weighted_hours, CAST(sum(u) AS DECIMAL(38,5)) AS unpriced_hours,
       CAST(sum(c) AS DECIMAL(38,2)) AS pay_cost_huf, CAST(sum(b) - sum(c) AS DECIMAL(38,2)) AS margin_huf
FROM both_sides GROUP BY 1, 2
"""

RUN_PAYROLL_SQL = _RATED_SQL + """, judged AS (
  SELECT *, employee_id IN (SELECT employee_id FROM employee) AND hours > 0 AND hours <= 24
            AND m IS NOT NULL AND coalesce(rate, 0) > 0 AS paid
  FROM rated WHERE submitted_at IS NOT NULL
)
SELECT employee_id, strftime(work_date, '%Y-%m') AS year_month, count(*) FILTER (WHERE paid) AS paid_lines,
       CAST(coalesce(sum(round(hours * m * rate, 2)) FILTER (WHERE paid), 0) AS DECIMAL(38,2)) AS gross_pay_huf,
       count(*) FILTER (WHERE NOT paid) AS held_lines
FROM judged GROUP BY 1, 2
"""

RATE_CHANGE_IMPACT_SQL = """
WITH log AS (
  SELECT DISTINCT CAST(regexp_extract(key_value, 'OrderId=(-?[0-9]+)', 1) AS BIGINT) AS order_id, change_log_id,
         CAST(change_at AS DATE) AS day, CAST(new_data->>'$.HourlyRateHuf' AS DECIMAL(12,2)) AS new_rate,
         CAST(old_data->>'$.HourlyRateHuf' AS DECIMAL(12,2)) AS old_rate
  FROM change_log WHERE new_data->>'$.HourlyRateHuf' IS NOT NULL
), earliest AS (
  SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_log_id) = 1
), lines AS (
  SELECT l.timesheet_line_id, l.order_id, l.work_date, o.hourly_rate_huf,
         l.hours * CASE l.pay_type_id WHEN 1 THEN 1.000 WHEN 2 THEN 1.250 WHEN 3 THEN 1.500 WHEN 4 THEN 2.000 END AS h
  FROM (SELECT DISTINCT * FROM timesheet_line) l JOIN job_order o ON o.order_id = l.order_id
  WHERE l.pay_type_id BETWEEN 1 AND 4 AND l.timesheet_id IN (SELECT timesheet_id FROM timesheet)
), dated AS (
  SELECT l.*, coalesce(g.new_rate, e.old_rate, e.new_rate, l.hourly_rate_huf) AS rate
  FROM lines l LEFT JOIN log g ON g.order_id = l.order_id AND g.day <= l.work_date
  LEFT JOIN earliest e ON e.order_id = l.order_id
  QUALIFY row_number() OVER (PARTITION BY l.timesheet_line_id ORDER BY g.change_log_id DESC NULLS LAST) = 1
)
SELECT order_id, strftime(work_date, '%Y-%m') AS year_month, CAST(sum(h) AS DECIMAL(38,5)) AS weighted_hours,
       CAST(sum(round(h * hourly_rate_huf, 2)) AS DECIMAL(38,2)) AS current_net_huf,
       CAST(sum(round(h * rate, 2)) AS DECIMAL(38,2)) AS dated_net_huf,
       CAST(sum(round(h * rate, 2)) - sum(round(h * hourly_rate_huf, 2)) AS DECIMAL(38,2)) AS difference_huf
FROM dated GROUP BY 1, 2
"""

SETTLE_BACK_PAY_SQL = """
WITH heads AS (
  SELECT l.timesheet_line_id, t.employee_id, l.work_date, l.hours, l.created_at, t.submitted_at,
         date_trunc('month', l.work_date) + INTERVAL 1 MONTH + INTERVAL 9 DAY AS payday,
         CASE l.pay_type_id WHEN 1 THEN 1.000 WHEN 2 THEN 1.250 WHEN 3 THEN 1.500 WHEN 4 THEN 2.000 END AS m
  FROM (SELECT DISTINCT * FROM timesheet_line) l JOIN timesheet t ON t.timesheet_id = l.timesheet_id
), views AS (
  SELECT *, 'paid' AS side, payday AS known FROM heads WHERE payday <= TIMESTAMP '2026-01-15'
  UNION ALL
  SELECT *, 'due', TIMESTAMP '2026-01-15' FROM heads WHERE payday <= TIMESTAMP '2026-01-15'
), rated AS (
  SELECT v.*, r.hourly_pay_huf AS rate
  FROM views v LEFT JOIN employee_pay_rate r
    ON r.employee_id = v.employee_id AND r.valid_from <= v.work_date AND r.created_at < v.known
  WHERE v.created_at < v.known AND v.submitted_at < v.known
  QUALIFY row_number() OVER (PARTITION BY v.timesheet_line_id, v.side
                             ORDER BY r.valid_from DESC NULLS LAST, r.employee_pay_rate_id DESC) = 1
), months AS (
  SELECT employee_id, strftime(work_date, '%Y-%m') AS year_month,
         coalesce(sum(round(hours * m * rate, 2)) FILTER (WHERE side = 'paid'), 0) AS paid,
         coalesce(sum(round(hours * m * rate, 2)) FILTER (WHERE side = 'due'), 0) AS due
  FROM rated
  WHERE employee_id IN (SELECT employee_id FROM employee) AND hours > 0 AND hours <= 24 AND m IS NOT NULL AND rate > 0
  GROUP BY 1, 2
)
SELECT employee_id, year_month, CAST(paid AS DECIMAL(38,2)) AS paid_huf, CAST(due AS DECIMAL(38,2)) AS due_huf,
       CAST(due - paid AS DECIMAL(38,2)) AS back_pay_huf
FROM months WHERE paid <> due
"""
