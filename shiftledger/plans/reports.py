"""Report jobs over one folder of staffing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as R
from ..sources.tables import load_tables

AS_OF = dt.date(2026, 1, 15)

# Lines once per id, with an existing timesheet and a pay type of 1 to 4.
_LINES_SQL = """
lines AS (
  SELECT l.*, ts.employee_id,
         l.hours * CASE l.pay_type_id WHEN 1 THEN 1.000 WHEN 2 THEN 1.250
                                      WHEN 3 THEN 1.500 WHEN 4 THEN 2.000 END AS wh
  FROM (SELECT DISTINCT * FROM timesheet_line) l
  JOIN timesheet ts ON ts.timesheet_id = l.timesheet_id
  WHERE l.pay_type_id BETWEEN 1 AND 4
)"""


def active_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.active_assignments(load_tables(spark, data_dir))


ACTIVE_ASSIGNMENTS_SQL = """
SELECT a.assignment_id, a.start_date, a.end_date, 'ACTIVE' AS assignment_status,
       e.employee_number, p.family_name, p.given_name, o.order_number,
       c.name AS client_company, s.site_name AS client_site, r.name_hu AS job_role_hu
FROM staff_assignment a
JOIN employee e ON e.employee_id = a.employee_id
JOIN person p ON p.person_id = e.person_id
JOIN job_order o ON o.order_id = a.order_id
JOIN client_company c ON c.client_company_id = o.client_company_id
JOIN client_site s ON s.client_site_id = o.client_site_id
JOIN job_role r ON r.job_role_id = o.job_role_id
WHERE a.assignment_status_id = 2
"""


def order_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.order_fill_rate(load_tables(spark, data_dir))


ORDER_FILL_RATE_SQL = """
WITH cnt AS (
  SELECT o.order_id, o.order_number, c.name AS client_company, o.headcount_requested,
         CAST((SELECT count(*) FROM staff_assignment a
               WHERE a.order_id = o.order_id AND a.assignment_status_id IN (1, 2)) AS BIGINT)
           AS assigned_count
  FROM job_order o JOIN client_company c ON c.client_company_id = o.client_company_id
)
SELECT order_id, order_number, client_company, headcount_requested, assigned_count,
       CASE WHEN headcount_requested = 0 THEN CAST(0 AS DECIMAL(12,2))
            ELSE CAST(CAST(sign(assigned_count * headcount_requested)
                           * ((abs(20000 * assigned_count) + abs(headcount_requested))
                              // (2 * abs(headcount_requested))) AS DECIMAL(20,2)) * 0.01
                      AS DECIMAL(12,2)) END AS fill_rate
FROM cnt
"""


def billable_hours_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.billable_hours_monthly(load_tables(spark, data_dir))


BILLABLE_HOURS_MONTHLY_SQL = f"""
WITH {_LINES_SQL}
SELECT c.name AS client_company, strftime(l.work_date, '%Y-%m') AS year_month,
       CAST(sum(l.wh) AS DECIMAL(38,5)) AS billable_hours,
       CAST(sum(CASE WHEN o.order_id IS NOT NULL THEN round(l.wh * o.hourly_rate_huf, 2) END)
            AS DECIMAL(38,2)) AS net_huf
FROM lines l
LEFT JOIN job_order o ON o.order_id = l.order_id
LEFT JOIN client_company c ON c.client_company_id = o.client_company_id
GROUP BY 1, 2
"""


def top_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_fill_rates(load_tables(spark, data_dir), 10)


TOP_FILL_RATES_SQL = f"""
SELECT * FROM ({ORDER_FILL_RATE_SQL}) ORDER BY fill_rate DESC, order_id ASC LIMIT 10
"""


def latest_active_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_active_assignments(load_tables(spark, data_dir), 10)


LATEST_ACTIVE_ASSIGNMENTS_SQL = f"""
SELECT * FROM ({ACTIVE_ASSIGNMENTS_SQL}) ORDER BY start_date DESC, assignment_id DESC LIMIT 10
"""


def latest_billable_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_billable_months(load_tables(spark, data_dir), 10)


LATEST_BILLABLE_MONTHS_SQL = f"""
SELECT * FROM ({BILLABLE_HOURS_MONTHLY_SQL})
ORDER BY year_month DESC, client_company COLLATE "C" ASC NULLS FIRST LIMIT 10
"""


def latest_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_invoices(load_tables(spark, data_dir), 10)


LATEST_INVOICES_SQL = """
SELECT invoice_id, invoice_number, total_net_huf, issue_date, due_date
FROM invoice ORDER BY invoice_id DESC LIMIT 10
"""


def latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_changes(load_tables(spark, data_dir), 10)


LATEST_CHANGES_SQL = """
SELECT DISTINCT change_log_id, change_at, action_type, key_value
FROM change_log ORDER BY change_log_id DESC LIMIT 10
"""


def table_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.table_audit_trail(load_tables(spark, data_dir), "ops", "Order", 20)


TABLE_AUDIT_TRAIL_SQL = """
SELECT DISTINCT change_log_id, change_at, change_by, action_type, key_value, old_data, new_data
FROM change_log
WHERE lower(rtrim(schema_name)) = 'ops' AND lower(rtrim(table_name)) = 'order'
ORDER BY change_log_id DESC LIMIT 20
"""


def unstaffed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unstaffed_orders(load_tables(spark, data_dir), 10, live_only=False)


def unstaffed_orders_live(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unstaffed_orders(load_tables(spark, data_dir), 10, live_only=True)


_UNSTAFFED_SQL = """
SELECT o.order_id, o.order_number, c.name AS client_company, o.start_date, o.end_date,
       o.headcount_requested, CAST(0 AS BIGINT) AS assigned_count
FROM job_order o JOIN client_company c ON c.client_company_id = o.client_company_id
WHERE NOT EXISTS (SELECT 1 FROM staff_assignment a WHERE a.order_id = o.order_id {cond})
ORDER BY o.start_date, o.order_id LIMIT 10
"""
UNSTAFFED_ORDERS_SQL = _UNSTAFFED_SQL.format(cond="")
UNSTAFFED_ORDERS_LIVE_SQL = _UNSTAFFED_SQL.format(cond="AND a.assignment_status_id IN (1, 2)")


def top_employees_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_employees_by_hours(load_tables(spark, data_dir), AS_OF, 14, 5)


TOP_EMPLOYEES_BY_HOURS_SQL = f"""
WITH {_LINES_SQL}
SELECT e.employee_number, p.family_name || ' ' || p.given_name AS full_name,
       CAST(sum(l.hours) AS DECIMAL(38,2)) AS raw_hours,
       CAST(sum(l.wh) AS DECIMAL(38,5)) AS weighted_hours
FROM lines l
JOIN employee e ON e.employee_id = l.employee_id
JOIN person p ON p.person_id = e.person_id
WHERE l.work_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-14'
GROUP BY e.employee_number, p.family_name, p.given_name
ORDER BY weighted_hours DESC, employee_number LIMIT 5
"""


def invoice_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.invoice_detail(load_tables(spark, data_dir))


INVOICE_DETAIL_SQL = """
SELECT i.invoice_number, l.invoice_line_id, l.description, l.quantity, l.unit_price_huf,
       l.line_net_huf
FROM invoice_line l JOIN invoice i ON i.invoice_id = l.invoice_id
WHERE i.invoice_id = (SELECT max(invoice_id) FROM invoice)
ORDER BY l.invoice_line_id
"""


def fillable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fillable_orders(load_tables(spark, data_dir), 20)


FILLABLE_ORDERS_SQL = """
SELECT o.order_id, o.order_number, c.name AS client_company, o.headcount_requested,
       CAST(count(a.assignment_id) AS BIGINT) AS assigned_count, 1 AS can_be_filled
FROM job_order o
JOIN client_company c ON c.client_company_id = o.client_company_id
LEFT JOIN staff_assignment a ON a.order_id = o.order_id AND a.assignment_status_id IN (1, 2)
WHERE o.order_status_id = 1
GROUP BY o.order_id, o.order_number, c.name, o.headcount_requested
HAVING count(a.assignment_id) >= o.headcount_requested
ORDER BY o.order_id DESC LIMIT 20
"""


def recently_modified_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recently_modified_orders(load_tables(spark, data_dir), 10)


RECENTLY_MODIFIED_ORDERS_SQL = """
SELECT o.order_id, o.order_number,
       CASE o.order_status_id WHEN 1 THEN 'OPEN' WHEN 2 THEN 'FILLED' WHEN 3 THEN 'CLOSED'
                              WHEN 4 THEN 'CANCELLED' END AS order_status,
       o.headcount_requested, c.name AS client_company, o.modified_at
FROM job_order o JOIN client_company c ON c.client_company_id = o.client_company_id
WHERE o.order_status_id BETWEEN 1 AND 4
ORDER BY o.modified_at DESC, o.order_id DESC LIMIT 10
"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.table_row_counts(load_tables(spark, data_dir))


TABLE_ROW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM person) AS persons, (SELECT count(*) FROM employee) AS employees,
       (SELECT count(*) FROM job_order) AS orders,
       (SELECT count(*) FROM staff_assignment) AS assignments,
       (SELECT count(*) FROM timesheet) AS timesheets, (SELECT count(*) FROM invoice) AS invoices
"""


def latest_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_persons(load_tables(spark, data_dir), 10)


LATEST_PERSONS_SQL = """
SELECT person_id, given_name, family_name,
       CASE WHEN email IS NOT NULL THEN substr(email, 1, 1) || 'XXX@XXXX.com' END AS email,
       CASE WHEN phone IS NULL THEN NULL WHEN length(phone) <= 4 THEN 'XXXXXXX'
            ELSE substr(phone, 1, 2) || 'XXXXXXX' || right(phone, 2) END AS phone
FROM person ORDER BY person_id DESC LIMIT 10
"""


def employee_monthly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.employee_monthly_hours(load_tables(spark, data_dir))


EMPLOYEE_MONTHLY_HOURS_SQL = f"""
WITH {_LINES_SQL}
SELECT employee_id, strftime(work_date, '%Y-%m') AS year_month,
       CAST(sum(hours) AS DECIMAL(38,2)) AS raw_hours, CAST(sum(wh) AS DECIMAL(38,5)) AS weighted_hours,
       count(*) AS line_count, count(DISTINCT work_date) AS work_days
FROM lines GROUP BY 1, 2
"""


def working_time_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.working_time_breaches(load_tables(spark, data_dir))


WORKING_TIME_BREACHES_SQL = """
WITH worked AS (
  SELECT ts.employee_id, l.work_date AS day, l.hours
  FROM (SELECT DISTINCT * FROM timesheet_line) l JOIN timesheet ts ON ts.timesheet_id = l.timesheet_id
), days AS (
  SELECT employee_id, day, sum(hours) AS hours FROM (
    SELECT * FROM worked
    UNION ALL SELECT DISTINCT employee_id, day + CAST(unnest(range(1, 7)) AS INTEGER), 0 FROM worked
  ) GROUP BY 1, 2
), week AS (
  SELECT employee_id, day, sum(hours) OVER (PARTITION BY employee_id ORDER BY day
           RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS hours
  FROM days
), breach AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY employee_id ORDER BY day) AS INTEGER) AS run
  FROM week WHERE hours > 48
)
SELECT employee_id, min(day) AS first_day, max(day) AS last_day, CAST(max(hours) AS DECIMAL(38,2)) AS peak_hours
FROM breach GROUP BY employee_id, run
"""


def client_monthly_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.client_monthly_workers(load_tables(spark, data_dir))


CLIENT_MONTHLY_WORKERS_SQL = """
SELECT o.client_company_id, strftime(l.work_date, '%Y-%m') AS year_month,
       count(DISTINCT ts.employee_id) AS workers, count(*) AS line_count
FROM (SELECT DISTINCT * FROM timesheet_line) l
JOIN timesheet ts ON ts.timesheet_id = l.timesheet_id
JOIN job_order o ON o.order_id = l.order_id
GROUP BY 1, 2
"""


def approx_client_monthly_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_client_monthly_workers(load_tables(spark, data_dir))


def daily_live_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_live_headcount(load_tables(spark, data_dir))


DAILY_LIVE_HEADCOUNT_SQL = """
WITH days AS (
  SELECT a.order_id, CAST(unnest(generate_series(a.start_date, a.end_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM staff_assignment a
  WHERE a.assignment_status_id IN (1, 2) AND a.start_date <= a.end_date
)
SELECT d.order_id, d.day, count(*) AS live_count, o.headcount_requested
FROM days d LEFT JOIN job_order o ON o.order_id = d.order_id
GROUP BY d.order_id, d.day, o.headcount_requested
"""


def late_timesheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_timesheet_lines(load_tables(spark, data_dir))


LATE_TIMESHEET_LINES_SQL = """
WITH l AS (
  SELECT *, CAST(CAST(created_at AS DATE) - work_date AS INTEGER) AS delay_days
  FROM (SELECT DISTINCT * FROM timesheet_line)
)
SELECT strftime(work_date, '%Y-%m') AS year_month, count(*) AS line_count,
       count(*) FILTER (WHERE delay_days > 7) AS late_count,
       CAST(coalesce(sum(hours) FILTER (WHERE delay_days > 7), 0) AS DECIMAL(38,2)) AS late_hours,
       max(delay_days) AS max_delay_days
FROM l GROUP BY 1
"""


def order_staffing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.order_staffing_gaps(load_tables(spark, data_dir))


ORDER_STAFFING_GAPS_SQL = f"""
WITH live AS ({DAILY_LIVE_HEADCOUNT_SQL}), days AS (
  SELECT o.order_id, o.headcount_requested,
         CAST(unnest(generate_series(o.start_date, o.end_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM job_order o WHERE o.start_date <= o.end_date
), j AS (
  SELECT d.order_id, d.headcount_requested, coalesce(l.live_count, 0) AS live_count
  FROM days d LEFT JOIN live l ON l.order_id = d.order_id AND l.day = d.day
)
SELECT order_id, headcount_requested, count(*) AS order_days,
       count(*) FILTER (WHERE live_count < headcount_requested) AS understaffed_days,
       count(*) FILTER (WHERE live_count = 0) AS unstaffed_days,
       CAST(sum(greatest(headcount_requested - live_count, 0)) AS BIGINT) AS missing_person_days
FROM j GROUP BY order_id, headcount_requested
"""


def assignment_hours_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.assignment_hours_coverage(load_tables(spark, data_dir))


ASSIGNMENT_HOURS_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT * FROM timesheet_line WHERE assignment_id IS NOT NULL)
SELECT a.assignment_id, a.employee_id, CAST(a.end_date - a.start_date + 1 AS INTEGER) AS days_covered,
       count(DISTINCT l.work_date) FILTER (WHERE l.work_date BETWEEN a.start_date AND a.end_date)
         AS days_logged,
       CAST(coalesce(sum(l.hours) FILTER (WHERE l.work_date BETWEEN a.start_date AND a.end_date), 0)
            AS DECIMAL(38,2)) AS hours_inside,
       count(l.timesheet_line_id) FILTER (WHERE NOT (l.work_date BETWEEN a.start_date AND a.end_date))
         AS lines_outside,
       CAST(coalesce(sum(l.hours) FILTER (WHERE NOT (l.work_date BETWEEN a.start_date AND a.end_date)), 0)
            AS DECIMAL(38,2)) AS hours_outside
FROM staff_assignment a LEFT JOIN l ON l.assignment_id = a.assignment_id
WHERE a.assignment_status_id IN (1, 2) AND a.start_date <= a.end_date
GROUP BY a.assignment_id, a.employee_id, a.start_date, a.end_date
"""


def timesheet_submission_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.timesheet_submission_backlog(load_tables(spark, data_dir))


TIMESHEET_SUBMISSION_BACKLOG_SQL = """
WITH h AS (SELECT timesheet_id, sum(hours) AS h FROM (SELECT DISTINCT * FROM timesheet_line) GROUP BY 1),
j AS (SELECT t.*, h.h FROM timesheet t LEFT JOIN h ON h.timesheet_id = t.timesheet_id)
SELECT strftime(period_start, '%Y-%m') AS year_month, count(*) AS timesheets,
       count(*) FILTER (WHERE submitted_at IS NULL) AS not_submitted,
       count(*) FILTER (WHERE submitted_at IS NOT NULL AND approved_at IS NULL) AS awaiting_approval,
       count(*) FILTER (WHERE submitted_at IS NOT NULL AND approved_at IS NOT NULL) AS approved,
       CAST(coalesce(sum(h) FILTER (WHERE submitted_at IS NULL), 0) AS DECIMAL(38,2)) AS hours_not_submitted,
       CAST(coalesce(sum(h) FILTER (WHERE submitted_at IS NOT NULL AND approved_at IS NULL), 0)
            AS DECIMAL(38,2)) AS hours_awaiting_approval
FROM j GROUP BY 1
"""
