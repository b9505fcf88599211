"""Data-quality jobs over one folder of staffing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality as Q
from ..sources.output import new_output_dir
from ..sources.snapshots import write_snapshot
from ..sources.tables import load_tables


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_columns(load_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_unique(load_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_foreign_keys(load_tables(spark, data_dir))


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_rules(load_tables(spark, data_dir))


def unlinked_timesheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unlinked_timesheet_lines(load_tables(spark, data_dir), 20)


def overlapping_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.overlapping_assignments(load_tables(spark, data_dir), 50)


def reconcile_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.reconcile_invoices(load_tables(spark, data_dir))


def dedupe_timesheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicate the timesheet lines, write them as a new snapshot and
    return the snapshot with the number of copies of each line."""
    t = load_tables(spark, data_dir)
    out = new_output_dir(spark, "timesheet_line-dedup")
    write_snapshot(Q.dedupe_timesheet_lines(t.timesheet_line), out)
    return spark.read.parquet(out)


CHECK_COLUMNS_SQL = """
WITH v AS (
  SELECT 'client_company' AS table_name, 'width:name' AS rule, client_company_id AS row_id
  FROM client_company WHERE length(name) > 200
  UNION ALL SELECT 'job_role', 'width:code', job_role_id FROM job_role WHERE length(code) > 30
  UNION ALL SELECT 'job_role', 'width:name_hu', job_role_id FROM job_role WHERE length(name_hu) > 120
  UNION ALL SELECT 'job_role', 'width:name_en', job_role_id FROM job_role WHERE length(name_en) > 120
  UNION ALL SELECT 'client_site', 'width:site_name', client_site_id FROM client_site WHERE length(site_name) > 200
  UNION ALL SELECT 'client_site', 'width:city', client_site_id FROM client_site WHERE length(city) > 100
  UNION ALL SELECT 'client_site', 'width:address_line', client_site_id FROM client_site WHERE length(address_line) > 200
  UNION ALL SELECT 'person', 'width:given_name', person_id FROM person WHERE length(given_name) > 80
  UNION ALL SELECT 'person', 'width:family_name', person_id FROM person WHERE length(family_name) > 80
  UNION ALL SELECT 'person', 'width:email', person_id FROM person WHERE length(email) > 254
  UNION ALL SELECT 'person', 'width:phone', person_id FROM person WHERE length(phone) > 30
  UNION ALL SELECT 'employee', 'width:employee_number', employee_id FROM employee WHERE length(employee_number) > 20
  UNION ALL SELECT 'job_order', 'width:order_number', order_id FROM job_order WHERE length(order_number) > 30
  UNION ALL SELECT 'job_order', 'width:notes', order_id FROM job_order WHERE length(notes) > 400
  UNION ALL SELECT 'invoice', 'width:invoice_number', invoice_id FROM invoice WHERE length(invoice_number) > 30
  UNION ALL SELECT 'invoice_line', 'width:description', invoice_line_id FROM invoice_line WHERE length(description) > 200
  UNION ALL SELECT 'change_log', 'width:change_by', change_log_id FROM change_log WHERE length(change_by) > 128
  UNION ALL SELECT 'change_log', 'width:schema_name', change_log_id FROM change_log WHERE length(schema_name) > 128
  UNION ALL SELECT 'change_log', 'width:table_name', change_log_id FROM change_log WHERE length(table_name) > 128
  UNION ALL SELECT 'change_log', 'width:action_type', change_log_id FROM change_log WHERE length(action_type) > 10
  UNION ALL SELECT 'change_log', 'width:key_value', change_log_id FROM change_log WHERE length(key_value) > 200
  UNION ALL SELECT 'employee', 'range:employee_status_id', employee_id FROM employee WHERE employee_status_id NOT BETWEEN 0 AND 255
  UNION ALL SELECT 'job_order', 'range:order_status_id', order_id FROM job_order WHERE order_status_id NOT BETWEEN 0 AND 255
  UNION ALL SELECT 'staff_assignment', 'range:assignment_status_id', assignment_id FROM staff_assignment WHERE assignment_status_id NOT BETWEEN 0 AND 255
  UNION ALL SELECT 'timesheet_line', 'range:pay_type_id', timesheet_line_id FROM timesheet_line WHERE pay_type_id NOT BETWEEN 0 AND 255
  UNION ALL {required}
)
SELECT DISTINCT table_name, rule, CAST(row_id AS BIGINT) AS row_id FROM v
"""


def _required_sql() -> str:
    from ..schema import NULLABLE, PRIMARY_KEY, TABLES
    parts = []
    for table, schema in TABLES.items():
        for f in schema.fields:
            if f.name not in NULLABLE.get(table, ()):
                parts.append(f"SELECT '{table}', 'required:{f.name}', {PRIMARY_KEY[table]} "
                             f"FROM {table} WHERE {f.name} IS NULL")
    return "\n  UNION ALL ".join(parts)


CHECK_COLUMNS_SQL = CHECK_COLUMNS_SQL.format(required=_required_sql())


CHECK_UNIQUE_SQL = """
WITH k AS (
  SELECT 'job_role' AS table_name, 'pk' AS rule, CAST(job_role_id AS VARCHAR) AS value FROM job_role
  UNION ALL SELECT 'client_company', 'pk', CAST(client_company_id AS VARCHAR) FROM client_company
  UNION ALL SELECT 'client_site', 'pk', CAST(client_site_id AS VARCHAR) FROM client_site
  UNION ALL SELECT 'person', 'pk', CAST(person_id AS VARCHAR) FROM person
  UNION ALL SELECT 'employee', 'pk', CAST(employee_id AS VARCHAR) FROM employee
  UNION ALL SELECT 'job_order', 'pk', CAST(order_id AS VARCHAR) FROM job_order
  UNION ALL SELECT 'staff_assignment', 'pk', CAST(assignment_id AS VARCHAR) FROM staff_assignment
  UNION ALL SELECT 'timesheet', 'pk', CAST(timesheet_id AS VARCHAR) FROM timesheet
  UNION ALL SELECT 'timesheet_line', 'pk', CAST(timesheet_line_id AS VARCHAR) FROM timesheet_line
  UNION ALL SELECT 'invoice', 'pk', CAST(invoice_id AS VARCHAR) FROM invoice
  UNION ALL SELECT 'invoice_line', 'pk', CAST(invoice_line_id AS VARCHAR) FROM invoice_line
  UNION ALL SELECT 'change_log', 'pk', CAST(change_log_id AS VARCHAR) FROM change_log
  UNION ALL SELECT 'job_role', 'code', lower(rtrim(code)) FROM job_role
  UNION ALL SELECT 'employee', 'person_id', CAST(person_id AS VARCHAR) FROM employee
  UNION ALL SELECT 'employee', 'employee_number', lower(rtrim(employee_number)) FROM employee
  UNION ALL SELECT 'client_company', 'name', lower(rtrim(name)) FROM client_company
  UNION ALL SELECT 'client_site', 'client_company_id+site_name',
                   CAST(client_company_id AS VARCHAR) || '|' || lower(rtrim(site_name))
            FROM client_site WHERE client_company_id IS NOT NULL AND site_name IS NOT NULL
  UNION ALL SELECT 'job_order', 'order_number', lower(rtrim(order_number)) FROM job_order
  UNION ALL SELECT 'invoice', 'invoice_number', lower(rtrim(invoice_number)) FROM invoice
)
SELECT table_name, rule, value, count(*) AS rows FROM k WHERE value IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def _fk_sql() -> str:
    from ..schema import FOREIGN_KEYS, PRIMARY_KEY
    parts = []
    for child, col, parent, ref in FOREIGN_KEYS:
        pk = PRIMARY_KEY[child]
        if parent is None:
            ids = ", ".join(str(i) for i in ref)
            cond = f"{col} NOT IN ({ids})"
        else:
            cond = f"{col} NOT IN (SELECT {ref} FROM {parent} WHERE {ref} IS NOT NULL)"
        parts.append(f"SELECT '{child}' AS table_name, '{col}' AS column_name, "
                     f"CAST({pk} AS BIGINT) AS row_id, CAST({col} AS BIGINT) AS missing_value "
                     f"FROM {child} WHERE {col} IS NOT NULL AND {cond}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n)"


CHECK_FOREIGN_KEYS_SQL = _fk_sql()


def _rules_sql() -> str:
    from ..schema import PRIMARY_KEY, ROW_RULES
    parts = [f"SELECT '{t}' AS table_name, '{r}' AS rule, CAST({PRIMARY_KEY[t]} AS BIGINT) AS row_id "
             f"FROM {t} WHERE NOT coalesce({p}, true)" for t, r, p in ROW_RULES]
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n)"


CHECK_RULES_SQL = _rules_sql()


UNLINKED_TIMESHEET_LINES_SQL = """
SELECT l.timesheet_line_id, ts.employee_id, l.work_date, l.hours, l.pay_type_id, l.order_id,
       l.assignment_id
FROM (SELECT DISTINCT * FROM timesheet_line) l JOIN timesheet ts ON ts.timesheet_id = l.timesheet_id
WHERE l.order_id IS NULL OR l.assignment_id IS NULL
ORDER BY l.work_date DESC, l.timesheet_line_id DESC LIMIT 20
"""

OVERLAPPING_ASSIGNMENTS_SQL = """
SELECT e.employee_number, p.family_name || ' ' || p.given_name AS employee_name,
       a.assignment_id AS assignment_id_1, a.start_date AS start_1, a.end_date AS end_1,
       CASE a.assignment_status_id WHEN 1 THEN 'PLANNED' ELSE 'ACTIVE' END AS status_1,
       o1.order_number AS order_1,
       b.assignment_id AS assignment_id_2, b.start_date AS start_2, b.end_date AS end_2,
       CASE b.assignment_status_id WHEN 1 THEN 'PLANNED' ELSE 'ACTIVE' END AS status_2,
       o2.order_number AS order_2
FROM staff_assignment a
JOIN staff_assignment b ON a.employee_id = b.employee_id AND a.assignment_id < b.assignment_id
 AND a.start_date <= b.end_date AND b.start_date <= a.end_date
JOIN employee e ON e.employee_id = a.employee_id
JOIN person p ON p.person_id = e.person_id
JOIN job_order o1 ON o1.order_id = a.order_id
JOIN job_order o2 ON o2.order_id = b.order_id
WHERE a.assignment_status_id IN (1, 2) AND b.assignment_status_id IN (1, 2)
ORDER BY e.employee_number, a.start_date, b.start_date, a.assignment_id, b.assignment_id
LIMIT 50
"""

RECONCILE_INVOICES_SQL = """
SELECT i.invoice_id, i.invoice_number, i.total_net_huf AS stored_total,
       CAST(coalesce((SELECT sum(line_net_huf) FROM invoice_line l WHERE l.invoice_id = i.invoice_id), 0)
            AS DECIMAL(38,2)) AS calculated_total,
       CAST(i.total_net_huf - coalesce((SELECT sum(line_net_huf) FROM invoice_line l
                                         WHERE l.invoice_id = i.invoice_id), 0) AS DECIMAL(38,2)) AS diff
FROM invoice i
"""

DEDUPE_TIMESHEET_LINES_SQL = """
SELECT timesheet_line_id, timesheet_id, work_date, hours, pay_type_id, order_id, assignment_id,
       created_at, count(*) AS copies
FROM timesheet_line
GROUP BY ALL
"""
