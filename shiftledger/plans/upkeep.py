"""Upkeep jobs and staffing proposals over one folder of staffing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import upkeep as U
from ..operators import planning, proposals
from ..operators.overlap_repair import repair_overlaps
from ..schema import TABLES
from ..sources.output import new_output_dir, stored
from ..sources.snapshots import write_snapshot
from ..sources.tables import load_tables

NOW = dt.datetime(2026, 1, 15)


def merge_duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new snapshots of clients, sites, orders, invoices and the change log
    with clients of one name merged, and return what each merged client moved."""
    t = load_tables(spark, data_dir)
    merge = U.merge_duplicate_clients(t, NOW)
    out = new_output_dir(spark, "merged-clients")
    for name, df in {"client_company": merge.clients, "client_site": merge.sites, "job_order": merge.orders,
                     "invoice": merge.invoices, "change_log": t.change_log.unionByName(merge.audit)}.items():
        write_snapshot(df, f"{out}/{name}.parquet")
    return stored(merge.merged, "client-merges")


def normalize_person_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new person snapshot with contact data in one form and return it."""
    out = new_output_dir(spark, "person-contacts")
    write_snapshot(U.normalize_contacts(load_tables(spark, data_dir).person, NOW), out)
    return spark.read.schema(TABLES["person"]).parquet(out).select("person_id", "email", "phone", "modified_at")


def propose_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return proposals.propose_assignments(load_tables(spark, data_dir), NOW.date())


def repair_overlapping_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new assignment snapshot without overlaps, and return what was cancelled per employee."""
    repair = repair_overlaps(load_tables(spark, data_dir))
    write_snapshot(repair.assignments, f"{new_output_dir(spark, 'repaired-assignments')}/staff_assignment.parquet")
    return repair.repaired


def shortlist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.shortlist_candidates(load_tables(spark, data_dir), NOW.date())


def forecast_client_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours that each client will need in October 2025, as forecast when the month began."""
    return planning.forecast_client_hours(load_tables(spark, data_dir), dt.date(2025, 10, 1))


MERGE_DUPLICATE_CLIENTS_SQL = """
WITH named AS (
  SELECT client_company_id,
         min(client_company_id) OVER (PARTITION BY lower(rtrim(name, ' '))) AS surviving_client_id
  FROM client_company
)
SELECT n.*,
       (SELECT count(*) FROM client_site s WHERE s.client_company_id = n.client_company_id) AS sites_moved,
       (SELECT count(*) FROM job_order o WHERE o.client_company_id = n.client_company_id) AS orders_moved,
       (SELECT count(*) FROM invoice i WHERE i.client_company_id = n.client_company_id) AS invoices_moved
FROM named n WHERE client_company_id <> surviving_client_id
"""

NORMALIZE_PERSON_CONTACTS_SQL = """
WITH dialled AS (
  SELECT *, nullif(lower(trim(email, ' ')), '') AS new_email,
         regexp_replace(regexp_replace(regexp_replace(phone, '[-/.() ]', '', 'g'), '^00', '+'), '^06', '+36') AS number
  FROM person
), changed AS (
  SELECT *, CASE WHEN regexp_full_match(number, '[+][0-9]{8,15}') THEN number ELSE phone END AS new_phone FROM dialled
)
SELECT person_id, new_email AS email, new_phone AS phone,
       CASE WHEN new_email IS DISTINCT FROM email OR new_phone IS DISTINCT FROM phone
            THEN TIMESTAMP '2026-01-15 00:00:00' ELSE modified_at END AS modified_at
FROM changed
"""

SHORTLIST_CANDIDATES_SQL = """
WITH role_hours AS (
  SELECT o.job_role_id, t.employee_id, sum(l.hours) AS role_hours
  FROM (SELECT DISTINCT * FROM timesheet_line) l JOIN timesheet t ON t.timesheet_id = l.timesheet_id
  JOIN job_order o ON o.order_id = l.order_id
  WHERE t.employee_id IN (SELECT employee_id FROM employee WHERE employee_status_id = 2)
  GROUP BY 1, 2 HAVING sum(l.hours) > 0
), vacant AS (
  SELECT order_id, job_role_id, greatest(start_date, DATE '2026-01-15') AS first_day, end_date
  FROM job_order o
  WHERE order_status_id = 1 AND end_date >= start_date AND end_date >= DATE '2026-01-15'
    AND headcount_requested > (SELECT count(*) FROM staff_assignment a
                               WHERE a.order_id = o.order_id AND a.assignment_status_id IN (1, 2))
), free AS (
  SELECT v.order_id, h.employee_id, h.role_hours FROM vacant v JOIN role_hours h ON h.job_role_id = v.job_role_id
  WHERE NOT EXISTS (SELECT 1 FROM staff_assignment a
                    WHERE a.employee_id = h.employee_id AND a.assignment_status_id IN (1, 2)
                      AND a.start_date <= v.end_date AND a.end_date >= v.first_day)
)
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY role_hours DESC, employee_id) AS INTEGER) AS rank,
       employee_id, CAST(role_hours AS DECIMAL(38,2)) AS role_hours
FROM free QUALIFY rank <= 10
"""
