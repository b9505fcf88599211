"""Streaming jobs over one folder of staffing tables.

Each job reads its table's Parquet files as a stream, processes what has
arrived (``availableNow``), and returns its final result read back from its
sink. Sinks and checkpoints go to a new folder below the shared checkpoint
folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.output import new_output_dir
from ..sources.tables import load_tables, table_glob
from ..streaming import jobs as S


def _dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_output_dir(spark, label)
    return os.path.join(root, "sink"), os.path.join(root, "checkpoint")


def stream_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, cp = _dirs(spark, "stream-order-audit")
    return S.run_order_audit(spark, table_glob(data_dir, "change_log"), sink, cp)


def stream_billable_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, cp = _dirs(spark, "stream-billable-hours")
    return S.run_billable_hours(spark, load_tables(spark, data_dir),
                                table_glob(data_dir, "timesheet_line"), sink, cp,
                                current_dir=os.path.join(os.path.dirname(sink), "current"))


def stream_timesheet_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, cp = _dirs(spark, "stream-line-validation")
    return S.run_line_validation(spark, load_tables(spark, data_dir),
                                 table_glob(data_dir, "timesheet_line"), sink, cp)


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, cp = _dirs(spark, "stream-order-state")
    return S.run_order_state(spark, table_glob(data_dir, "change_log"), sink, cp,
                             current_dir=os.path.join(os.path.dirname(sink), "current"))


STREAM_ORDER_AUDIT_SQL = """
SELECT DISTINCT change_log_id, change_at, change_by,
       CASE WHEN old_data IS NULL THEN 'INSERT' WHEN new_data IS NULL THEN 'DELETE' ELSE 'UPDATE' END
         AS action_type,
       'OrderId=' || coalesce(new_data->>'$.OrderId', old_data->>'$.OrderId') AS key_value,
       old_data, new_data
FROM change_log
"""

STREAM_TIMESHEET_LINE_VALIDATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM timesheet_line), r AS (
  SELECT timesheet_line_id, list_filter([
    CASE WHEN NOT coalesce(hours > 0 AND hours <= 24, false) THEN 'hours' END,
    CASE WHEN NOT coalesce(pay_type_id BETWEEN 1 AND 4, false) THEN 'pay_type' END,
    CASE WHEN timesheet_id NOT IN (SELECT timesheet_id FROM timesheet) THEN 'timesheet' END,
    CASE WHEN assignment_id IS NOT NULL AND assignment_id NOT IN
              (SELECT assignment_id FROM staff_assignment) THEN 'assignment' END,
    CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM job_order)
         THEN 'order' END], lambda x: x IS NOT NULL) AS reasons
  FROM l
)
SELECT timesheet_line_id, len(reasons) = 0 AS accepted, list_sort(reasons) AS reasons FROM r
"""

STREAM_ORDER_STATE_SQL = """
WITH k AS (
  SELECT DISTINCT *, TRY_CAST(regexp_extract(key_value, 'OrderId=(-?[0-9]+)', 1) AS BIGINT) AS oid
  FROM change_log
), latest AS (
  SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY oid ORDER BY change_log_id DESC) = 1
)
SELECT oid AS order_id,
       new_data->>'$.OrderNumber' AS order_number,
       CAST(new_data->>'$.ClientCompanyId' AS BIGINT) AS client_company_id,
       CAST(new_data->>'$.ClientSiteId' AS BIGINT) AS client_site_id,
       CAST(new_data->>'$.JobRoleId' AS BIGINT) AS job_role_id,
       CAST(new_data->>'$.OrderStatusId' AS SMALLINT) AS order_status_id,
       CAST(new_data->>'$.HeadcountRequested' AS INTEGER) AS headcount_requested,
       CAST(new_data->>'$.StartDate' AS DATE) AS start_date,
       CAST(new_data->>'$.EndDate' AS DATE) AS end_date,
       CAST(new_data->>'$.HourlyRateHuf' AS DECIMAL(12,2)) AS hourly_rate_huf,
       new_data->>'$.Notes' AS notes,
       change_log_id AS last_change_log_id
FROM latest WHERE action_type <> 'DELETE'
"""
