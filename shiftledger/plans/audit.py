"""Change-log jobs and the order status refresh over one folder of staffing tables."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as A
from ..operators.workflows import preview_orders, refresh_orders
from ..schema import TABLES
from ..sources.output import new_output_dir
from ..sources.snapshots import write_snapshot
from ..sources.tables import load_tables

log = logging.getLogger(__name__)

CUT_OFF = dt.datetime(2025, 6, 30, 23, 59, 59)
NOW = dt.datetime(2026, 1, 15)


def replay_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.replay_order_history(load_tables(spark, data_dir).change_log, CUT_OFF)


def build_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order history, one row per version, as a new table and return it."""
    versions = A.build_order_versions(load_tables(spark, data_dir).change_log)
    out = new_output_dir(spark, "order-versions")
    write_snapshot(versions, out, sort_by=["order_id", "valid_from"])
    return spark.read.schema(versions.schema).parquet(out)


def order_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.order_field_changes(load_tables(spark, data_dir).change_log)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.order_status_transitions(load_tables(spark, data_dir).change_log)


def merge_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changes logged after the cut-off into the orders and write
    the result as a new job_order snapshot, which is returned."""
    t = load_tables(spark, data_dir)
    out = new_output_dir(spark, "job_order-merged")
    write_snapshot(A.merge_order_changes(t.job_order, t.change_log, CUT_OFF), out)
    return spark.read.schema(TABLES["job_order"]).parquet(out)


def preview_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_orders(load_tables(spark, data_dir), "OPEN", "FILLED", 100, False)


def refresh_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh OPEN orders to FILLED: write the new job_order snapshot and the
    change log with one UPDATE row per changed order; return the changes.
    The number of affected rows is logged and stored beside the snapshot."""
    t = load_tables(spark, data_dir)
    result = refresh_orders(t, "OPEN", "FILLED", NOW)
    new_orders, changes, audit = result.orders, result.changes, result.audit
    orders_dir = new_output_dir(spark, "job_order-refreshed")
    log_dir = new_output_dir(spark, "change_log-refreshed")
    changes_dir = new_output_dir(spark, "order-status-changes")
    write_snapshot(changes, changes_dir)
    write_snapshot(new_orders, orders_dir)
    write_snapshot(t.change_log.unionByName(audit), log_dir)
    changes = spark.read.parquet(changes_dir)
    affected = changes.groupBy().agg(F.count(F.lit(1)).alias("affected_rows"))
    write_snapshot(affected, orders_dir + "-summary")
    log.info("%d orders moved from OPEN to FILLED", spark.read.parquet(orders_dir + "-summary").first()[0])
    return changes


PREVIEW_ORDER_STATUS_SQL = """
SELECT o.order_id, o.order_number, c.name AS client_company, o.headcount_requested,
       CAST(count(a.assignment_id) AS BIGINT) AS assigned_count,
       CASE WHEN o.headcount_requested = 0 THEN CAST(0 AS DECIMAL(12,2))
            ELSE CAST(CAST(((20000 * count(a.assignment_id) + o.headcount_requested)
                            // (2 * o.headcount_requested)) AS DECIMAL(20,2)) * 0.01 AS DECIMAL(12,2))
       END AS fill_rate_pct,
       'DRY RUN' AS action_planned
FROM job_order o
JOIN client_company c ON c.client_company_id = o.client_company_id
LEFT JOIN staff_assignment a ON a.order_id = o.order_id AND a.assignment_status_id IN (1, 2)
WHERE o.order_status_id = 1
GROUP BY o.order_id, o.order_number, c.name, o.headcount_requested
HAVING count(a.assignment_id) >= o.headcount_requested
ORDER BY o.order_id DESC LIMIT 100
"""

REFRESH_ORDER_STATUS_SQL = """
SELECT o.order_id, o.order_number, 'OPEN' AS old_status, 'FILLED' AS new_status,
       TIMESTAMP '2026-01-15 00:00:00' AS changed_at
FROM job_order o
WHERE o.order_status_id = 1
  AND (SELECT count(*) FROM staff_assignment a
       WHERE a.order_id = o.order_id AND a.assignment_status_id IN (1, 2)) >= o.headcount_requested
"""

ORDER_STATUS_TRANSITIONS_SQL = """
WITH u AS (
  SELECT DISTINCT change_log_id, change_at, key_value,
         CAST(json_extract(old_data, '$.OrderStatusId') AS SMALLINT) AS from_status,
         CAST(json_extract(new_data, '$.OrderStatusId') AS SMALLINT) AS to_status
  FROM change_log WHERE action_type = 'UPDATE'
)
SELECT strftime(change_at, '%Y-%m') AS year_month, from_status, to_status, count(*) AS changes,
       count(DISTINCT CAST(regexp_extract(key_value, 'OrderId=(-?[0-9]+)', 1) AS BIGINT)) AS orders
FROM u WHERE from_status IS DISTINCT FROM to_status
GROUP BY 1, 2, 3
"""

REPLAY_ORDER_HISTORY_SQL = """
WITH e AS (
  SELECT DISTINCT * FROM change_log WHERE change_at <= TIMESTAMP '2025-06-30 23:59:59'
), k AS (
  SELECT *, CAST(regexp_extract(key_value, 'OrderId=(-?[0-9]+)', 1) AS BIGINT) AS oid FROM e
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


BUILD_ORDER_VERSIONS_SQL = """
WITH e AS (
  SELECT DISTINCT change_log_id, change_at, action_type, new_data,
         TRY_CAST(regexp_extract(key_value, 'OrderId=(-?[0-9]+)', 1) AS BIGINT) AS order_id
  FROM change_log
), held AS (
  SELECT *, change_at AS valid_from,
         min(change_at) OVER (PARTITION BY order_id ORDER BY change_log_id
                              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to,
         {'order_number': new_data->>'$.OrderNumber',
          'client_company_id': CAST(new_data->>'$.ClientCompanyId' AS BIGINT),
          'client_site_id': CAST(new_data->>'$.ClientSiteId' AS BIGINT),
          'job_role_id': CAST(new_data->>'$.JobRoleId' AS BIGINT),
          'order_status_id': CAST(new_data->>'$.OrderStatusId' AS SMALLINT),
          'headcount_requested': CAST(new_data->>'$.HeadcountRequested' AS INTEGER),
          'start_date': CAST(new_data->>'$.StartDate' AS DATE),
          'end_date': CAST(new_data->>'$.EndDate' AS DATE),
          'hourly_rate_huf': CAST(new_data->>'$.HourlyRateHuf' AS DECIMAL(12,2)),
          'notes': new_data->>'$.Notes'} AS state
  FROM e
  QUALIFY valid_to IS NULL OR valid_from < valid_to
), marked AS (
  SELECT *, CASE WHEN lag(valid_to) OVER w = valid_from AND lag(state) OVER w IS NOT DISTINCT FROM state
                 THEN 0 ELSE 1 END AS begins
  FROM held WHERE action_type <> 'DELETE'
  WINDOW w AS (PARTITION BY order_id ORDER BY valid_from)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY order_id ORDER BY valid_from) AS version FROM marked
), ended AS (
  SELECT *, last_value(valid_to) OVER (PARTITION BY order_id, version ORDER BY valid_from
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS ends
  FROM numbered
)
SELECT order_id, valid_from, ends AS valid_to, unnest(state), change_log_id FROM ended WHERE begins = 1
"""


def _field_changes_sql() -> str:
    from ..schema import ORDER_AUDIT_FIELDS
    parts = []
    for key, _, _ in ORDER_AUDIT_FIELDS:
        def text(col: str) -> str:
            return (f"coalesce(nullif(regexp_extract({col}, '[{{,]\"{key}\":(-?[0-9][0-9.eE+\\-]*)', 1), ''), "
                    f"json_extract_string({col}, '$.{key}'))")
        parts.append(f"SELECT change_log_id, order_id, change_at, '{key}' AS field, "
                     f"{text('old_data')} AS old_value, {text('new_data')} AS new_value FROM u")
    union = "\nUNION ALL ".join(parts)
    return f"""
WITH u AS (
  SELECT DISTINCT change_log_id, change_at, old_data, new_data,
         TRY_CAST(regexp_extract(key_value, 'OrderId=(-?[0-9]+)', 1) AS BIGINT) AS order_id
  FROM change_log WHERE action_type = 'UPDATE'
), v AS (
{union}
)
SELECT * FROM v WHERE old_value IS DISTINCT FROM new_value
"""


ORDER_FIELD_CHANGES_SQL = _field_changes_sql()

MERGE_ORDER_CHANGES_SQL = """
WITH k AS (
  SELECT DISTINCT *, TRY_CAST(regexp_extract(key_value, 'OrderId=(-?[0-9]+)', 1) AS BIGINT) AS oid
  FROM change_log WHERE change_at > TIMESTAMP '2025-06-30 23:59:59'
), latest AS (
  SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY oid ORDER BY change_log_id DESC) = 1
)
SELECT CASE WHEN l.oid IS NULL THEN o.order_id ELSE CAST(l.new_data->>'$.OrderId' AS BIGINT) END AS order_id,
       CASE WHEN l.oid IS NULL THEN o.order_number ELSE l.new_data->>'$.OrderNumber' END AS order_number,
       CASE WHEN l.oid IS NULL THEN o.client_company_id
            ELSE CAST(l.new_data->>'$.ClientCompanyId' AS BIGINT) END AS client_company_id,
       CASE WHEN l.oid IS NULL THEN o.client_site_id
            ELSE CAST(l.new_data->>'$.ClientSiteId' AS BIGINT) END AS client_site_id,
       CASE WHEN l.oid IS NULL THEN o.job_role_id ELSE CAST(l.new_data->>'$.JobRoleId' AS BIGINT) END
         AS job_role_id,
       CASE WHEN l.oid IS NULL THEN o.order_status_id
            ELSE CAST(l.new_data->>'$.OrderStatusId' AS SMALLINT) END AS order_status_id,
       CASE WHEN l.oid IS NULL THEN o.headcount_requested
            ELSE CAST(l.new_data->>'$.HeadcountRequested' AS INTEGER) END AS headcount_requested,
       CASE WHEN l.oid IS NULL THEN o.start_date ELSE CAST(l.new_data->>'$.StartDate' AS DATE) END
         AS start_date,
       CASE WHEN l.oid IS NULL THEN o.end_date ELSE CAST(l.new_data->>'$.EndDate' AS DATE) END AS end_date,
       CASE WHEN l.oid IS NULL THEN o.hourly_rate_huf
            ELSE CAST(l.new_data->>'$.HourlyRateHuf' AS DECIMAL(12,2)) END AS hourly_rate_huf,
       CASE WHEN l.oid IS NULL THEN o.notes ELSE l.new_data->>'$.Notes' END AS notes,
       CASE WHEN o.order_id IS NOT NULL THEN o.created_at ELSE l.change_at END AS created_at,
       CASE WHEN l.oid IS NULL THEN o.modified_at ELSE l.change_at END AS modified_at
FROM job_order o FULL OUTER JOIN latest l ON l.oid = o.order_id
WHERE l.oid IS NULL OR l.action_type <> 'DELETE'
"""


def order_fill_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.order_fill_lead_time(load_tables(spark, data_dir).change_log)


ORDER_FILL_LEAD_TIME_SQL = """
WITH e AS (
  SELECT DISTINCT change_log_id, change_at, action_type,
         TRY_CAST(regexp_extract(key_value, 'OrderId=(-?[0-9]+)', 1) AS BIGINT) AS oid,
         TRY_CAST(json_extract(old_data, '$.OrderStatusId') AS BIGINT) AS old_status,
         TRY_CAST(json_extract(new_data, '$.OrderStatusId') AS BIGINT) AS new_status
  FROM change_log
), created AS (
  SELECT oid, arg_min(change_at, change_log_id) AS created_at FROM e
  WHERE action_type = 'INSERT' GROUP BY oid
), filled AS (
  SELECT oid, arg_min(change_at, change_log_id) AS filled_at FROM e
  WHERE action_type = 'UPDATE' AND new_status = 2 AND old_status IS DISTINCT FROM 2 GROUP BY oid
), j AS (
  SELECT c.oid, c.created_at, f.filled_at,
         CAST(CAST(f.filled_at AS DATE) - CAST(c.created_at AS DATE) AS INTEGER) AS days
  FROM created c LEFT JOIN filled f ON f.oid = c.oid
)
SELECT strftime(date_trunc('month', CAST(created_at AS DATE)), '%Y-%m') AS year_month,
       count(*) AS orders_created, count(filled_at) AS orders_filled,
       CAST(sum(days) AS BIGINT) AS total_lead_days, min(days) AS min_lead_days,
       max(days) AS max_lead_days
FROM j GROUP BY 1
"""
