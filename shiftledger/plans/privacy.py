"""Privacy jobs over one folder of staffing tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import privacy as P
from ..schema import TABLES
from ..sources.output import new_output_dir
from ..sources.snapshots import write_snapshot
from ..sources.tables import load_tables

AS_OF = dt.date(2026, 1, 15)
SEED = 42


def mask_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the masked person extract (all columns) and return its id, email and phone."""
    t = load_tables(spark, data_dir)
    out = new_output_dir(spark, "person-masked")
    write_snapshot(P.mask_persons(t.person), out)
    return spark.read.schema(TABLES["person"]).parquet(out).select("person_id", "email", "phone")


def export_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.person_records(load_tables(spark, data_dir))


def synthesize_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new person snapshot with expired personal data replaced and
    return the replaced rows."""
    t = load_tables(spark, data_dir)
    out = new_output_dir(spark, "person-synthesized")
    write_snapshot(P.replace_expired_persons(t.person, SEED, AS_OF), out)
    due = t.person.filter(F.col("data_retention_until") < F.lit(AS_OF)).select("person_id")
    snap = spark.read.schema(TABLES["person"]).parquet(out)
    return snap.join(due, "person_id", "left_semi").select(
        "person_id", "given_name", "family_name", "email", "phone", "is_demo_data",
        "consent_to_contact", "data_retention_until")


def sample_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    sites = load_tables(spark, data_dir).client_site
    return P.sample_per_group(sites, "client_company_id", "client_site_id", SEED,
                              ["client_site_id", "site_name"])


def retention_due_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return P.retention_due_persons(t.person, t.employee, AS_OF)


MASK_PERSONS_SQL = """
SELECT person_id,
       CASE WHEN email IS NOT NULL THEN substr(email, 1, 1) || 'XXX@XXXX.com' END AS email,
       CASE WHEN phone IS NULL THEN NULL WHEN length(phone) <= 4 THEN 'XXXXXXX'
            ELSE substr(phone, 1, 2) || 'XXXXXXX' || right(phone, 2) END AS phone
FROM person
"""

SAMPLE_PER_GROUP_SQL = """
SELECT client_company_id, client_site_id, site_name FROM client_site
QUALIFY row_number() OVER (PARTITION BY client_company_id
                           ORDER BY md5('42:' || CAST(client_site_id AS VARCHAR))) = 1
"""

RETENTION_DUE_PERSONS_SQL = """
SELECT p.person_id, p.data_retention_until, p.consent_to_contact,
       (SELECT count(*) FROM employee e WHERE e.person_id = p.person_id) AS employee_rows
FROM person p WHERE p.data_retention_until < DATE '2026-01-15'
"""


def _stand_in_sql() -> str:
    given = ", ".join(f"'{n}'" for n in P.GIVEN_NAMES)
    family = ", ".join(f"'{n}'" for n in P.FAMILY_NAMES)

    def h(tag: str) -> str:
        return f"('0x' || substr(md5('42:' || CAST(person_id AS VARCHAR) || '{tag}'), 1, 8))::UBIGINT"

    return f"""
WITH d AS (
  SELECT person_id, [{given}][CAST({h(':g')} % 20 AS BIGINT) + 1] AS g, [{family}][CAST({h(':f')} % 20 AS BIGINT) + 1] AS f,
         {h(':p')} % 1000000000 AS ph
  FROM person WHERE data_retention_until < DATE '2026-01-15'
)
SELECT person_id, g AS given_name, f AS family_name,
       lower(g) || '.' || lower(f) || CAST(person_id AS VARCHAR) || '@example.invalid' AS email,
       '+36' || lpad(CAST(ph AS VARCHAR), 9, '0') AS phone, true AS is_demo_data,
       false AS consent_to_contact, DATE '2027-01-15' AS data_retention_until
FROM d
"""


SYNTHESIZE_PERSONS_SQL = _stand_in_sql()
