"""Upkeep of master data: clients entered more than once, and contact data in one form."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ntz
from ..sources.output import stored
from ..sources.tables import Tables
from .audit import audit_changes, touch_modified_at
from .common import max_or


@dataclass(frozen=True)
class ClientMerge:
    """New content of the tables that a merge of clients touches, the change log
    rows of moved orders, and one row per merged client with what it moved."""

    clients: DataFrame
    sites: DataFrame
    orders: DataFrame
    invoices: DataFrame
    audit: DataFrame
    merged: DataFrame


def merge_duplicate_clients(t: Tables, now: dt.datetime, actor: str = "etl") -> ClientMerge:
    """Merge clients whose names differ only in case and trailing spaces.

    The lowest id stays, unchanged. Sites, orders and invoices of the others
    move to it; moved orders are stamped and audited.
    """
    key = F.lower(F.rtrim("name"))
    first = t.client_company.groupBy(key.alias("_name")).agg(F.min("client_company_id").alias("surviving_client_id"))
    merged = stored(t.client_company.join(first, key == F.col("_name"))
                    .filter("client_company_id <> surviving_client_id")
                    .select("client_company_id", "surviving_client_id"), "merged-clients")

    def moved(df: DataFrame) -> DataFrame:
        to = F.coalesce("surviving_client_id", "client_company_id")
        return df.join(merged, "client_company_id", "left").withColumn("client_company_id", to).select(*df.columns)

    before = stored(t.job_order.join(merged, "client_company_id", "left_semi").select(*t.job_order.columns), "orders-to-move")
    orders = touch_modified_at(moved(t.job_order), before.select("order_id"), now)
    counts = merged
    for name, df in (("sites_moved", t.client_site), ("orders_moved", before), ("invoices_moved", t.invoice)):
        per_client = df.groupBy("client_company_id").agg(F.count(F.lit(1)).alias(name))
        counts = counts.join(per_client, "client_company_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return ClientMerge(
        clients=t.client_company.join(merged, "client_company_id", "left_anti").select(*t.client_company.columns),
        sites=moved(t.client_site), orders=orders, invoices=moved(t.invoice),
        audit=audit_changes(before, moved(before), now, actor, max_or(t.change_log, "change_log_id")), merged=counts)


def normalize_contacts(persons: DataFrame, now: dt.datetime) -> DataFrame:
    """Emails trimmed and in lower case, phones as ``+`` and 8 to 15 digits.

    Phones that don't give such a number, like short extensions, stay as they
    are. ``modified_at`` is ``now`` for persons with a change.
    """
    email = F.nullif(F.lower(F.trim("email")), F.lit(""))
    digits = F.translate("phone", " -/.()", "")
    dialled = F.regexp_replace(F.regexp_replace(digits, "^00", "+"), "^06", "+36")
    phone = F.when(dialled.rlike(r"^\+[0-9]{8,15}\z"), dialled).otherwise(F.col("phone"))
    same = email.eqNullSafe(F.col("email")) & phone.eqNullSafe(F.col("phone"))
    return persons.withColumns({"email": email, "phone": phone,
                                "modified_at": F.when(same, F.col("modified_at")).otherwise(ntz(now))})
