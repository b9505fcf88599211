"""Change auditing of orders: change log rows from snapshot pairs, modification
stamps, replaying and merging the log, and field-level change reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (image_struct, json_raw_map, key_order_id, ntz, order_image_json,
                                 parse_order_image, raw_value_of, year_month)
from ..schema import AUDITED_TABLES, ORDER_AUDIT_FIELDS, TABLES, audited_fields
from .common import assign_ids


def audit_changes(before: DataFrame, after: DataFrame, now: dt.datetime, actor: str,
                  start_after: int, changed_only: bool = False, of: str = "job_order") -> DataFrame:
    """One change log row per key of two snapshots of the table ``of``.

    INSERT when the key is only in ``after`` (no old image), DELETE when only
    in ``before`` (no new image), UPDATE when in both; with ``changed_only``
    an UPDATE is written only when an audited field differs (NULLs compare
    equal). Images and keys follow from the table's declared schema. Both
    snapshots are joined once, with a full outer join on the key.
    Log ids continue after ``start_after``: inserts first, then deletes, then
    updates, each by key.
    """
    fields = audited_fields(of)
    key_name, key, _ = fields[0]
    schema, table = AUDITED_TABLES[of]
    b = before.select(F.col(key).alias("_k"), image_struct(of).alias("_old"))
    a = after.select(F.col(key).alias("_k"), image_struct(of).alias("_new"))
    j = b.join(a, "_k", "full_outer")
    action = (F.when(F.col("_old").isNull(), F.lit("INSERT"))
              .when(F.col("_new").isNull(), F.lit("DELETE")).otherwise(F.lit("UPDATE")))
    j = j.withColumn("action_type", action)
    if changed_only:
        same = F.lit(True)
        for k, _, _ in fields:
            same = same & F.col(f"_old.{k}").eqNullSafe(F.col(f"_new.{k}"))
        j = j.filter((F.col("action_type") != "UPDATE") | ~same)
    rank = F.when(F.col("action_type") == "INSERT", 1).when(F.col("action_type") == "DELETE", 2) \
        .otherwise(3)
    j = j.withColumn("_rank", rank)
    numbered = assign_ids(j, ["_rank", "_k"], start_after, "change_log_id")
    return numbered.select(
        "change_log_id", ntz(now).alias("change_at"),
        F.lit(actor).alias("change_by"), F.lit(schema).alias("schema_name"),
        F.lit(table).alias("table_name"), "action_type",
        F.concat(F.lit(f"{key_name}="), F.col("_k").cast("string")).alias("key_value"),
        order_image_json(F.col("_old")).alias("old_data"),
        order_image_json(F.col("_new")).alias("new_data"))


def audit_tables(snapshots: Mapping[str, tuple[DataFrame, DataFrame]], now: dt.datetime, actor: str,
                 start_after: int) -> DataFrame:
    """Change log rows of several tables, numbered on from table to table in the
    given order. ``snapshots`` maps a table's name to its rows before and after."""
    logged = None
    for name, (before, after) in snapshots.items():
        rows = audit_changes(before, after, now, actor, start_after, changed_only=True, of=name)
        start_after += rows.count()
        logged = rows if logged is None else logged.unionByName(rows)
    return logged


def touch_modified_at(df: DataFrame, updated_keys: DataFrame, now: dt.datetime,
                      key: str = "order_id") -> DataFrame:
    """Set ``modified_at`` to ``now`` on every row whose key was updated,
    whether or not a value changed; other rows keep their stamp."""
    hits = updated_keys.select(key).distinct().withColumn("_touched", F.lit(True))
    out = df.join(hits, key, "left")
    stamped = F.when(F.col("_touched"), ntz(now)).otherwise(F.col("modified_at"))
    return out.withColumn("modified_at", stamped).drop("_touched").select(*df.columns)


def _latest_entry_per_order(log: DataFrame, key_name: str = "OrderId", key: str = "order_id") -> DataFrame:
    """Per id the entry with the highest change log id.

    The highest ids are found on two numbers per entry; only the winners'
    images are then fetched with a join. Repeated deliveries count once.
    """
    entries = log.withColumn(key, key_order_id("key_value", key_name))
    latest = entries.groupBy(key).agg(F.max("change_log_id").alias("change_log_id")).select("change_log_id")
    return entries.join(latest, "change_log_id", "left_semi").dropDuplicates(["change_log_id"]) \
        .select(key, "change_log_id", "action_type", "change_at", "new_data")


def _typed_image(json_col: str, table: str = "job_order") -> list:
    img = parse_order_image(json_col, table)
    return [img[k].cast(t).alias(c) for k, c, t in audited_fields(table)]


def replay_order_history(change_log: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """State of every logged order as of ``as_of`` (all entries when None).

    The entry with the highest log id decides: a DELETE removes the order,
    otherwise its new image gives the other ten typed fields. The order is the
    one in the entry's key, whatever id the image holds.
    """
    return _replayed(change_log, "job_order", as_of)


def _replayed(log: DataFrame, table: str, as_of: dt.datetime | None) -> DataFrame:
    key_name, key, _ = audited_fields(table)[0]
    if as_of is not None:
        log = log.filter(F.col("change_at") <= ntz(as_of))
    latest = _latest_entry_per_order(log, key_name, key).filter(F.col("action_type") != "DELETE")
    return latest.select(key, *_typed_image("new_data", table)[1:],
                         F.col("change_log_id").alias("last_change_log_id"))


def replay_table(change_log: DataFrame, table: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Like :func:`replay_order_history` for any audited table, in a log that may
    hold entries of others: they are told apart by the name of the key."""
    key_name = audited_fields(table)[0][0]
    return _replayed(change_log.filter(F.col("key_value").startswith(f"{key_name}=")), table, as_of)


def build_order_versions(change_log: DataFrame) -> DataFrame:
    """The order history as one row per version: ``order_id``, ``valid_from``
    (inclusive), ``valid_to`` (exclusive, null without end), the ten other
    fields and the ``change_log_id`` that began it.

    An entry holds from its time until any entry with a higher log id takes over, so
    late entries with lower ids never do. Neighbouring versions with equal fields are one. The
    past state at any time is then a filter (:func:`orders_as_of`), without the log.
    """
    fields = [c for _, c, _ in ORDER_AUDIT_FIELDS[1:]]
    entries = change_log.select("change_log_id", "change_at", "action_type", key_order_id("key_value").alias("order_id"), "new_data") \
        .repartition("order_id").dropDuplicates(["order_id", "change_log_id"])  # the one shuffle
    typed = entries.select("order_id", "change_log_id", "action_type", F.col("change_at").alias("valid_from"),
                           F.struct(*_typed_image("new_data")[1:]).alias("state"))
    order = Window.partitionBy("order_id")
    later = order.orderBy(F.desc("change_log_id")).rowsBetween(Window.unboundedPreceding, -1)
    held = typed.withColumn("valid_to", F.min("valid_from").over(later)) \
        .filter((F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))) & (F.col("action_type") != "DELETE"))
    in_time = order.orderBy("valid_from")
    goes_on = (F.lag("valid_to").over(in_time) == F.col("valid_from")) & F.lag("state").over(in_time).eqNullSafe(F.col("state"))
    versions = held.withColumn("_begins", (~F.coalesce(goes_on, F.lit(False))).cast("int")) \
        .withColumn("_version", F.sum("_begins").over(in_time)) \
        .groupBy("order_id", "_version").agg(
            F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.min_by(F.struct("state", "change_log_id"), "valid_from").alias("first"))
    return versions.select("order_id", "valid_from", "valid_to", *[F.col(f"first.state.{c}").alias(c) for c in fields],
                           F.col("first.change_log_id").alias("change_log_id"))


def orders_as_of(versions: DataFrame, at: dt.datetime) -> DataFrame:
    """The orders as they were at a time, from their versions."""
    return versions.filter((F.col("valid_from") <= ntz(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > ntz(at))))


def order_field_changes(change_log: DataFrame) -> DataFrame:
    """Every logged order update broken into the fields it changed, as text."""
    upd = change_log.filter(F.col("action_type") == "UPDATE").select(
        "change_log_id", "change_at", "key_value", "old_data", "new_data"
    ).dropDuplicates(["change_log_id"])
    old_n, old_v = json_raw_map("old_data")
    new_n, new_v = json_raw_map("new_data")
    maps = upd.select("change_log_id", key_order_id("key_value").alias("order_id"), "change_at",
                      old_n.alias("_on"), old_v.alias("_ov"), new_n.alias("_nn"), new_v.alias("_nv"))
    fields = F.array(*[F.struct(F.lit(k).alias("field"),
                                raw_value_of((F.col("_on"), F.col("_ov")), k).alias("old_value"),
                                raw_value_of((F.col("_nn"), F.col("_nv")), k).alias("new_value"))
                       for k, _, _ in ORDER_AUDIT_FIELDS])
    exploded = maps.select("change_log_id", "order_id", "change_at", F.inline(fields))
    return exploded.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def merge_order_changes(orders: DataFrame, change_log: DataFrame, after: dt.datetime) -> DataFrame:
    """Apply the changes logged after ``after`` to an order snapshot.

    Per order id the latest change decides: DELETE removes the order,
    INSERT or UPDATE sets the audited fields from the new image and
    ``modified_at`` to the change time, keeping the snapshot's ``created_at``
    (or the change time for a new order). One full outer join of the
    snapshot with the latest change per order; repeated or late log rows
    and a second application give the same table.
    """
    changes = _latest_entry_per_order(
        change_log.filter(F.col("change_at") > ntz(after)))
    ch = changes.select(F.col("order_id").alias("_k"), F.col("action_type").alias("_action"),
                        F.col("change_at").alias("_at"),
                        parse_order_image("new_data").alias("_img"))
    base = orders.withColumn("_k", F.col("order_id"))
    j = base.join(ch, "_k", "full_outer").filter(
        F.col("_action").isNull() | (F.col("_action") != "DELETE"))
    changed = F.col("_action").isNotNull()
    cols = []
    for k, c, t in ORDER_AUDIT_FIELDS:
        cols.append(F.when(changed, F.col(f"_img.{k}").cast(t)).otherwise(F.col(c)).alias(c))
    cols.append(F.when(F.col("order_id").isNotNull() | ~changed, F.col("created_at"))
                .otherwise(F.col("_at")).cast("timestamp_ntz").alias("created_at"))
    cols.append(F.when(changed, F.col("_at")).otherwise(F.col("modified_at"))
                .cast("timestamp_ntz").alias("modified_at"))
    return j.select(*cols).select(*TABLES["job_order"].fieldNames())


def order_status_transitions(change_log: DataFrame) -> DataFrame:
    """Monthly counts of logged order status changes, by old and new status."""
    upd = change_log.filter(F.col("action_type") == "UPDATE").select(
        "change_log_id", "change_at", "key_value", "old_data", "new_data"
    ).dropDuplicates(["change_log_id"])
    old = F.from_json("old_data", "OrderStatusId long").getField("OrderStatusId")
    new = F.from_json("new_data", "OrderStatusId long").getField("OrderStatusId")
    moved = upd.select(year_month("change_at").alias("year_month"),
                       old.try_cast("smallint").alias("from_status"),
                       new.try_cast("smallint").alias("to_status"),
                       key_order_id("key_value").alias("order_id"))
    moved = moved.filter(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moved.groupBy("year_month", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("order_id").alias("orders"))


def order_fill_lead_time(change_log: DataFrame) -> DataFrame:
    """Per month of order creation (the order's first logged INSERT): orders
    created, orders later moved to FILLED, and the total, shortest and
    longest number of days from creation to the first move to FILLED.

    Both events are reduced to one row per order with ``min`` aggregates
    (map-side combined, and unaffected by repeated log rows) before the
    join, so the log is never joined with itself row by row.
    """
    entries = change_log.select("change_log_id", "change_at", "action_type", "key_value",
                                "old_data", "new_data").withColumn("_order", key_order_id("key_value"))
    created = entries.filter(F.col("action_type") == "INSERT").groupBy("_order").agg(
        F.min(F.struct("change_log_id", "change_at")).getField("change_at").alias("_created"))
    old = F.from_json("old_data", "OrderStatusId long").getField("OrderStatusId")
    new = F.from_json("new_data", "OrderStatusId long").getField("OrderStatusId")
    filled = entries.filter((F.col("action_type") == "UPDATE") & (new == 2)
                            & ~old.eqNullSafe(F.lit(2))).groupBy("_order").agg(
        F.min(F.struct("change_log_id", "change_at")).getField("change_at").alias("_filled"))
    j = created.join(filled, "_order", "left").withColumn(
        "_days", F.datediff(F.to_date("_filled"), F.to_date("_created")))
    out = j.groupBy(F.trunc(F.to_date("_created"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders_created"),
        F.count("_filled").alias("orders_filled"),
        F.sum("_days").cast("long").alias("total_lead_days"),
        F.min("_days").alias("min_lead_days"),
        F.max("_days").alias("max_lead_days"))
    return out.select(year_month("month").alias("year_month"), "orders_created", "orders_filled",
                      "total_lead_days", "min_lead_days", "max_lead_days")
