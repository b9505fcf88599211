"""Data-quality checks and the integrity rules the source database declared.

Parquet files enforce no constraint, so every rule becomes a validation job
that returns its violations as rows. Each check reads a table once and
evaluates all of that table's rules in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import code_of
from ..schema import (ASSIGNMENT_STATUS, FOREIGN_KEYS, NULLABLE, PRIMARY_KEY, ROW_RULES, TABLES,
                      TINYINT_COLUMNS, TINYINT_RANGE, UNIQUE_KEYS, WIDTH)
from ..sources.output import stored
from ..sources.tables import Tables
from .common import interval_pairs, lines_with_timesheet, live_assignments, top_n


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def _flagged(df: DataFrame, table: str, checks: list[tuple[str, F.Column]]) -> DataFrame:
    """Rows of (table_name, rule, row_id) for every check whose condition holds."""
    key = PRIMARY_KEY[table]
    hits = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in checks]))
    return df.select(F.lit(table).alias("table_name"), F.explode(hits).alias("rule"),
                     F.col(key).cast("long").alias("row_id"))


def column_checks(table: str) -> list[tuple[str, F.Column]]:
    """Required, width and range checks of one table's declared columns."""
    checks: list[tuple[str, F.Column]] = []
    for field in TABLES[table].fields:
        if field.name not in NULLABLE.get(table, ()):
            checks.append((f"required:{field.name}", F.col(field.name).isNull()))
    for c, w in WIDTH.get(table, {}).items():
        checks.append((f"width:{c}", F.coalesce(F.length(c) > w, F.lit(False))))
    lo, hi = TINYINT_RANGE
    for c in TINYINT_COLUMNS.get(table, ()):
        checks.append((f"range:{c}", F.coalesce(~F.col(c).between(lo, hi), F.lit(False))))
    return checks


def check_columns(t: Tables, tables: Iterable[str] = tuple(TABLES)) -> DataFrame:
    """Missing required values, text over its declared width and codes outside
    their one-byte type, once per (table, rule, row id)."""
    return _union(_flagged(t[name], name, column_checks(name)) for name in tables).distinct()


def rule_checks(table: str) -> list[tuple[str, F.Column]]:
    """Row checks of one table; a check fails only when its predicate is false."""
    return [(rule, F.expr(f"coalesce(NOT ({pred}), false)"))
            for tbl, rule, pred in ROW_RULES if tbl == table]


def check_rules(t: Tables) -> DataFrame:
    """Rows that break the schema's row checks, once per (table, rule, row id)."""
    tables = list(dict.fromkeys(tbl for tbl, _, _ in ROW_RULES))
    return _union(_flagged(t[name], name, rule_checks(name)) for name in tables).distinct()


def _norm_text(c: F.Column) -> F.Column:
    return F.lower(F.rtrim(c))


def _key_parts(df: DataFrame, cols: tuple[str, ...]) -> list[F.Column]:
    """Key columns as compared: text normalised, other types as stored."""
    parts = []
    for c in cols:
        dtype = df.schema[c].dataType.simpleString()
        parts.append((_norm_text(F.col(c)) if dtype == "string" else F.col(c)).alias(f"_k{len(parts)}"))
    return parts


def check_unique(t: Tables, tables: Iterable[str] = tuple(TABLES)) -> DataFrame:
    """Primary and unique key values held by more than one row.

    Text is compared lower-cased without trailing spaces. Exact repeated rows
    count, so a row delivered twice breaks its primary key. NULL values are
    never duplicates. Rows are counted per typed key with map-side
    combining; only the duplicated keys are turned into text.
    """
    frames = []
    for name in tables:
        df = t[name]
        rules = {"pk": (PRIMARY_KEY[name],), **UNIQUE_KEYS.get(name, {})}
        for rule, cols in rules.items():
            present = F.lit(True)
            for c in cols:
                present = present & F.col(c).isNotNull()
            parts = _key_parts(df, cols)
            names = [f"_k{i}" for i in range(len(parts))]
            dup = (df.filter(present).select(*parts).groupBy(*names)
                   .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1))
            text = [F.col(n).cast("string") for n in names]
            value = text[0] if len(text) == 1 else F.concat_ws("|", *text)
            frames.append(dup.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                                     value.alias("value"), "rows"))
    return _union(frames)


def check_foreign_keys(t: Tables) -> DataFrame:
    """Child rows whose non-null reference has no parent, across the schema's
    relationships; code-list references are checked against the fixed ids.

    Orphans are rare, so the missing values are found first, among the distinct
    (column, value) pairs that each task of a scan has left, and stored. The
    rows holding them are then picked out in a second scan. The stored values
    have a known size, so they are broadcast to that scan while they are few,
    and child rows are never shuffled.
    """
    references: dict[str, list[tuple]] = {}
    for child, col, parent, ref in FOREIGN_KEYS:
        references.setdefault(child, []).append((col, parent, ref))

    def pairs(child: str) -> DataFrame:
        """The references of every row; code lists are checked right here."""
        held = [F.when(~F.col(col).isin(*ref) if parent is None else F.col(col).isNotNull(),
                       F.struct(F.lit(col).alias("column_name"), F.col(col).cast("long").alias("missing_value")))
                for col, parent, ref in references[child]]
        return t[child].select(F.lit(child).alias("table_name"),
                               F.col(PRIMARY_KEY[child]).cast("long").alias("row_id"),
                               F.explode(F.array_compact(F.array(*held))).alias("_ref")) \
            .select("table_name", "_ref.column_name", "row_id", "_ref.missing_value")

    keys = ["table_name", "column_name", "missing_value"]
    known = _union(t[parent].select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                                    F.col(ref).cast("long").alias("missing_value"))
                   for child, col, parent, ref in FOREIGN_KEYS if parent is not None)
    missing = stored(_union(pairs(child).select(*keys).distinct() for child in references)
                     .join(known, keys, "left_anti"), "missing-references")
    return _union(pairs(child).join(missing.filter(F.col("table_name") == child), keys, "left_semi")
                  .select("table_name", "column_name", "row_id", "missing_value")
                  for child in references).distinct()


def key_faults(t: Tables, unique: Iterable[str] = ()) -> DataFrame:
    """References without a parent, and repeated primary keys of the ``unique``
    tables: ``table_name, column_name, value, rows``, one row per value.

    Every table is read once. Its distinct values are counted together with the
    parents' keys, so a common value is combined before the one shuffle and no join is needed.
    """
    references: dict[str, list[str]] = {name: [PRIMARY_KEY[name]] for name in unique}
    held = []
    for child, col, parent, ref in FOREIGN_KEYS:
        if parent is not None:
            references.setdefault(child, []).append(col)
            held.append(t[parent].select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                                         F.col(ref).cast("long").alias("value"), F.lit(True).alias("is_parent")))
    for child, cols in references.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value")) for c in cols])
        held.append(t[child].select(F.explode(pairs).alias("_pair")).filter("_pair.value IS NOT NULL")
                    .select(F.lit(child).alias("table_name"), "_pair.*", F.lit(False).alias("is_parent")))
    counted = _union(held).groupBy("table_name", "column_name", "value").agg(
        F.count_if(~F.col("is_parent")).alias("rows"), F.bool_or("is_parent").alias("known"))
    is_key = F.lit(False)
    for name in unique:
        is_key = is_key | ((F.col("table_name") == name) & (F.col("column_name") == PRIMARY_KEY[name]))
    return counted.filter(F.when(is_key, F.col("rows") > 1).otherwise(~F.col("known"))).drop("known")


def with_findings(df: DataFrame, table: str, missing: DataFrame) -> DataFrame:
    """``df`` with ``findings``: the column, row and reference checks that each row fails.

    ``missing`` holds the references without a parent (:func:`key_faults`). Rows
    are judged where they are, so one without a key is judged like any other.
    """
    checks = column_checks(table) + rule_checks(table)
    for child, col, parent, ref in FOREIGN_KEYS:
        if child == table and parent is None:
            checks.append((f"fk:{col}", F.coalesce(~F.col(col).isin(*ref), F.lit(False))))
        elif child == table:
            lost = missing.filter((F.col("table_name") == table) & (F.col("column_name") == col)) \
                .select(F.col("value").alias(f"_lost_{col}"))
            df = df.join(lost, F.col(col) == F.col(f"_lost_{col}"), "left")
            checks.append((f"fk:{col}", F.col(f"_lost_{col}").isNotNull()))
    found = F.array_compact(F.array(*[F.when(failed, F.lit(rule)) for rule, failed in checks]))
    return df.select(*TABLES[table].fieldNames(), found.alias("findings"))


ORDER_REFERENCES = ("invoice_line", "staff_assignment", "timesheet_line")


def delete_restricted(t: Tables, requested: DataFrame, key: str = "order_id",
                      references: Iterable[str] = ORDER_REFERENCES) -> DataFrame:
    """Which requested orders can be deleted, and which tables block the rest.

    Each referencing table is semi-joined with the requests, so only the
    references to requested orders travel further; the blocking table names
    per order are at most the number of referencing tables.
    """
    req = requested.select(key).distinct()
    refs = _union(t[name].select(key).join(req, key, "left_semi").distinct()
                  .withColumn("_table", F.lit(name)) for name in references)
    blocked = refs.groupBy(key).agg(F.sort_array(F.collect_set("_table")).alias("blocked_by"))
    out = req.join(blocked, key, "left")
    return out.select(key, F.col("blocked_by").isNull().alias("deleted"),
                      F.coalesce(F.col("blocked_by"), F.array().cast("array<string>")).alias("blocked_by"))


def unlinked_timesheet_lines(t: Tables, n: int | None = 20) -> DataFrame:
    """Most recent lines that lack an order or an assignment link."""
    lines = t.timesheet_line.filter(F.col("order_id").isNull() | F.col("assignment_id").isNull())
    lines = lines_with_timesheet(lines, t.timesheet,
                                 ["work_date", "hours", "pay_type_id", "order_id", "assignment_id"])
    out = lines.select("timesheet_line_id", "employee_id", "work_date", "hours", "pay_type_id",
                       "order_id", "assignment_id")
    return top_n(out, n, F.col("work_date").desc(), F.col("timesheet_line_id").desc())


def _side(df: DataFrame, suffix: str, cols: list[str]) -> DataFrame:
    return df.select("employee_id", *[F.col(c).alias(f"{c}{suffix}") for c in cols])


def employees_with_overlaps(live: DataFrame) -> DataFrame:
    """Distinct ``employee_id`` of those with two assignments in ``live`` whose
    closed date ranges overlap, without building the pairs.

    In order of start, a range overlaps an earlier one if it starts no later than
    the latest end so far. That needs one sorted pass per employee. Only ranges that end
    before they start, and ids that occur twice, are compared in a join.
    """
    rows = live.select("employee_id", "assignment_id", "start_date", "end_date").distinct()
    mine = Window.partitionBy("employee_id")
    seen = rows.withColumn("_odd", (F.col("end_date") < F.col("start_date"))
                           | (F.count(F.lit(1)).over(Window.partitionBy("employee_id", "assignment_id")) > 1)) \
        .withColumn("_latest", F.max("end_date").over(mine.orderBy("start_date", "assignment_id", "end_date")
                                                      .rowsBetween(Window.unboundedPreceding, -1)))
    usual = seen.filter(~F.col("_odd") & (F.col("start_date") <= F.col("_latest"))).select("employee_id")
    cols = ["assignment_id", "start_date", "end_date"]
    odd = interval_pairs(_side(seen.filter("_odd"), "_1", cols), _side(rows, "_2", cols), ["employee_id"],
                         "start_date_1", "end_date_1", "start_date_2", "end_date_2") \
        .filter("assignment_id_1 <> assignment_id_2").select("employee_id")
    return usual.union(odd).distinct()


def overlapping_assignments(t: Tables, n: int | None = 50) -> DataFrame:
    """Pairs of one employee's live assignments whose closed date ranges overlap.

    For the first ``n`` pairs, the employees with any overlap are found first;
    each has at least one pair, so pairs are built for the first ``n`` employees only. They
    come from a bucketed interval join, so an employee with a long history is
    compared only within shared date buckets, never all pairs of the employee.
    """
    from .reports import employee_names
    cols = ["assignment_id", "order_id", "assignment_status_id", "start_date", "end_date"]
    live = live_assignments(t.staff_assignment).select("employee_id", *cols)
    names = employee_names(t)
    if n is not None:
        known = live.join(t.job_order.select("order_id"), "order_id", "left_semi")
        numbers = names.join(employees_with_overlaps(known), "employee_id", "left_semi") \
            .select("employee_number").orderBy("employee_number").limit(n).distinct()
        names = names.join(F.broadcast(numbers), "employee_number", "left_semi")
        live = live.join(names.select("employee_id"), "employee_id", "left_semi")
    pairs = interval_pairs(_side(live, "_1", cols), _side(live, "_2", cols), ["employee_id"],
                           "start_date_1", "end_date_1", "start_date_2", "end_date_2")
    pairs = pairs.filter(F.col("assignment_id_1") < F.col("assignment_id_2"))
    o1 = t.job_order.select(F.col("order_id").alias("order_id_1"), F.col("order_number").alias("order_1"))
    o2 = t.job_order.select(F.col("order_id").alias("order_id_2"), F.col("order_number").alias("order_2"))
    out = pairs.join(names, "employee_id").join(o1, "order_id_1").join(o2, "order_id_2")
    out = out.select(
        "employee_number", F.concat_ws(" ", "family_name", "given_name").alias("employee_name"),
        "assignment_id_1", F.col("start_date_1").alias("start_1"), F.col("end_date_1").alias("end_1"),
        code_of(ASSIGNMENT_STATUS, "assignment_status_id_1").alias("status_1"), "order_1",
        "assignment_id_2", F.col("start_date_2").alias("start_2"), F.col("end_date_2").alias("end_2"),
        code_of(ASSIGNMENT_STATUS, "assignment_status_id_2").alias("status_2"), "order_2")
    return top_n(out, n, "employee_number", "start_1", "start_2", "assignment_id_1",
                 "assignment_id_2")


def overlap_conflicts(changed: DataFrame, after: DataFrame) -> DataFrame:
    """Pairs (changed row, other row) of the after-image that overlap: same
    employee, different assignment, both live, closed ranges overlapping."""
    cols = ["assignment_id", "start_date", "end_date"]
    c = _side(live_assignments(changed), "_c", cols)
    o = _side(live_assignments(after), "_o", cols)
    pairs = interval_pairs(c, o, ["employee_id"], "start_date_c", "end_date_c",
                           "start_date_o", "end_date_o")
    return pairs.filter(F.col("assignment_id_c") != F.col("assignment_id_o")).select(
        F.col("assignment_id_c").alias("changed_assignment_id"),
        F.col("assignment_id_o").alias("other_assignment_id"))


def guard_assignment_overlap(batch: DataFrame, after: DataFrame) -> DataFrame:
    """All-or-nothing guard: every live batch row overlapping another live row
    of the after-image (other batch rows included), with the number of such
    rows. The batch may be written only when this is empty."""
    return overlap_conflicts(batch, after).groupBy(
        F.col("changed_assignment_id").alias("assignment_id")).agg(
        F.count(F.lit(1)).alias("conflicts"))


def reconcile_invoices(t: Tables, invoice_id: int | None = None) -> DataFrame:
    """Stored invoice totals against the sum of their stored line amounts."""
    inv = t.invoice
    lines = t.invoice_line
    if invoice_id is not None:
        inv = inv.filter(F.col("invoice_id") == invoice_id)
        lines = lines.filter(F.col("invoice_id") == invoice_id)
    sums = lines.groupBy("invoice_id").agg(F.sum("line_net_huf").alias("_sum"))
    out = inv.select("invoice_id", "invoice_number", F.col("total_net_huf").alias("stored_total")) \
        .join(sums, "invoice_id", "left")
    calc = F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(38,2)")
    return out.select("invoice_id", "invoice_number", "stored_total", calc.alias("calculated_total"),
                      (F.col("stored_total") - calc).cast("decimal(38,2)").alias("diff"))


def dedupe_timesheet_lines(lines: DataFrame) -> DataFrame:
    """One row per line id with the number of times it was delivered.

    Repeated deliveries are exact copies, so any copy is the line.
    """
    others = [c for c in TABLES["timesheet_line"].fieldNames() if c != "timesheet_line_id"]
    return lines.groupBy("timesheet_line_id").agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))
