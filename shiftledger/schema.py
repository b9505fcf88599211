"""Declared schemas, code lists, defaults and rules of the staffing tables.

Everything the jobs need to know about the data model is declared here once,
as data, so that validation, loading and auditing stay generic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

L, I, S, STR = T.LongType(), T.IntegerType(), T.ShortType(), T.StringType()
B, D, TS, BIN = T.BooleanType(), T.DateType(), T.TimestampNTZType(), T.BinaryType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Column types of the twelve stored tables, in stored column order.
TABLES: dict[str, T.StructType] = {
    "job_role": _struct(("job_role_id", L), ("code", STR), ("name_hu", STR), ("name_en", STR),
                        ("is_active", B)),
    "client_company": _struct(("client_company_id", L), ("name", STR), ("tax_number_hash", BIN),
                              ("is_active", B), ("created_at", TS)),
    "client_site": _struct(("client_site_id", L), ("client_company_id", L), ("site_name", STR),
                           ("city", STR), ("address_line", STR), ("is_active", B)),
    "person": _struct(("person_id", L), ("given_name", STR), ("family_name", STR), ("email", STR),
                      ("phone", STR), ("is_demo_data", B), ("consent_to_contact", B),
                      ("data_retention_until", D), ("created_at", TS), ("modified_at", TS)),
    "employee": _struct(("employee_id", L), ("person_id", L), ("employee_number", STR),
                        ("employee_status_id", S), ("start_date", D), ("end_date", D),
                        ("government_id_hash", BIN), ("created_at", TS)),
    "job_order": _struct(("order_id", L), ("order_number", STR), ("client_company_id", L),
                         ("client_site_id", L), ("job_role_id", L), ("order_status_id", S),
                         ("headcount_requested", I), ("start_date", D), ("end_date", D),
                         ("hourly_rate_huf", _dec(12, 2)), ("notes", STR), ("created_at", TS),
                         ("modified_at", TS)),
    "staff_assignment": _struct(("assignment_id", L), ("order_id", L), ("employee_id", L),
                                ("assignment_status_id", S), ("start_date", D), ("end_date", D),
                                ("created_at", TS)),
    "timesheet": _struct(("timesheet_id", L), ("employee_id", L), ("period_start", D),
                         ("period_end", D), ("submitted_at", TS), ("approved_at", TS),
                         ("created_at", TS)),
    "timesheet_line": _struct(("timesheet_line_id", L), ("timesheet_id", L), ("work_date", D),
                              ("hours", _dec(5, 2)), ("pay_type_id", S), ("order_id", L),
                              ("assignment_id", L), ("created_at", TS)),
    "invoice": _struct(("invoice_id", L), ("invoice_number", STR), ("client_company_id", L),
                       ("period_start", D), ("period_end", D), ("issue_date", D), ("due_date", D),
                       ("total_net_huf", _dec(14, 2)), ("created_at", TS)),
    "invoice_line": _struct(("invoice_line_id", L), ("invoice_id", L), ("order_id", L),
                            ("description", STR), ("quantity", _dec(12, 2)),
                            ("unit_price_huf", _dec(12, 2)), ("line_net_huf", _dec(24, 2))),
    "change_log": _struct(("change_log_id", L), ("change_at", TS), ("change_by", STR),
                          ("schema_name", STR), ("table_name", STR), ("action_type", STR),
                          ("key_value", STR), ("old_data", STR), ("new_data", STR)),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLES)

# Tables that other systems deliver: the bank's payments and payroll's rates.
LEDGER_TABLES: dict[str, T.StructType] = {
    "invoice_payment": _struct(("invoice_payment_id", L), ("invoice_id", L), ("paid_at", TS), ("amount_huf", _dec(14, 2))),
    "employee_pay_rate": _struct(("employee_pay_rate_id", L), ("employee_id", L), ("valid_from", D),
                                 ("hourly_pay_huf", _dec(12, 2)), ("created_at", TS)),
}

# The primary key of every table is its first column.
PRIMARY_KEY: dict[str, str] = {name: schema.fields[0].name for name, schema in TABLES.items()}

# Tables whose rows may be delivered more than once as exact copies of one key.
REPEATED_DELIVERY: tuple[str, ...] = ("timesheet_line", "change_log")

# Fixed code lists: id -> code.
EMPLOYEE_STATUS = {1: "CANDIDATE", 2: "ACTIVE", 3: "INACTIVE", 4: "EXITED"}
ORDER_STATUS = {1: "OPEN", 2: "FILLED", 3: "CLOSED", 4: "CANCELLED"}
ASSIGNMENT_STATUS = {1: "PLANNED", 2: "ACTIVE", 3: "ENDED", 4: "CANCEL"}
# Pay types: id -> (code, multiplier of the hours).
PAY_TYPE = {1: ("NORMAL", Decimal("1.000")), 2: ("NIGHT", Decimal("1.250")),
            3: ("WEEKEND", Decimal("1.500")), 4: ("HOLIDAY", Decimal("2.000"))}
# Assignment statuses that hold a person on an order (PLANNED, ACTIVE).
LIVE_ASSIGNMENT_STATUS = (1, 2)

# Columns that may be null; every other column of a table is required.
NULLABLE: dict[str, tuple[str, ...]] = {
    "client_company": ("tax_number_hash",),
    "client_site": ("address_line",),
    "person": ("email", "phone", "data_retention_until"),
    "employee": ("end_date", "government_id_hash"),
    "job_order": ("notes",),
    "timesheet": ("submitted_at", "approved_at"),
    "timesheet_line": ("order_id", "assignment_id"),
    "invoice_line": ("order_id",),
    "change_log": ("old_data", "new_data"),
}

# Declared maximum text widths, in Unicode code points.
WIDTH: dict[str, dict[str, int]] = {
    "job_role": {"code": 30, "name_hu": 120, "name_en": 120},
    "client_company": {"name": 200},
    "client_site": {"site_name": 200, "city": 100, "address_line": 200},
    "person": {"given_name": 80, "family_name": 80, "email": 254, "phone": 30},
    "employee": {"employee_number": 20},
    "job_order": {"order_number": 30, "notes": 400},
    "invoice": {"invoice_number": 30},
    "invoice_line": {"description": 200},
    "change_log": {"change_by": 128, "schema_name": 128, "table_name": 128, "action_type": 10,
                   "key_value": 200},
}

# Small-integer code columns and the range of the declared one-byte type.
TINYINT_RANGE = (0, 255)
TINYINT_COLUMNS: dict[str, tuple[str, ...]] = {
    "employee": ("employee_status_id",),
    "job_order": ("order_status_id",),
    "staff_assignment": ("assignment_status_id",),
    "timesheet_line": ("pay_type_id",),
}

# Unique keys besides the primary key: rule name -> columns (text compared case-blind).
UNIQUE_KEYS: dict[str, dict[str, tuple[str, ...]]] = {
    "job_role": {"code": ("code",)},
    "employee": {"person_id": ("person_id",), "employee_number": ("employee_number",)},
    "client_company": {"name": ("name",)},
    "client_site": {"client_company_id+site_name": ("client_company_id", "site_name")},
    "job_order": {"order_number": ("order_number",)},
    "invoice": {"invoice_number": ("invoice_number",)},
}

# Foreign keys: (child table, child column, parent table or None for a code list,
# parent key column, or the code list's ids).
FOREIGN_KEYS: tuple[tuple[str, str, str | None, object], ...] = (
    ("employee", "person_id", "person", "person_id"),
    ("employee", "employee_status_id", None, tuple(EMPLOYEE_STATUS)),
    ("client_site", "client_company_id", "client_company", "client_company_id"),
    ("job_order", "client_company_id", "client_company", "client_company_id"),
    ("job_order", "client_site_id", "client_site", "client_site_id"),
    ("job_order", "job_role_id", "job_role", "job_role_id"),
    ("job_order", "order_status_id", None, tuple(ORDER_STATUS)),
    ("staff_assignment", "order_id", "job_order", "order_id"),
    ("staff_assignment", "employee_id", "employee", "employee_id"),
    ("staff_assignment", "assignment_status_id", None, tuple(ASSIGNMENT_STATUS)),
    ("timesheet", "employee_id", "employee", "employee_id"),
    ("timesheet_line", "timesheet_id", "timesheet", "timesheet_id"),
    ("timesheet_line", "pay_type_id", None, tuple(PAY_TYPE)),
    ("timesheet_line", "order_id", "job_order", "order_id"),
    ("timesheet_line", "assignment_id", "staff_assignment", "assignment_id"),
    ("invoice", "client_company_id", "client_company", "client_company_id"),
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "order_id", "job_order", "order_id"),
)

# Row checks: (table, rule name, SQL predicate). A row fails only when the
# predicate is FALSE; an unknown (NULL) result passes.
ROW_RULES: tuple[tuple[str, str, str], ...] = (
    ("employee", "employee_dates", "end_date IS NULL OR start_date <= end_date"),
    ("job_order", "order_headcount", "headcount_requested > 0 AND headcount_requested <= 10000"),
    ("job_order", "order_dates", "start_date <= end_date"),
    ("job_order", "order_rate", "hourly_rate_huf >= 0"),
    ("staff_assignment", "assignment_dates", "start_date <= end_date"),
    ("timesheet", "timesheet_period", "period_start <= period_end"),
    ("timesheet_line", "line_hours", "hours > 0 AND hours <= 24"),
    ("invoice", "invoice_period", "period_start <= period_end"),
    ("invoice", "invoice_due", "issue_date <= due_date"),
    ("invoice_line", "line_quantity", "quantity > 0"),
    ("invoice_line", "line_price", "unit_price_huf >= 0"),
)

# Insert defaults of omitted columns: column -> SQL expression, where ``now`` and
# ``actor`` are bound by the caller.
DEFAULTS: dict[str, dict[str, str]] = {
    "job_role": {"is_active": "true"},
    "person": {"is_demo_data": "true", "consent_to_contact": "false", "created_at": "now",
               "modified_at": "now"},
    "employee": {"created_at": "now"},
    "client_company": {"is_active": "true", "created_at": "now"},
    "client_site": {"is_active": "true"},
    "job_order": {"created_at": "now", "modified_at": "now"},
    "staff_assignment": {"created_at": "now"},
    "timesheet": {"created_at": "now"},
    "timesheet_line": {"created_at": "now"},
    "invoice": {"total_net_huf": "0", "created_at": "now"},
    "change_log": {"change_at": "now", "change_by": "actor"},
}

# How the change log names the audited tables: table -> (schema name, table name).
AUDITED_TABLES: dict[str, tuple[str, str]] = {
    "job_order": ("ops", "Order"),
    "staff_assignment": ("ops", "Assignment"),
    "person": ("core", "Person"),
}


def audited_fields(table: str) -> tuple[tuple[str, str, T.DataType], ...]:
    """What a row's logged image holds, in table order: JSON key, column, type.
    The columns that only record when a row was written are left out."""
    return tuple(("".join(part.capitalize() for part in f.name.split("_")), f.name, f.dataType)
                 for f in TABLES[table] if f.name not in ("created_at", "modified_at"))


ORDER_AUDIT_FIELDS = audited_fields("job_order")
