"""Privacy: masking contact data, hashing identifiers, replacing expired
personal data with stand-ins, reproducible sampling and retention reports."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import mask_email, mask_phone, md5_index, pad_at_least, sha256_utf16le
from ..schema import LEDGER_TABLES, TABLES
from ..sources.tables import Tables
from .common import lines_with_timesheet

# Stand-in given names and family names for replaced personal data, in pool order.
GIVEN_NAMES = ("Zodor", "Mirka", "Kelin", "Ravenna", "Dábor", "Tizső", "Velta", "Gálin", "Nódor",
               "Péla", "Szaró", "Csekó", "Gyudett", "Őrka", "Ülenke", "Aramér", "Elinelle",
               "Orikó", "Zsóla", "Bérián")
FAMILY_NAMES = ("Karányi", "Velesi", "Toródi", "Méánd", "Szőovits", "Bákai", "Holnár", "Rudös",
                "Fenely", "Zuári", "Lőffy", "Nyényi", "Greorgó", "Pálesi", "Dobányi", "Ecsódi",
                "Űránd", "Tüskai", "Karffy", "Velényi")


def mask_persons(persons: DataFrame, unmask: bool = False) -> DataFrame:
    """Persons with email and phone masked and every other column unchanged.

    ``unmask`` is the policy for readers cleared to see contact data: they
    get the rows as stored.
    """
    if unmask:
        return persons
    return persons.withColumns({"email": mask_email("email"), "phone": mask_phone("phone")})


def hash_identifiers(df: DataFrame, columns: dict[str, str], max_bytes: int | None = None,
                     salt: str | None = None) -> DataFrame:
    """Replace raw identifier columns by SHA-256 digests of their UTF-16LE text.

    ``columns`` maps each raw column to the digest column that replaces it;
    the raw column is dropped. Without ``salt`` equal identifiers give equal
    digests everywhere, and short identifiers can be found by trying them
    all: this is pseudonymisation, not anonymisation. A secret ``salt`` is
    put in front of the text before hashing. ``max_bytes`` limits how much of
    the text counts; by default all of it does.
    """
    out = df
    for raw, digest in columns.items():
        text = F.col(raw) if salt is None else F.concat(F.lit(salt), F.col(raw))
        out = out.withColumn(digest, sha256_utf16le(text, max_bytes))
        if raw != digest:
            out = out.drop(raw)
    return out


def _pick(pool: tuple[str, ...], index: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(x) for x in pool]), (index % len(pool)).cast("int") + 1)


def stand_in_columns(seed: int, as_of: dt.date, key: str = "person_id") -> dict[str, F.Column]:
    """Deterministic stand-in values of the personal-data columns.

    Indexes into the name pools come from MD5 of the seed, the key and a
    field tag, so every run with the same seed gives the same stand-ins.
    """
    given = _pick(GIVEN_NAMES, md5_index(seed, key, ":g"))
    family = _pick(FAMILY_NAMES, md5_index(seed, key, ":f"))
    phone = F.concat(F.lit("+36"), pad_at_least(md5_index(seed, key, ":p") % 1000000000, 9))
    return {
        "given_name": given, "family_name": family,
        "email": F.concat(F.lower(given), F.lit("."), F.lower(family), F.col(key).cast("string"),
                          F.lit("@example.invalid")),
        "phone": phone, "is_demo_data": F.lit(True), "consent_to_contact": F.lit(False),
        "data_retention_until": F.lit(as_of + dt.timedelta(days=365)),
    }


def synthesize_persons(persons: DataFrame, seed: int, as_of: dt.date,
                       key: str = "person_id") -> DataFrame:
    """The given persons with their personal data replaced by stand-ins."""
    return persons.withColumns(stand_in_columns(seed, as_of, key))


def replace_expired_persons(persons: DataFrame, seed: int, as_of: dt.date) -> DataFrame:
    """The person table with the rows past their retention date replaced by
    stand-ins; a NULL retention date is never due."""
    due = F.coalesce(F.col("data_retention_until") < F.lit(as_of), F.lit(False))
    replaced = {c: F.when(due, v).otherwise(F.col(c)) for c, v in stand_in_columns(seed, as_of).items()}
    return persons.withColumns(replaced)


def sample_per_group(df: DataFrame, group: str, key: str, seed: int,
                     columns: list[str] | None = None) -> DataFrame:
    """One reproducible pseudo-random row per group: the row with the smallest
    MD5 of ``'<seed>:' + key``. ``min_by`` combines on the map side, so a hot
    group never gathers its rows in one place."""
    columns = columns or [c for c in df.columns if c != group]
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    picked = df.groupBy(group).agg(F.min_by(F.struct(*columns), h).alias("_pick"))
    return picked.select(group, *[F.col(f"_pick.{c}").alias(c) for c in columns])


def retention_due_persons(persons: DataFrame, employees: DataFrame, as_of: dt.date) -> DataFrame:
    """Persons past their retention date with the number of employee rows still pointing to them."""
    due = persons.filter(F.col("data_retention_until") < F.lit(as_of)).select(
        "person_id", "data_retention_until", "consent_to_contact")
    counts = employees.join(due.select("person_id"), "person_id", "left_semi") \
        .groupBy("person_id").agg(F.count(F.lit(1)).alias("employee_rows"))
    return due.join(counts, "person_id", "left").withColumn(
        "employee_rows", F.coalesce(F.col("employee_rows"), F.lit(0)).cast("long"))


# Tables that hold a person's records.
PERSONAL_TABLES = ("person", "employee", "staff_assignment", "employee_pay_rate", "timesheet", "timesheet_line")


def _record_json(table: str) -> Column:
    """A row as JSON: stored values, ISO dates, digests in hexadecimal; nulls are left out."""
    fields = {**TABLES, **LEDGER_TABLES}[table].fields
    values = [F.lower(F.hex(f.name)).alias(f.name) if f.dataType.typeName() == "binary" else F.col(f.name) for f in fields]
    return F.to_json(F.struct(*values), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"})


def person_records(t: Tables) -> DataFrame:
    """Everything stored about each person, as one JSON ``document`` with an array per table.

    Every record becomes JSON where it is read, so only its text and its person
    travel. Timesheet lines delivered twice count once, and records that lead to
    no person are left out. A document is one value, which Spark limits to 2 GB.
    """
    def records(table: str, rows: DataFrame) -> DataFrame:
        return rows.select("_person", F.lit(table).alias("table"), F.col("record"))

    def of_employees(table: str) -> DataFrame:
        return t[table].select("employee_id", _record_json(table).alias("record")).join(owners, "employee_id")

    owners = t.employee.filter("person_id is not null").select("employee_id", F.col("person_id").alias("_person"))
    lines = t.timesheet_line.select("timesheet_line_id", "timesheet_id", _record_json("timesheet_line").alias("record"))
    parts = [records("employee", t.employee.select(F.col("person_id").alias("_person"), _record_json("employee").alias("record"))),
             *(records(name, of_employees(name)) for name in ("staff_assignment", "employee_pay_rate", "timesheet")),
             records("timesheet_line", lines_with_timesheet(lines, t.timesheet, ["record"]).join(owners, "employee_id"))]
    together = reduce(DataFrame.unionByName, parts).groupBy("_person").agg(
        *(F.collect_list(F.when(F.col("table") == name, F.col("record"))).alias(f"_{name}") for name in PERSONAL_TABLES[1:]))
    people = t.person.select("person_id", F.array(_record_json("person")).alias("_person_row")) \
        .join(together, F.col("person_id") == F.col("_person"), "left")
    found = {name: F.coalesce(f"_{name}", F.array().cast("array<string>")) for name in PERSONAL_TABLES[1:]}
    arrays = [F.concat(F.lit(f'"{name}":['), F.array_join(rows, ","), F.lit("]"))
              for name, rows in {"person": F.col("_person_row"), **found}.items()]
    counts = {"employees": "employee", "assignments": "staff_assignment", "pay_rates": "employee_pay_rate",
              "timesheets": "timesheet", "timesheet_lines": "timesheet_line"}
    return people.select("person_id", *(F.size(found[name]).cast("long").alias(column) for column, name in counts.items()),
                         F.concat(F.lit("{"), F.concat_ws(",", *arrays), F.lit("}")).alias("document"))
