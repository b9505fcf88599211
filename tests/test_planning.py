"""Shortlists, hour forecasts, overlap repairs and the records of persons."""

import datetime as dt
import itertools
import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from shiftledger.operators import planning
from shiftledger.operators.overlap_repair import repair_overlaps
from shiftledger.plans import privacy, upkeep
from shiftledger.schema import LEDGER_TABLES, TABLES
from shiftledger.sources.tables import Tables, load_tables

from .oracle import assert_same, run_sql

FOLDERS = ["mid_dir", "odd_dir"]
DAY = dt.date(2025, 3, 1)
THEN = dt.datetime(2025, 1, 1)


def made(spark, table, rows):
    return spark.createDataFrame(rows, {**TABLES, **LEDGER_TABLES}[table])


@pytest.mark.parametrize("folder", FOLDERS)
def test_shortlists_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(upkeep.shortlist_candidates(spark, data_dir), data_dir, upkeep.SHORTLIST_CANDIDATES_SQL)


def test_shortlists_look_further_when_the_first_are_busy(spark, mid_dir, monkeypatch):
    monkeypatch.setattr(planning, "BLOCK", 2)
    monkeypatch.setattr(planning, "WIDER", 2)
    assert assert_same(upkeep.shortlist_candidates(spark, mid_dir), mid_dir, upkeep.SHORTLIST_CANDIDATES_SQL) > 0


def best_choice(rows):
    """Most lines, then most assignments, over all sets without an overlap."""
    def fits(chosen):
        return all(a[2] < b[1] or b[2] < a[1] for a, b in itertools.combinations(chosen, 2))
    sets = (c for n in range(len(rows) + 1) for c in itertools.combinations(rows, n) if fits(c))
    return max((sum(r[3] for r in c), len(c)) for c in sets)


def test_repair_keeps_the_best_choice(spark):
    rng = random.Random(5)
    rows = defaultdict(list)
    for assignment in range(1, 281):
        start = rng.randrange(60)
        rows[assignment % 35].append((assignment, start, start + rng.randrange(12), rng.choice([0, 0, 1, 2, 5])))
    assignments = [(a, 1, e, rng.choice([1, 2]), DAY + dt.timedelta(s), DAY + dt.timedelta(last), THEN)
                   for e, own in rows.items() for a, s, last, _ in own]
    # These take no part: ended, and ending before it starts.
    others = [(900, 1, 1, 3, DAY, DAY + dt.timedelta(90), THEN), (901, 1, 1, 2, DAY + dt.timedelta(9), DAY, THEN)]
    lines = [(a * 100 + k, 1, DAY, Decimal(8), 1, 1, a, THEN) for own in rows.values() for a, _, _, n in own for k in range(n)]
    t = Tables(spark, staff_assignment=made(spark, "staff_assignment", assignments + others),
               timesheet_line=made(spark, "timesheet_line", lines + lines[:40]))
    repair = repair_overlaps(t)
    gone = {r.employee_id: r for r in repair.repaired.collect()}
    for employee, own in rows.items():
        total, count = best_choice(own)
        if count == len(own):
            assert employee not in gone
            continue
        r = gone[employee]
        assert (r.live_count, r.live_count - r.cancelled_count) == (len(own), count)
        assert r.cancelled_lines == sum(x[3] for x in own) - total == sum(x[3] for x in own if x[0] in r.cancelled_ids)
        assert r.cancelled_ids == sorted(r.cancelled_ids) and len(r.cancelled_ids) == r.cancelled_count
    cancelled = {a for r in gone.values() for a in r.cancelled_ids}
    expected = {(a, *rest[:2], 4 if a in cancelled else rest[2], *rest[3:]) for a, *rest in assignments + others}
    assert set(map(tuple, repair.assignments.collect())) == expected
    assert repair_overlaps(t.replace(staff_assignment=repair.assignments)).repaired.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_repair_of_stored_tables_leaves_no_overlap(spark, request, folder):
    t = load_tables(spark, request.getfixturevalue(folder))
    repair = repair_overlaps(t)
    assert repair.repaired.count() > 0
    assert repair.assignments.count() == t.staff_assignment.count()
    assert repair_overlaps(t.replace(staff_assignment=repair.assignments)).repaired.count() == 0


def test_forecast_beats_the_recent_average(spark, mid_dir, odd_dir):
    actual, plain = ({c: float(h) for c, h in run_sql(mid_dir, f"""
        SELECT o.client_company_id, sum(l.hours) / {months} FROM (SELECT DISTINCT * FROM timesheet_line) l
        JOIN job_order o ON o.order_id = l.order_id WHERE {when} GROUP BY 1""")[1]} for months, when in (
            (1, "work_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'"),
            (3, "work_date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30' AND l.created_at < TIMESTAMP '2025-10-01'")))
    forecast = {r.client_company_id: float(r.forecast_hours) for r in upkeep.forecast_client_hours(spark, mid_dir).collect()}
    clients = run_sql(mid_dir, "SELECT DISTINCT client_company_id FROM job_order WHERE created_at < TIMESTAMP '2025-10-01'")[1]
    assert set(forecast) == {c for c, in clients} and min(forecast.values()) >= 0

    def error(guess):
        return sum(abs(guess.get(c, 0) - actual.get(c, 0)) for c in forecast)

    assert error(forecast) <= 0.6 * error(plain)
    assert all(r.forecast_hours >= 0 for r in upkeep.forecast_client_hours(spark, odd_dir).collect())


def test_forecast_ignores_what_came_later(spark, mid_dir):
    t = load_tables(spark, mid_dir)
    month = dt.date(2025, 10, 1)
    before = t.replace(**{name: t[name].filter("created_at < '2025-10-01'") for name in ("job_order", "staff_assignment", "timesheet_line")})
    got, known = (sorted(map(tuple, planning.forecast_client_hours(x, month).collect())) for x in (t, before))
    assert got == known


@pytest.mark.parametrize("folder", FOLDERS)
def test_person_records_are_whole(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    owner = "JOIN employee e ON e.employee_id = x.employee_id JOIN person p ON p.person_id = e.person_id"
    sources = {
        "person": "SELECT person_id AS _who, * FROM person",
        "employee": "SELECT p.person_id AS _who, x.* FROM employee x JOIN person p ON p.person_id = x.person_id",
        **{n: f"SELECT p.person_id AS _who, x.* FROM {n} x {owner}" for n in ("staff_assignment", "employee_pay_rate", "timesheet")},
        "timesheet_line": f"""SELECT p.person_id AS _who, l.* FROM (SELECT DISTINCT * FROM timesheet_line) l
                              JOIN timesheet x ON x.timesheet_id = l.timesheet_id {owner}"""}

    def text(value):
        if isinstance(value, (bytes, bytearray)):
            return bytes(value).hex()
        return value.isoformat() if isinstance(value, dt.date) else value

    def stored_value(value):
        return str(value.normalize()) if isinstance(value, Decimal) else text(value)

    expected = defaultdict(lambda: defaultdict(list))
    for table, sql in sources.items():
        names, rows = run_sql(data_dir, sql)
        for who, *values in rows:
            expected[who][table].append({n: stored_value(v) for n, v in zip(names[1:], values) if v is not None})
    got = privacy.export_person_records(spark, data_dir).collect()
    assert len(got) == run_sql(data_dir, "SELECT count(*) FROM person")[1][0][0]
    for row in got:
        document = json.loads(row.document, parse_float=lambda x: str(Decimal(x).normalize()))
        assert list(document) == list(sources)
        assert [len(document[n]) for n in list(sources)[1:]] == list(row)[1:6]
        for table, records in document.items():
            for record in records:
                for column in record:
                    if column.endswith("_at"):
                        record[column] = dt.datetime.fromisoformat(record[column]).isoformat()
            assert sorted(map(repr, (sorted(r.items()) for r in records))) == \
                sorted(map(repr, (sorted(r.items()) for r in expected[row.person_id][table])))
