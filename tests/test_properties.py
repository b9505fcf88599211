"""Randomised checks of the interval join and the admission fold against brute force."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shiftledger.operators.common import interval_pairs
from shiftledger.operators.workflows import admit_assignments

BASE = dt.date(2025, 1, 1)
day = st.integers(min_value=0, max_value=120)
interval = st.tuples(st.integers(min_value=1, max_value=3), day, day)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def as_rows(items, first_id):
    return [(first_id + i, k, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=e))
            for i, (k, s, e) in enumerate(items)]


@SETTINGS
@given(left=st.lists(interval, max_size=25), right=st.lists(interval, max_size=25),
       width=st.sampled_from([1, 7, 28, 45]))
def test_interval_pairs_equal_brute_force(spark, left, right, width):
    lrows, rrows = as_rows(left, 0), as_rows(right, 1000)
    lf = spark.createDataFrame(lrows, "i long, k long, s date, e date")
    rf = spark.createDataFrame(rrows, "j long, k long, s2 date, e2 date")
    got = sorted(tuple(r) for r in interval_pairs(lf, rf, ["k"], "s", "e", "s2", "e2", width)
                 .select("i", "j").collect())
    want = sorted((i, j) for i, k, s, e in lrows for j, k2, s2, e2 in rrows
                  if k == k2 and s <= e2 and s2 <= e)
    assert got == want


def sequential(requests, live, orders, employees):
    accepted, out = [], {}
    for aid, oid, emp, s, e in sorted(requests):
        o = orders.get(oid)

        def hits(rows):
            return any(x[0] == emp and s <= x[2] and x[1] <= e for x in rows)

        if o is None:
            out[aid] = (False, "50001")
        elif s < o[0] or e > o[1]:
            out[aid] = (False, "50002")
        elif hits(live) or hits(accepted):
            out[aid] = (False, "50003")
        elif s > e or emp not in employees:
            out[aid] = (False, "constraint")
        else:
            out[aid] = (True, None)
            accepted.append((emp, s, e))
    return out


request = st.tuples(st.sampled_from([1, 2, 3]), st.integers(1, 3), day, day)


@SETTINGS
@given(reqs=st.lists(request, max_size=30), live=st.lists(st.tuples(st.integers(1, 3), day, day), max_size=5))
def test_admission_equals_sequential_model(spark, reqs, live):
    orders = {1: (BASE, BASE + dt.timedelta(days=120)), 2: (BASE + dt.timedelta(days=30),
                                                         BASE + dt.timedelta(days=60))}
    employees = {1, 2}
    rows = [(i + 1, oid, emp, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=e))
            for i, (oid, emp, s, e) in enumerate(reqs)]
    live_rows = [(emp, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=e)) for emp, s, e in live]
    req_df = spark.createDataFrame(rows, "assignment_id long, order_id long, employee_id long, "
                                         "start_date date, end_date date")
    live_df = spark.createDataFrame(live_rows, "employee_id long, start_date date, end_date date")
    order_df = spark.createDataFrame([(k, v[0], v[1]) for k, v in orders.items()],
                                     "order_id long, start_date date, end_date date")
    emp_df = spark.createDataFrame([(e,) for e in employees], "employee_id long")
    got = {r[0]: (r[1], r[2]) for r in admit_assignments(req_df, live_df, order_df, emp_df).collect()}
    assert got == sequential(rows, live_rows, orders, employees)


def brute_islands(rows):
    """Island start per request: sort hulls by start, start a new island when
    a hull begins after every earlier hull has ended (closed days)."""
    by_emp = {}
    for aid, emp, s, e in rows:
        by_emp.setdefault(emp, []).append((min(s, e), max(s, e), aid))
    out = {}
    for spans in by_emp.values():
        reach, start = None, None
        for lo, hi, aid in sorted(spans):
            if reach is None or lo > reach:
                start = lo
            reach = hi if reach is None else max(reach, hi)
            out[aid] = start
    return out


@SETTINGS
@given(reqs=st.lists(st.tuples(st.integers(1, 2), st.integers(-40, 200), st.integers(-40, 200)),
                     max_size=40))
def test_islands_equal_brute_force(spark, reqs):
    from shiftledger.operators.workflows import request_islands
    rows = [(i, emp, s, e) for i, (emp, s, e) in enumerate(reqs)]
    df = spark.createDataFrame(rows, "assignment_id long, employee_id long, s int, e int")
    got = {r["assignment_id"]: r["island"] for r in request_islands(df).collect()}
    want = brute_islands(rows)
    # Islands are named by their first position (twice the first day).
    assert got == {aid: 2 * start for aid, start in want.items()}


def test_back_to_back_requests_are_separate_islands(spark):
    from shiftledger.operators.workflows import request_islands
    rows = [(1, 7, 0, 9), (2, 7, 10, 19), (3, 7, 19, 40), (4, 7, 100, 100)]
    df = spark.createDataFrame(rows, "assignment_id long, employee_id long, s int, e int")
    got = {r["assignment_id"]: r["island"] for r in request_islands(df).collect()}
    assert got[1] != got[2] and got[2] == got[3] and got[4] not in (got[1], got[2])
