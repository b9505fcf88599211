"""Merged clients, contact data in one form, and staffing proposals."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from shiftledger.operators import upkeep as U
from shiftledger.operators.proposals import match_periods
from shiftledger.plans import upkeep
from shiftledger.sources.tables import load_tables

from .oracle import assert_same, run_sql

FOLDERS = ["mid_dir", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", ["merge_duplicate_clients", "normalize_person_contacts"])
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(upkeep, name)(spark, data_dir), data_dir, getattr(upkeep, f"{name.upper()}_SQL"))


def test_second_run_changes_nothing(spark, mid_dir):
    t = load_tables(spark, mid_dir)
    merge = U.merge_duplicate_clients(t, upkeep.NOW)
    moved = merge.merged.agg({"orders_moved": "sum"}).first()[0]
    assert moved > 0
    assert merge.audit.filter("action_type = 'UPDATE' and old_data <> new_data").count() == merge.audit.count() == moved
    assert merge.orders.filter("modified_at = '2026-01-15'").count() >= moved
    for name, df in (("client_site", merge.sites), ("job_order", merge.orders), ("invoice", merge.invoices)):
        assert df.count() == getattr(t, name).count() and df.schema.names == getattr(t, name).schema.names
    after = t.replace(client_company=merge.clients, client_site=merge.sites, job_order=merge.orders, invoice=merge.invoices)
    assert U.merge_duplicate_clients(after, upkeep.NOW).merged.count() == 0
    once = U.normalize_contacts(t.person, upkeep.NOW)
    again = U.normalize_contacts(once, dt.datetime(2027, 1, 1))
    assert again.filter("modified_at = '2027-01-01'").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_proposals_keep_the_rules_and_are_complete(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = [tuple(r) for r in upkeep.propose_assignments(spark, data_dir).collect()]
    day = dt.date(2026, 1, 15)
    orders = {o: (max(s, day), e, n) for o, s, e, n in run_sql(data_dir, """
        SELECT order_id, start_date, end_date, headcount_requested - (SELECT count(*) FROM staff_assignment a
               WHERE a.order_id = o.order_id AND assignment_status_id IN (1, 2))
        FROM job_order o WHERE order_status_id = 1 AND end_date >= start_date AND end_date >= DATE '2026-01-15'""")[1]}
    busy = defaultdict(list)
    for employee, start, end in run_sql(data_dir, """SELECT employee_id, start_date, end_date
                                                     FROM staff_assignment WHERE assignment_status_id IN (1, 2)""")[1]:
        busy[employee].append((start, end))
    active = {e for e, in run_sql(data_dir, "SELECT employee_id FROM employee WHERE employee_status_id = 2")[1]}

    def free(employee, start, end):
        return not any(s <= end and start <= e for s, e in busy[employee])

    for order, employee, start, end in got:
        assert employee in active and (start, end) == orders[order][:2] and free(employee, start, end)
        busy[employee].append((start, end))
    filled = Counter(order for order, *_ in got)
    for order, (start, end, places) in orders.items():
        assert filled[order] <= max(places, 0)
        assert filled[order] >= places or not any(free(e, start, end) for e in active)


def test_matching_is_complete_for_any_ranges():
    for seed in range(300):
        rng = random.Random(seed)

        def period(a, b):
            first = rng.randint(a, b)
            return first, rng.randint(first, b)

        periods = sorted(Counter(period(0, 9) for _ in range(rng.randint(0, 12))).items())
        # Two ranges of one stretch may overlap.
        stretches = [(tuple(sorted({period(0, 9) for _ in range(rng.choice((1, 1, 2)))})), rng.randint(1, 3)) for _ in range(rng.randint(0, 6))]
        places = [p for p, n in periods for _ in range(n)]
        people = [r for r, n in stretches for _ in range(n)]
        taken, open_places = defaultdict(list), set(range(len(places)))
        for at, n, first in match_periods(periods, stretches):
            for k in range(n):
                open_places.remove(at + k)
                taken[first + k].append(places[at + k])

        def fits(k, p):
            return any(a <= p[0] and p[1] <= b for a, b in people[k]) and not any(s <= p[1] and p[0] <= e for s, e in taken[k])

        for k, given in taken.items():
            for p in list(given):
                taken[k].remove(p)
                assert fits(k, p)
                taken[k].append(p)
        assert not any(fits(k, places[at]) for at in open_places for k in range(len(people)))
