"""The first overlapping pairs, and who has any, against a comparison of all pairs."""

import datetime as dt
import random

from shiftledger.operators.quality import employees_with_overlaps, overlapping_assignments
from shiftledger.sources.tables import load_tables

from .oracle import rows_of_spark


def test_employees_with_overlaps(spark):
    rng, day = random.Random(4), dt.date(2025, 1, 1)
    rows = []
    for i in range(900):
        start = rng.randrange(400)
        end = start + rng.choice([0, 0, 3, 20, -1, -15])
        rows.append((rng.randrange(250), i if rng.random() < 0.9 else i - 1, day + dt.timedelta(start), day + dt.timedelta(end)))
    rows += rows[:30] + [(999, 5000, None, day), (999, 5001, day, None)]
    expected = {a[0] for a in rows for b in rows if a[0] == b[0] and a[1] != b[1] and None not in a + b and a[2] <= b[3] and b[2] <= a[3]}
    live = spark.createDataFrame(rows, "employee_id long, assignment_id long, start_date date, end_date date")
    found = [r[0] for r in employees_with_overlaps(live).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_first_pairs_are_those_of_the_whole_list(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        t = load_tables(spark, d)
        whole = rows_of_spark(overlapping_assignments(t, None))
        for n in (1, 50):
            assert rows_of_spark(overlapping_assignments(t, n)) == whole[:n]
