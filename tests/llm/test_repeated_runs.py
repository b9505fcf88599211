"""Periodic runs against a search of all periods at all places."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftledger.llm import queries
from shiftledger.llm.repeated_runs import collapse, collapse_repeats, find_runs, min_length

from .conftest import key


def brute_force(words):
    """Every maximal stretch of each period that has no smaller one."""
    runs = []
    for period in range(1, len(words)):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            stretch = words[at:end + period]
            if len(stretch) >= min_length(period) and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                runs.append((at, len(stretch), period))
            at = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def periodic_text(rng, alphabet):
    """Random words with stretches that repeat, some of them nested."""
    words = []
    while len(words) < rng.randrange(20, 300):
        block = [rng.randrange(alphabet) for _ in range(rng.randrange(1, 25))]
        if rng.random() < 0.3:
            block = block * 4 + [rng.randrange(alphabet)]
        repeats = rng.choice([1, 1, 2, 3, 4, 5, 9])
        words += (block * repeats)[:len(block) * repeats + rng.randrange(-2, 3)]
    return words


@pytest.mark.parametrize("alphabet", [1, 2, 3, 50])
def test_all_runs_are_found(alphabet):
    rng = random.Random(alphabet)
    for _ in range(60):
        words = periodic_text(rng, alphabet)
        assert find_runs(np.array(words)) == brute_force(words)


def test_only_the_first_period_stays():
    assert collapse(b"so  a b\ta b a b a b a end") == ([(1, 9, 2)], b"so a b end")
    assert collapse(b"A a A a A a A") == ([], b"A a A a A a A")
    assert collapse("x y ".encode() * 6) == ([(0, 6, 1)], "x y".encode())
    assert collapse(None) == collapse(b" \n") == ([], b"")
    assert collapse(b"on and on " * 400_000) == ([(0, 1_200_000, 3)], b"on and on")


def test_every_row_of_odd_tables(spark, odd_texts):
    texts = sorted(odd_texts.select("doc_id", "text").collect(), key=lambda r: (key(r[0]), key(r[1])))
    found = collapse_repeats(odd_texts)
    rows = found.withColumn("runs", F.transform("runs", lambda run: F.array(run["start"], run["length"], run["period"]))).collect()
    expected = [(i, *collapse(None if t is None else t.encode())) for i, t in texts]
    assert sorted(((r[0], tuple(map(tuple, r[1])), r[2]) for r in rows), key=lambda r: (key(r[0]), r[1:])) == \
        sorted(((i, tuple(runs), text.decode()) for i, runs, text in expected), key=lambda r: (key(r[0]), r[1:]))
    assert collapse_repeats(odd_texts.limit(0)).count() == 0


def test_summary_names_the_run_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "q " + "a b c " * 4 + "d " * 6 + "e " * 6), (2, "plain text"), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in queries.repeats_of_documents(docs).collect()}
    assert tuple(got[1])[1:6] == (3, 13, 6, 1, 6000)
    assert tuple(got[2])[1:6] == tuple(got[3])[1:6] == (0, None, None, None, None)
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert (got[2]["runs_sha256"], got[3]["collapsed_sha256"]) == (empty, empty)
