"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shiftledger.llm.graph import components
from shiftledger.llm.near_duplicates import links_within, near_duplicate_groups, near_links, text_fingerprint


def brute_force(values, near):
    """Smallest member reachable from each value."""
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {v: find(v) for v in values}


def close(bits):
    return lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= bits


def clustered_prints(seed, n, spread):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = {0, -1}
    for _ in range(n):
        v = rng.choice(centres)
        for _ in range(rng.randrange(spread)):
            v ^= 1 << rng.randrange(64)
        values.add(v - (1 << 64) if v >> 63 else v)
    return sorted(values)


def test_fingerprint_is_the_majority_of_shingle_hash_bits():
    text = "One  two\tTHREE four five two"
    words = ["one", "two", "three", "four five", "two"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert text_fingerprint(text) % (1 << 64) == expected
    assert text_fingerprint("One two") % (1 << 64) == xxhash.xxh64_intdigest("one two", 42)
    assert text_fingerprint(None) == text_fingerprint(" \n") == 0


@pytest.mark.parametrize("bits, block", [(3, 50_000), (3, 20), (1, 50_000), (5, 50_000)])
def test_links_connect_what_a_comparison_of_all_pairs_connects(spark, bits, block):
    values = clustered_prints(bits, 400, 2 * bits + 2)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r["node"]: r["component"] for r in components(near_links(prints, bits, block)).collect()}
    assert {v: found.get(v, v) for v in values} == brute_force(values, close(bits))


def test_many_members_of_one_key_yield_few_links():
    prints = np.array([1 << i | 1 << j for i in range(60) for j in range(i)], np.int64)
    links = links_within(np.zeros(len(prints), np.int64), prints, 4)
    assert len(links) == len(prints) - 1


def test_long_chains_end_in_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = components(chain.union(spark.createDataFrame([(1000, 1001), (1001, 1000)], "a long, b long"))).collect()
    assert {r["node"]: r["component"] for r in rows} == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}
    assert len(rows) == 303


def test_groups_of_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, base), (3, base.upper()), (3, base.upper()), (9, base + " end"), (7, None), (2, ""), (None, base),
            (None, "alone"), (8, "x " * 100_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, fingerprint int")
    got = sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in near_duplicate_groups(docs).collect())
    assert [(i, c) for i, c in got if i > 0] == [(2, 2), (3, 3), (3, 3), (5, 3), (7, 2), (8, 8), (9, 3)]
    assert {c for i, c in got if i < 0} == {3, -1}
    assert near_duplicate_groups(docs.limit(0)).count() == 0
