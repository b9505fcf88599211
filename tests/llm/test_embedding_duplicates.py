"""Linked vectors against the cosine of all pairs."""

import numpy as np
import pytest

from shiftledger.llm import queries
from shiftledger.llm.embedding_duplicates import near_duplicate_vectors

from .conftest import key
from .test_near_duplicates import brute_force

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def expected(rows, cosine):
    """``(links, smallest id reachable)`` of each row's place."""
    def usable(v):
        return v is not None and None not in v and np.isfinite(v).all() and any(v)

    def near(i, j):
        (_, a, x), (_, b, y) = rows[i], rows[j]
        if x is None or x != y or not usable(a) or not usable(b) or len(a) != len(b):
            return False
        a, b = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine

    places = list(range(len(rows)))
    root = brute_force(places, near)
    ids = {r: min((rows[i][0] for i in places if root[i] == r and rows[i][0] is not None), default=None) for r in root.values()}
    return [(rows[i][0], sum(near(i, j) for j in places if j != i), ids[root[i]]) for i in places]


def clustered(seed, n, dims=16):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dims))
    vectors = [(centres[rng.integers(5)] + rng.normal(size=dims) * rng.choice([0.05, 0.25, 0.3])) * rng.choice([1e-3, 1, 50]) for _ in range(n)]
    rows = [(i, [float(np.float32(x)) for x in v], int(rng.integers(2))) for i, v in enumerate(vectors)]
    return rows + [(n + i, rows[i % 7][1], rows[i % 7][2]) for i in range(20)]


@pytest.mark.parametrize("block", [200_000, 40])
def test_links_are_those_of_a_full_comparison(spark, block):
    rows = clustered(block, 260)
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, [float("nan")] * 16, 1),
           (905, [float("inf")] * 16, 1), (906, rows[0][1], None), (907, rows[0][1][:8], rows[0][2]), (None, rows[0][1], rows[0][2]),
           (3, rows[3][1], rows[3][2]), (908, [3e38] * 16, 1), (909, [1e-40] * 16, 1)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    got = [tuple(r) for r in near_duplicate_vectors(vectors, 0.93, block).collect()]
    assert sorted(got, key=lambda r: (key(r[0]), r)) == sorted(expected(rows + odd, 0.93), key=lambda r: (key(r[0]), r))


def test_tables_without_links(spark, odd_dir):
    found = queries.near_duplicate_vectors(spark, odd_dir)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert found.count() == spark.read.parquet(f"{odd_dir}/embeddings.parquet").count()
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
