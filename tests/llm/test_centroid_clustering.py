"""Clusters against a plain computation in Python's unbounded integers."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from shiftledger.llm import queries
from shiftledger.llm.centroid_clustering import assign, fit, to_integers

from .conftest import key


def plain(rows, k, rounds, seed):
    """``(vec_id, cluster, distance)`` of all rows, and the centroids."""
    values = [[math.floor(256 * x) for x in v] for _, v in rows]
    def order(i):
        vec_id = rows[i][0]
        return (vec_id is None, vec_id is not None and hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest(), values[i])
    centroids = [values[i] for i in sorted(range(len(rows)), key=order)[:k]]

    def place():
        return [min((sum((x - c) ** 2 for x, c in zip(v, centre)), n) for n, centre in enumerate(centroids)) for v in values]

    for _ in range(rounds):
        placed = place()
        for n in range(len(centroids)):
            mine = [v for v, (_, c) in zip(values, placed) if c == n]
            if mine:
                centroids[n] = [sum(column) // len(mine) for column in zip(*mine)]
    return [(i, c, d) for (i, _), (d, c) in zip(rows, place())], centroids


def test_same_clusters_as_a_plain_computation(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=6) * 0.3 + i % 4]) for i in range(400)]
    rows += [rows[0], rows[0], (None, [0.0] * 6), (1000, [-0.001, 3000.0, 0.0, 0.0, 1.0, -1.0])]
    odd = [(1, None), (2, [1.0]), (3, [None] * 6), (4, [float("nan")] * 6), (5, [float("-inf")] * 6), (6, [])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<float>, values string")
    integers = to_integers(vectors, 6)
    centroids = fit(integers.repartition(5), 9, 3, "s")
    expected, expected_centroids = plain(rows, 9, 3, "s")
    assert centroids.tolist() == expected_centroids
    assert sorted(map(tuple, assign(integers, centroids).collect()), key=lambda r: key(r[0])) == sorted(expected, key=lambda r: key(r[0]))


def test_extreme_values_stay_in_range(spark):
    vectors = spark.createDataFrame([(1, [3e38] * 64), (2, [-3e38] * 64)], "vec_id long, embedding array<float>")
    integers = to_integers(vectors, 64)
    assert {r["distance"] for r in assign(integers, fit(integers, 1, 0, "s")).collect()} == {0, 64 * 2 ** 56}


def test_query_sums_distances(spark, odd_dir):
    rows = queries.clustered_vectors(spark, odd_dir).collect()
    usable = spark.read.parquet(f"{odd_dir}/embeddings.parquet").filter(F.size("embedding") == 64)
    assert len(rows) == usable.count()
    assert {r["inertia"] for r in rows} == {sum(r["distance"] for r in rows)}
    assert {(r["cluster"], r["cluster_inertia"]) for r in rows} == {
        (c, sum(r["distance"] for r in rows if r["cluster"] == c)) for c in {r["cluster"] for r in rows}}


def test_empty_table(spark, odd_dir, scratch):
    spark.read.parquet(f"{odd_dir}/embeddings.parquet").limit(0).write.parquet(f"{scratch}/embeddings.parquet")
    empty = queries.clustered_vectors(spark, scratch)
    assert empty.count() == 0
    assert empty.schema.simpleString() == queries.clustered_vectors(spark, odd_dir).schema.simpleString()
