"""Groups of vectors around centroids, computed in whole numbers.

Vectors are rounded down to integers once. Few different integers occur in a
dimension, so each round tabulates the squared difference between every such
integer and every centroid. The distances of a vector are then sums of table
entries. All results are exact, so they don't depend on how Spark splits the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_VALUE = 1 << 27  # keeps the squared distance of 64 dimensions within 64 bits
TABLE_ROWS = 4096


def to_integers(vectors: DataFrame, dims: int, scale: int = 256) -> DataFrame:
    """``vec_id, values`` with every component ``x`` as ``floor(scale * x)``.

    Vectors that are null, have another number of components than ``dims``, or
    hold a null or non-finite one are left out. Integers beyond ±2^27 count as
    that bound. Repeated rows stay repeated; other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def integer(x):
        scaled = F.floor(x.cast("double") * scale)
        return F.greatest(F.least(scaled, F.lit(MAX_VALUE)), F.lit(-MAX_VALUE)).cast("int")

    return vectors.filter((F.size("embedding") == dims) & finite) \
        .select("vec_id", F.transform("embedding", integer).alias("values"))


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row, the smaller one in ties, and
    the squared distance to it."""
    total = np.zeros((len(values), len(centroids)), np.int64)
    for dimension, middle in zip(values.T, centroids.T):
        occurring, at = np.unique(dimension, return_inverse=True)
        table = (occurring[:, None].astype(np.int64) - middle) ** 2
        total += table[at]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(values)), cluster]


def _parts(batch: pa.RecordBatch, dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, batch.num_rows, TABLE_ROWS):
        part = batch.slice(start, TABLE_ROWS)
        yield part, part.column("values").flatten().to_numpy().reshape(-1, dims)


def first_centroids(integers: DataFrame, k: int, seed: str) -> np.ndarray:
    """The ``k`` vectors whose ``seed:vec_id`` has the smallest SHA-256, in that
    order: a random choice that is the same on every run. Vectors without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = integers.select(order.alias("order"), "values").orderBy(F.asc_nulls_last("order"), "values").limit(k).collect()
    return np.array([row["values"] for row in chosen], np.int64)


def improve(integers: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round: every centroid moves to the mean of its vectors, rounded down.
    A centroid without vectors stays. Tasks send one sum per centroid and dimension."""
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dims + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            for _, values in _parts(batch, dims):
                cluster, _ = nearest(values, centroids)
                for c in np.unique(cluster):
                    mine = values[cluster == c]
                    total[c, :dims] += mine.sum(0, np.int64)
                    total[c, dims] += len(mine)
        used = np.flatnonzero(total[:, dims])
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()),
                                          "sums": pa.array(total[used].tolist(), pa.list_(pa.int64()))})

    added = integers.select("values").mapInArrow(sums, "cluster int, sums array<long>") \
        .select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("total"))
    totals = {(row["cluster"], row["pos"]): int(row["total"]) for row in added.collect()}
    moved = centroids.copy()
    for c in range(k):
        if (c, dims) in totals:
            moved[c] = [totals[c, d] // totals[c, dims] for d in range(dims)]
    return moved


def fit(integers: DataFrame, k: int, rounds: int, seed: str) -> np.ndarray:
    """Centroids after ``rounds`` rounds, one per row; fewer than ``k`` if there are fewer vectors."""
    centroids = first_centroids(integers, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = improve(integers, centroids)
    return centroids


def assign(integers: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance``: the nearest centroid of every vector and
    the squared distance to it."""
    id_type = integers.schema["vec_id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, values in _parts(batch, centroids.shape[1]):
                cluster, distance = nearest(values, centroids)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return integers.mapInArrow(place, f"vec_id {id_type}, cluster int, distance long")
