"""Near-duplicate vectors by exact cosine, found through products of 8-bit integers.

Only vectors of one label are compared. Each is rounded to 8-bit integers with a
bound on what the rounding changes. Tiles of integer products show which pairs
may reach the least cosine; only these are computed again in double precision,
so the links are exactly those of a full comparison.

Equal vectors are compared once, however many copies there are. A task holds at
most two blocks of vectors and returns one row per linked vector, never pairs.
The number of comparisons still grows with the square of a label's distinct vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.output import stored
from .graph import components

MIN_COSINE = 0.93
BLOCK_VECTORS = 200_000
TILE = 2048


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors in double precision, scaled to length one."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True).astype(np.float64)  # no square overflows
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


class Rounded:
    """Vectors as 8-bit integers, each with its scale and the length of its rounding error."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.codes = np.empty(vectors.shape, np.int8)
        self.scale, self.error = np.empty((2, len(vectors)))
        for at in range(0, len(vectors), TILE):
            tile = slice(at, at + TILE)
            exact = unit(vectors[tile])
            self.scale[tile] = np.abs(exact).max(1) / 127
            self.codes[tile] = np.rint(exact / self.scale[tile, None])
            self.error[tile] = np.linalg.norm(exact - self.codes[tile] * self.scale[tile, None], axis=1)

    def may_reach(self, rows: slice, other: Rounded, columns: slice, cosine: float) -> np.ndarray:
        """Which pairs can have at least this cosine, given their rounding errors.

        The cosine is at most ``product * scale * scale' + error + error' * (1 + error)``.
        """
        # 32-bit floats multiply fast and hold these integers; the slack covers their rounding.
        product = self.codes[rows].astype(np.float32) @ other.codes[columns].astype(np.float32).T
        slack = (self.codes.shape[1] + 16) * 2.0 ** -23
        left = np.column_stack([cosine - slack - self.error[rows], -1 - self.error[rows]]) / self.scale[rows, None]
        right = np.vstack([np.ones_like(other.error[columns]), other.error[columns]]) / other.scale[columns]
        return product >= left.astype(np.float32) @ right.astype(np.float32)


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of the members ``a`` and ``b``, pair by pair. ``root``
    names the smallest member of everyone's group."""
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root[:] = root[root]


def link(vectors: np.ndarray, copies: np.ndarray, split: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each one is linked with, copies included, and the
    smallest member of its group.

    The first ``split`` vectors are compared with the others; if there are no
    others, they are compared among themselves.
    """
    rounded = Rounded(vectors)
    n, count, root = len(vectors), np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    inner = split == n
    for a in range(0, split, TILE):
        rows = slice(a, min(a + TILE, split))
        for b in range(a if inner else split, n, TILE):
            columns = slice(b, b + TILE)
            possible = rounded.may_reach(rows, rounded, columns, cosine)
            if a == b:
                possible = np.triu(possible, 1)
            r, c = np.flatnonzero(possible.any(1)), np.flatnonzero(possible.any(0))
            if not len(r):
                continue
            linked = (unit(vectors[a + r]) @ unit(vectors[b + c]).T >= cosine) & possible[np.ix_(r, c)]
            r, c = a + r, b + c
            count[r] += linked @ copies[c]
            count[c] += copies[r] @ linked
            while True:
                apart = linked & (root[r][:, None] != root[c])
                rest = np.flatnonzero(apart.any(1))
                if not len(rest):
                    break
                merge(root, r[rest], c[apart[rest].argmax(1)])
    return count, root


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """``node, label, dims, one, two, copies, first_id, embedding``: each distinct
    vector of a label with a number, two hashes, the number of its rows and their smallest id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    return stored(vectors.filter(usable).groupBy("label", "embedding")
                  .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
                  .select(F.monotonically_increasing_id().alias("node"), "label", F.size("embedding").alias("dims"),
                          *hashes(), "copies", "first_id", "embedding"), "distinct-vectors")


def hashes() -> list:
    """Two independent hashes of a vector, which together stand for it in joins."""
    return [F.xxhash64("embedding").alias("one"), F.xxhash64(F.lit(1), "embedding").alias("two")]


def tile_links(nodes: DataFrame, cosine: float, block: int) -> DataFrame:
    """``node, links, root`` for every linked vector and each pair of blocks it
    has links in: their number and the smallest node of its group there."""
    large = stored(nodes.groupBy("label", "dims").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
                   .filter("blocks > 1"), "large-labels")
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = nodes.join(large, ["label", "dims"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .select("node", "copies", "embedding", "label", "dims", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")) \
        .withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")})

    def compare(table: pa.Table) -> pa.Table:
        second = table["mine"].to_numpy() != table["low"][0].as_py()
        table = table.take(np.argsort(second, kind="stable"))
        vectors = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        count, root = link(vectors, table["copies"].to_numpy(), len(table) - int(second.sum()), cosine)
        node, found = table["node"].to_numpy(), np.flatnonzero(count)
        return pa.table({"node": node[found], "links": count[found], "root": node[root[found]]})

    return dealt.groupBy("label", "dims", "low", "high").applyInArrow(compare, "node long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = MIN_COSINE, block: int = BLOCK_VECTORS) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors`` (``vec_id``,
    ``embedding``, ``label``; other columns are ignored).

    Two rows are linked if their labels and lengths are equal and their cosine is at
    least ``cosine``. ``component_id`` is the smallest id reachable by links.
    Rows without a label, and vectors that are null, empty, zero or hold a null or
    non-finite component, have no links. Repeated rows count as vectors of their own.
    """
    nodes = distinct_vectors(vectors)
    tiles = stored(tile_links(nodes, cosine, block), "vector-links")
    groups = components(tiles.select("node", "root").filter("node <> root"))
    links = tiles.groupBy("node").agg(F.sum("links").alias("links"))
    members = nodes.drop("embedding", "dims").join(links, "node", "left").filter("links > 0 or copies > 1") \
        .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = members.join(firsts, "component").select(
        "label", "one", "two", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return vectors.select("vec_id", "label", *hashes()).join(stored(linked, "linked-vectors"), ["label", "one", "two"], "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
