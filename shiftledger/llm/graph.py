"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.output import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of one
    type, in any order and with repeats); the component is its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest neighbour, until only stars around the smallest nodes are
    left. That takes about log² rounds for long chains and few for dense
    groups. Smallest neighbours come from aggregates and joins, so no task ever
    holds the whole neighbourhood of a node.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .filter("u > v").distinct(), "links")
    before = None
    while True:
        state = tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())
        if state in (before, (0, None)):
            break
        before = state
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = stored(small.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(least.select("u", "m")).distinct(), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
