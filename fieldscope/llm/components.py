"""Connected components of a large graph, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.sources.sinks import materialize


def _content(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge list with the smallest node it reaches.

    ``edges`` has the columns ``a`` and ``b``; the result has ``node`` and
    ``component``, one row for each node with an edge to another node. No edges
    give no rows; repeated edges and edges from a node to itself change nothing.

    Each step links every node's larger neighbours, and then its smaller ones,
    to the smallest node beside them. Paths shrink by at least half, so even
    long chains end after a few steps. A node's neighbours are aggregated,
    never listed, so a node may have any number of them.
    """
    links = materialize(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    )
    before = _content(links)
    while before[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        outer = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = outer.groupBy("u").agg(F.min("v").alias("low"))
        inner = outer.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = materialize(inner.union(lowest).distinct())
        after = _content(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
