"""Connected components of a graph that is only ever held as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from nacelle.llm.work import written


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges, to see whether a round changed them."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``; the component is its smallest node.

    Rounds of two steps hang every node on the smallest node it knows: first
    its larger neighbours, then its smaller ones. Chains shorten by half or
    better per round, and each round's edges are written to shared storage.
    Loops and repeated edges are harmless; edges with a null end are ignored.
    """
    edges = edges.select("src", "dst").filter("src is not null and dst is not null and src != dst")
    edges = written(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "components")
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("root"))
        larger = (both.filter("dst > src").join(least, "src")
                  .select(F.col("dst").alias("src"), F.col("root").alias("dst")).distinct())
        roots = larger.groupBy("src").agg(F.min("dst").alias("root"))
        smaller = larger.join(roots, "src").filter("dst != root").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
        edges = written(smaller.union(roots.select("src", F.col("root").alias("dst"))).distinct(), "components")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
