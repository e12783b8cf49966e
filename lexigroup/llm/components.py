"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigroup.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates large-star and small-star steps: each node links its larger,
    then its smaller neighbours to the smallest one it knows, until every
    component is a star.  Nodes are longs; every step is written, so a lost
    executor costs one step at most.
    """
    current, mark = written(_ordered(edges), "links"), None
    while True:
        current = written(_small_star(_large_star(current)), "links")
        new = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.count_if(F.col("b") > F.col("a"))).first()
        if new == mark:
            break
        mark = new
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger to the smaller node."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    # A node's larger neighbours; the edge (a, b) has b < a, so b looks at a.
    larger = edges.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(least, "a")
    return larger.select(F.col("larger").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
