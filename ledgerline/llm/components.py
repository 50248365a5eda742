"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.lineage import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on the smallest node they have in common.

    ``larger`` moves each node's larger neighbours; otherwise its smaller ones and itself.
    The smallest neighbour comes from an aggregate and a join, so a node with very many
    links isn't gathered in one place.
    """
    both = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = both.join(lowest, "a")
    if larger:
        moved = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = (joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(lowest.select("a", F.col("m").alias("b"))))
    return moved.filter(F.col("a") > F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a``, ``b``) that isn't the smallest of its component.

    ``root`` is that smallest node. Alternates between moving larger and smaller
    neighbours until every component is one star; each step is a written table, so no
    lineage builds up. Links of a node to itself don't matter.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    current = materialize(edges.filter(F.col("a") != F.col("b")).select(high.alias("a"), low.alias("b")).distinct(),
                          "components")
    mark = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    before = mark(current)
    while before[0]:
        current = materialize(_star(_star(current, larger=True), larger=False), "components")
        after = mark(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
