"""Connected components of a link table, in a number of rounds that grows with the logarithm of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it.

    ``both_ways`` looks at all neighbours and moves the larger ones; otherwise
    only smaller neighbours are looked at, and the node itself moves too.
    """
    links = edges.union(edges.select("low", "high")).toDF("node", "near") if both_ways else edges.toDF("node", "near")
    least = links.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    near = links.join(least, "node")
    if both_ways:
        moved = near.where(F.col("near") > F.col("node")).select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        moved = (near.select(F.col("near").alias("high"), F.col("least").alias("low"))
                     .union(least.select("node", "least")))
    return moved.where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of a two-column link table; component is its smallest node.

    Alternating star contractions turn each component into a star around its
    smallest node. Each is a minimum, combined before the shuffle, and a join
    that adaptive execution can split, so a node with very many links is no
    bottleneck. Links with a null end are ignored; a link from a node to
    itself only registers the node.
    """
    a, b = links.columns
    known = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).checkpoint(eager=True)
    edges = known.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    before = None
    while True:
        edges = _star(_star(edges, both_ways=True), both_ways=False).checkpoint(eager=True)
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            break
        before = state
    nodes = known.select(F.col(a).alias("node")).union(known.select(F.col(b))).distinct()
    return (nodes.join(edges.withColumnRenamed("high", "node"), "node", "left")
                 .select("node", F.coalesce("low", "node").alias("component")))
