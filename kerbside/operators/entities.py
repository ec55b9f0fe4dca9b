"""Owner entity resolution: connected components of shared identifiers.

Owners sharing an email (ignoring case), a normalised phone, or the same
name and street belong to one entity, transitively. Instead of emitting all
pairs within a group, each owner is linked to its identifier values (a
bipartite graph, one edge per owner and identifier), and components are found in
rounds that grow with the logarithm of the longest chain. Every step is a min
aggregate, combined map-side, so a value shared by a third of all owners costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.plates import normalised_phone
from kerbside.operators.components import connected_components
from kerbside.session import scratch_root


def identifier_edges(owners: DataFrame) -> DataFrame:
    """(owner_id, node) edges, one per identifier kind an owner has."""
    email = F.concat(F.lit("e:"), F.lower(F.col("email")))
    phone = F.concat(F.lit("p:"), normalised_phone(F.col("phone")))
    name = F.concat(F.lit("n:"), F.to_json(F.struct("first_name", "last_name", "street")))
    name_ok = F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("street").isNotNull()
    nodes = F.array_compact(F.array(F.when(F.col("email").isNotNull(), email),
                                    F.when(F.col("phone").isNotNull(), phone),
                                    F.when(name_ok, name)))
    return owners.select(F.col("id").alias("owner_id"), F.explode(nodes).alias("node"))


def owner_entities(owners: DataFrame) -> DataFrame:
    """owner_id, entity_id (lowest owner id in the component) and entity_size.

    Every owner is linked to the lowest owner id that shares one of its identifiers.
    """
    scratch_root(owners.sparkSession)
    edges = identifier_edges(owners.where(F.col("id").isNotNull()))
    lowest = edges.groupBy("node").agg(F.min("owner_id").alias("lowest"))
    itself = owners.where(F.col("id").isNotNull()).select(F.col("id").alias("owner_id"), F.col("id").alias("lowest"))
    labels = connected_components(edges.join(lowest, "node").select("owner_id", "lowest").union(itself))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("entity_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("owner_id"), F.col("component").alias("entity_id"), "entity_size")
