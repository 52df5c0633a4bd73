"""Connected components, and location groups linked through shared or moved equipment.

``connected_components`` alternates two rewrites of the edge list until it no longer
changes. The *large star* hangs every larger neighbour of a node on the smallest node of
its neighbourhood; the *small star* does the same for the smaller neighbours and the node
itself. Neither changes what is connected, and the graph collapses to one star per
component around its smallest node in a number of rounds that grows with the logarithm
of the longest chain, not with its length.

No pairs of nodes are formed and no neighbour list is gathered: a star is one minimum per
node, joined back to the edges. The minimum is dealt out anew before that join, which
lets Spark split the partition of a node with very many edges. Each round is written
to the checkpoint folder, so lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightwatt.functions.text import loose_key
from nightwatt.sources.scratch import ScratchTables


def _with_minimum(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with ``low``: the smallest of a and its neighbours b."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(low.repartition("a", "low"), "a")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_with_minimum(both).where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` must point from the larger to the smaller node (a > b)."""
    hung = _with_minimum(edges)
    return (hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a != b").distinct())


def _fingerprint(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """(node, component) for every node of ``edges``, whose two columns name linked nodes.

    ``component`` is the smallest node that can be reached, itself included. Repeated
    edges and self-links are allowed; rows with a NULL end are ignored. An empty input
    gives an empty result.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull())
    alone = pairs.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    current = scratch.keep(pairs.where("a != b").distinct())
    seen = _fingerprint(current)
    while seen[0]:
        current = scratch.keep(_small_star(scratch.keep(_large_star(current))))
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    linked = members.unionByName(roots)
    return linked.unionByName(alone.distinct().join(linked, "node", "left_anti"))


def location_links(raw_connections: DataFrame) -> DataFrame:
    """Distinct (location key, equipment key) links of the connection rows."""
    return (raw_connections
            .select(loose_key("location_id").alias("loc"), loose_key("equipment_id").alias("eq"))
            .where(F.col("loc").isNotNull() & F.col("eq").isNotNull())
            .distinct())


def linked_location_groups(raw_connections: DataFrame) -> DataFrame:
    """One row per location key: its group id (smallest location key of the group),
    and the number of location and equipment keys in the group.

    Locations that share an equipment are linked through the smallest location of that
    equipment, so equipment at n locations gives n - 1 links.
    """
    scratch = ScratchTables(raw_connections.sparkSession, "location-groups")
    links = scratch.keep(location_links(raw_connections))
    first = links.groupBy("eq").agg(F.min("loc").alias("first_loc"))
    labels = scratch.keep(connected_components(links.join(first, "eq").select("loc", "first_loc"), scratch))
    # each equipment belongs to the group of its smallest location; both counts are one
    # small table, read back so that the join can split the partition of a large group
    sizes = scratch.keep(
        labels.select("component", F.lit(1).alias("is_loc"), F.lit(0).alias("is_eq"))
        .unionByName(first.join(labels, first["first_loc"] == labels["node"])
                     .select("component", F.lit(0).alias("is_loc"), F.lit(1).alias("is_eq")))
        .groupBy("component").agg(F.sum("is_loc").alias("group_locations"), F.sum("is_eq").alias("group_equipment")))
    result = scratch.keep(labels.join(sizes, "component").select(
        F.col("node").alias("location_key"), F.col("component").alias("group_id"), "group_locations", "group_equipment"))
    scratch.discard(keep=1)
    return result
