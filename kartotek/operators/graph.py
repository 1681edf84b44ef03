"""Connected components of nodes linked through shared values.

Nodes that share a value (an address, a normalised name) form a group.  A
group of ``n`` nodes is not expanded into its ``n²`` pairs: each member is
linked to the group's smallest node, which connects the same nodes.  Groups of
one node link nothing and are dropped before any round.

The links are then contracted.  In each round every node takes the name of its
neighbour that comes first in the round's order, if that one comes before the
node itself; links between nodes of one name vanish and equal links become one.
Every other round, beginning with the first, takes the nodes' own order: a
group's smallest node comes before all others, so whole groups become one node.
The rounds between draw their order anew.  In these the expected number of nodes
falls by a constant factor, whatever the shape of the graph.  The names are
followed from the last round back to the first.

Each round's tables are stored, so that their sizes are known when the next
one is planned; one bit per round reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartotek.sources.snapshots import stored

JOB = "connected_components"


def _star_links(memberships: DataFrame) -> DataFrame:
    """``(a, b)``: the smallest node ``a`` of each group with each other node ``b``."""
    links = memberships.where(F.col("g").isNotNull())
    least = links.groupBy("g").agg(F.min("v").alias("a"), F.max("v").alias("_last")).where(F.col("a") < F.col("_last"))
    return links.join(least.select("g", "a"), "g").where(F.col("a") < F.col("v")).select("a", F.col("v").alias("b"))


def _new_names(links: DataFrame, turn: int) -> DataFrame:
    """``(v, name)`` for every linked node in one round."""

    def place(node: str) -> Column:
        return F.xxhash64(node, F.lit(turn)) if turn % 2 else F.col(node)

    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("v"), F.col("b").alias("w")), F.struct(F.col("b").alias("v"), F.col("a").alias("w")))).alias("e"))
    first = ends.select("e.v", "e.w").groupBy("v").agg(F.min_by("w", place("w")).alias("w"))
    return first.select("v", F.when(place("w") < place("v"), F.col("w")).otherwise(F.col("v")).alias("name"))


def _renamed(links: DataFrame, names: DataFrame) -> DataFrame:
    """The distinct links between the new names."""
    a, b = (names.select(F.col("v").alias(end), F.col("name").alias(f"_{end}")) for end in ("a", "b"))
    return (
        links.join(a, "a").join(b, "b").where(F.col("_a") != F.col("_b"))
        .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct()
    )


def connected_components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """``(node, component)`` for every node of ``memberships(node, group)``; a component is named by its smallest node.

    A node with no group (a null ``group``) is its own component.  Groups are told apart by 128-bit digests of
    their values.
    """
    m = stored(memberships.select(F.col(node).alias("v"), F.unhex(F.md5(F.col(group).cast("string"))).alias("g")), JOB)
    links, rounds = stored(_star_links(m), JOB), []
    while not links.isEmpty():
        rounds.append(stored(_new_names(links, len(rounds)), JOB))
        links = stored(_renamed(links, rounds[-1]), JOB)
    nodes = m.select("v").distinct()
    if not rounds:
        return nodes.select(F.col("v").alias(node), F.col("v").alias("component"))
    last = rounds.pop()
    while rounds:
        later = last.select(F.col("v").alias("name"), F.col("name").alias("_later"))
        last = rounds.pop().join(later, "name", "left").select("v", F.coalesce("_later", "name").alias("name"))
    named = stored(last, JOB)
    smallest = named.groupBy("name").agg(F.min("v").alias("component"))
    found = named.join(smallest, "name").select("v", "component")
    return stored(nodes.join(found, "v", "left").select(F.col("v").alias(node), F.coalesce("component", "v").alias("component")), JOB)
