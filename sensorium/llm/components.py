"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (``a`` and ``b``, both long).

    ``component`` is one of the component's nodes. In each round every node moves to the
    neighbour that comes first in that round's random order, and the edges follow; the graph
    shrinks by a constant factor on average, so long chains take a logarithmic number of
    rounds. No task gathers the neighbours of a node: only their minimum is kept.

    All joins are merge joins. By the size of their files, Spark would take tables of numbers for
    small enough to broadcast, and the driver would hold those of many rounds at once.
    """
    edges = stored(edges.where("a != b").select("a", "b").distinct(), "edges")
    moves, order = [], random.Random(11)
    while not edges.isEmpty():
        flip = F.lit(order.getrandbits(63))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.least(F.min(F.col("b").bitwiseXOR(flip)), F.col("a").bitwiseXOR(flip)).bitwiseXOR(flip)
        move = stored(both.groupBy("a").agg(first.alias("to")).select(F.col("a").alias("node"), "to"), "moves")
        moves.append(move)
        for end in ("a", "b"):
            edges = edges.hint("merge").join(move.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", f"{end}_to")
        edges = edges.select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).where("a != b").distinct()
        edges = stored(edges, "edges")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # A node that later rounds no longer hold has reached its component. The last rounds hold the fewest nodes.
    found = moves.pop().withColumnRenamed("to", "component")
    for move in reversed(moves):
        later = found.select(F.col("node").alias("to"), F.col("component").alias("later"))
        found = move.hint("merge").join(later, "to", "left").select("node", F.coalesce("later", "to").alias("component"))
    return found
