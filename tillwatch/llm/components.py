"""Connected components of a large graph, as joins and aggregations.

Randomised contraction: every node picks the neighbour (or itself) that
comes first in a random order drawn anew each round, and the graph
shrinks to the picked nodes.  The expected number of rounds is
logarithmic in the number of nodes, whatever the shape of the graph, and
each round moves at most the remaining edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.small_side import small_side
from tillwatch.session import materialize


def _order(node: str, turn: int) -> Column:
    """Rank of a node in this round's random order; the node itself breaks ties."""
    return F.struct(F.xxhash64(F.col(node), F.lit(turn)), F.col(node).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges``, whose two columns name linked nodes.

    ``component`` is the smallest node reachable.  Nodes may be of any
    orderable type.  Repeated edges, loops and both directions are
    allowed; an edge with a null end links nothing.  A node that only
    loops to itself is left out, as it has no links.
    """
    a, b = edges.columns
    pairs = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    pairs = materialize(pairs.union(pairs.select("b", "a")).distinct())
    steps = []
    while not pairs.isEmpty():
        turn = len(steps)
        best = pairs.groupBy("a").agg(F.min(_order("b", turn)).alias("best"))
        step = materialize(best.select(F.col("a").alias("node"), F.least("best", _order("a", turn))["node"].alias("to")))
        steps.append(step)
        ends = pairs.join(small_side(step.toDF("a", "to_a")), "a").join(small_side(step.toDF("b", "to_b")), "b")
        pairs = materialize(ends.where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
    if not steps:
        return pairs.toDF("node", "component")
    roots = steps.pop()
    while steps:
        later = roots.toDF("to", "root")
        roots = steps.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to"))
    roots = materialize(roots)
    smallest = roots.groupBy("to").agg(F.min("node").alias("component"))
    return roots.join(smallest, "to").select("node", "component")
