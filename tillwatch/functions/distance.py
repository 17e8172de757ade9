"""Squared Euclidean distances and cluster assignment as column expressions.

A stored model has at most a few dozen centres, so its centres become
literals inside the projection: scoring is a narrow, code-generated
``select`` with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.config import FEATURES


def squared_distance(center: Sequence[float], cols: Sequence[str] = FEATURES) -> Column:
    """Sum over the features, in order, of ``(feature - centre value)^2``."""
    if len(center) != len(cols):
        raise ValueError(f"centre has {len(center)} values, expected {len(cols)}")
    total = None
    for name, value in zip(cols, center):
        diff = F.col(name) - F.lit(float(value))
        term = diff * diff
        total = term if total is None else total + term
    return total


def assignment(distance: Column, cluster: int) -> Column:
    return F.struct(distance.alias("distance"), F.lit(int(cluster)).alias("cluster"))


def nearest_center(centers: Sequence[tuple[int, Sequence[float]]], cols: Sequence[str] = FEATURES) -> Column:
    """Struct ``(distance, cluster)`` of the nearest centre.

    ``centers`` is a list of ``(cluster, centre)``.  Structs compare by
    distance, then cluster, so a tie goes to the smaller cluster number.
    """
    if not centers:
        raise ValueError("a model needs at least one centre")
    options = [assignment(squared_distance(c, cols), idx) for idx, c in sorted(centers, key=lambda t: t[0])]
    return options[0] if len(options) == 1 else F.least(*options)


def tree_descent(tree, cols: Sequence[str] = FEATURES) -> Column:
    """Struct ``(distance, cluster)`` of the leaf reached by descending a tree.

    At every inner node the row moves to the child whose centre is nearer;
    a tie goes to the child with the smaller node id.  ``tree`` provides
    ``root()``, ``children(node_id)`` and node records with ``node_id``,
    ``leaf_index`` and ``center``.
    """

    def descend(node) -> Column:
        kids = tree.children(node.node_id)
        if not kids:
            return assignment(squared_distance(node.center, cols), node.leaf_index)
        left, right = kids
        d_left = squared_distance(left.center, cols)
        d_right = squared_distance(right.center, cols)
        return F.when(d_left <= d_right, descend(left)).otherwise(descend(right))

    return descend(tree.root())
