"""Connected components of a graph that is too large for one machine.

Every node hooks onto the neighbour that comes first in this round's order, the
graph is contracted along the hooks, and the next round works on what is left.
The order is a hash that changes with each round, so a long chain loses a
constant share of its nodes every time, however its nodes are numbered. Hot
nodes are pre-aggregated before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontoflow.session import stored



def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for every node of the ``a``-``b`` edges.

    ``a`` and ``b`` are long and not null; loops and repeated edges do no
    harm. Two nodes share a component exactly if edges connect them; its
    number is one of its nodes. No edges give an empty table.
    """
    edges = stored(edges.select("a", "b").distinct(), "edges")
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        place = lambda node: F.struct(F.xxhash64(node, F.lit(len(levels))).alias("order"), F.col(node).alias("node"))
        hook = ends.groupBy(F.col("a").alias("node")).agg(F.min(place("b")).alias("up"))
        hook = stored(hook.select("node", F.least(place("node"), "up")["node"].alias("up")), "hooks")
        above = hook.select(F.col("node").alias("up"), F.col("up").alias("top"))
        level = stored(hook.join(above, "up").select("node", "top"), "contraction")
        levels.append(level)
        edges = (
            edges.join(level.select(F.col("node").alias("a"), F.col("top").alias("x")), "a")
            .join(level.select(F.col("node").alias("b"), F.col("top").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        edges = stored(edges, "edges")
    found = levels[0].select("node", F.col("top").alias("component"))
    for level in levels[1:]:
        step = level.select(F.col("node").alias("component"), "top")
        found = found.join(step, "component", "left").select(
            "node", F.coalesce("top", "component").alias("component")
        )
    return stored(found, "components")
