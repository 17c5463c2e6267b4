"""Connected components of a graph kept as a table of links.

The graph is contracted round by round: every node points to the neighbour
that comes first in a random order (a hash of the node), links are rewritten
to the nodes pointed to, and links inside one node vanish.  Each round leaves
a constant fraction of the nodes on average, so the rounds grow with the
logarithm of the largest component.  Links and labels stay in tables, and
joins merge sorted rows instead of broadcasting one side, which the driver would
have to hold; it only learns whether links are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academetrics.operators.ordering import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (long columns ``a``, ``b``).

    Two nodes get the same ``root`` exactly when links join them.  The root is
    some node of the component, not always the smallest.  Links may repeat,
    and links from a node to itself are ignored.
    """
    left = materialize(links.where("a <> b").select("a", "b").distinct(), "links")
    steps = []
    while not left.isEmpty():
        both = left.select("a", "b").union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranked = F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("to"))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("to"))
        points = materialize(
            both.groupBy("a").agg(F.min(ranked).alias("best"))
            .select(F.col("a").alias("node"), F.least("best", own)["to"].alias("parent")),
            "parents",
        )
        steps.append(points)
        left = materialize(
            left.join(points.select(F.col("node").alias("a"), F.col("parent").alias("pa")).hint("merge"), "a")
            .join(points.select(F.col("node").alias("b"), F.col("parent").alias("pb")).hint("merge"), "b")
            .where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct(),
            "links",
        )
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    labels = steps[-1].select("node", F.col("parent").alias("root"))
    for points in reversed(steps[:-1]):
        later = labels.select(F.col("node").alias("parent"), F.col("root").alias("later"))
        labels = materialize(
            points.join(later.hint("merge"), "parent", "left")
            .select("node", F.coalesce("later", "parent").alias("root")),
            "labels",
        )
    return labels
