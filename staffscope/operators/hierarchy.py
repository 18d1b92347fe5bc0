"""Walking parent links (reporting lines, department trees) with joins.

``resolve_tops`` finds, for every node, the top of its chain and the number
of steps to it by pointer doubling: each round joins the unfinished nodes to
the current state of the node they point at, which doubles the distance
covered, so a chain of depth d needs about log2(d) rounds.  Nodes whose chain
never ends (it enters a cycle) are still unfinished after the round limit and
get NULL.  Each round's state is checkpointed to the shared checkpoint folder
so lineage does not grow with the rounds.

``ancestor_pairs`` lists (node, ancestor, distance) for a small tree such as
the department dimension, by repeated squaring of the parent relation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.session import checkpoint_root


def resolve_tops(edges: DataFrame) -> DataFrame:
    """``edges``: (node, parent) with parent NULL for a top; every parent is a node.

    Returns (node, top, depth); top and depth are NULL on or below a cycle.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    state = edges.select(
        "node",
        F.coalesce(F.col("parent"), F.col("node")).alias("target"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("depth"),
        F.col("parent").isNull().alias("done"),
    ).checkpoint()
    total = state.count()
    limit = math.ceil(math.log2(max(total, 2))) + 2
    for _ in range(limit):
        if state.filter(~F.col("done")).isEmpty():
            break
        other = state.select(F.col("node").alias("o_node"), F.col("target").alias("o_target"),
                             F.col("depth").alias("o_depth"), F.col("done").alias("o_done"))
        open_rows = state.filter(~F.col("done"))
        stepped = open_rows.join(other, open_rows["target"] == other["o_node"], "inner").select(
            "node", F.col("o_target").alias("target"), (F.col("depth") + F.col("o_depth")).alias("depth"),
            F.col("o_done").alias("done"))
        state = state.filter(F.col("done")).unionByName(stepped).checkpoint()
    return state.select("node", F.when(F.col("done"), F.col("target")).alias("top"),
                        F.when(F.col("done"), F.col("depth")).alias("depth"))


def ancestor_pairs(edges: DataFrame) -> DataFrame:
    """(node, ancestor, distance) for every ancestor reachable through ``edges`` (node, parent).

    Meant for small trees: the result has one row per node and ancestor.
    A node on a cycle reaches itself.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    pairs = edges.filter(F.col("parent").isNotNull()).select(
        "node", F.col("parent").alias("ancestor"), F.lit(1).alias("distance")).checkpoint()
    size = pairs.count()
    while True:
        right = pairs.select(F.col("node").alias("r_node"), F.col("ancestor").alias("r_ancestor"),
                             F.col("distance").alias("r_distance"))
        longer = pairs.join(right, pairs["ancestor"] == right["r_node"], "inner").select(
            "node", F.col("r_ancestor").alias("ancestor"), (F.col("distance") + F.col("r_distance")).alias("distance"))
        pairs = pairs.unionByName(longer).groupBy("node", "ancestor").agg(F.min("distance").alias("distance")) \
            .checkpoint()
        new_size = pairs.count()
        if new_size == size:
            return pairs
        size = new_size
