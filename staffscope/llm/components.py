"""Connected components of large sparse graphs."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.llm.tables import saved


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Columns ``id, component`` for every end of a link; the component is its smallest id.

    ``links`` has the columns ``a, b``.  Each pass points every vertex at its
    smallest neighbour, follows the pointers to their roots by doubling, and goes
    on with the links between different roots.  Only tables of links and vertices
    move, and each pass is written to ``folder``.
    """
    links = links.select("a", "b")
    merged = None
    for step in count():
        ends = links.union(links.select("b", "a"))
        nearest = ends.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("parent"))
        roots = _roots(nearest.select("id", F.least("id", "parent").alias("parent")), f"{folder}/pass-{step}")
        if merged is None:
            merged = roots.withColumnRenamed("parent", "component")
        else:
            merged = (merged.join(roots.withColumnRenamed("id", "component"), "component", "left")
                      .select(F.col("id"), F.coalesce("parent", "component").alias("component")))
        merged = saved(merged, folder, f"merged-{step}")
        a, b = (roots.select(F.col("id").alias(end), F.col("parent").alias(f"root_{end}")) for end in "ab")
        links = saved(links.join(a, "a").join(b, "b").where("root_a != root_b")
                      .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(),
                      folder, f"links-{step}")
        if links.isEmpty():
            return merged


def _roots(parents: DataFrame, folder: str) -> DataFrame:
    """Follow ``id -> parent`` pointers, which never lead upwards, to their ends."""
    for step in count():
        parents = saved(parents, folder, f"jump-{step}")
        above = parents.select(F.col("id").alias("parent"), F.col("parent").alias("next"))
        further = parents.join(above, "parent").select("id", F.col("next").alias("parent"), (F.col("next") != F.col("parent")).alias("moved"))
        further = saved(further, folder, f"step-{step}")
        if further.where("moved").isEmpty():
            return parents
        parents = further.drop("moved")
