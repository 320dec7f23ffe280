"""Connected components that are named after their smallest node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.scratch import Scratch


def find_component_roots(links: DataFrame, scratch: Scratch) -> DataFrame:
    """`node` and `root`, the smallest node that it can reach, for both ends of the `links` between `a` and `b`.

    Every link points to its smaller end, and a node's smallest target is its parent. In each pass the
    link to a parent jumps on to the grandparent, and every other link is handed up to the parents of its
    ends. Groups of copies arrive as stars and need one pass; chains shrink by half in each.
    """
    pointers = scratch.keep(_orient_edges(links.withColumn("moved", F.lit(True))))
    while not pointers.filter("moved").isEmpty():
        # Written out, the parents can be broadcast if they are few. If not, the join of a popular root can be split.
        parents = scratch.keep(
            pointers.groupBy("node").agg(F.min("root").alias("parent"))
        )
        linked = pointers.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        to_parent = F.col("root") == F.col("parent")
        lifted = linked.select(
            F.when(to_parent, F.col("node")).otherwise(F.col("parent")).alias("a"),
            F.coalesce("above", "root").alias("b"),
            (~to_parent | F.col("above").isNotNull()).alias("moved"),
        )
        pointers = scratch.keep(_orient_edges(lifted))
    return pointers.select("node", "root").union(
        pointers.select("root", "root").distinct()
    )


def _orient_edges(links: DataFrame) -> DataFrame:
    ends = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    return (
        links.filter(F.col("a") != F.col("b"))
        .groupBy(*ends)
        .agg(F.max("moved").alias("moved"))
    )
