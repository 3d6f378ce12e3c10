"""Connected components of a graph held as a table of links.

Every node keeps a parent, at first itself. A round hooks each node, and its parent, to the smallest
grandparent found among its neighbours, then halves the path to the root, so labels travel twice as far each
round: the number of rounds grows with the logarithm of a component's diameter. All groupings are minimums,
which Spark combines before the shuffle, and joins meet a table with one row per node, so a node with very many
links is spread by adaptive execution. Each round is checkpointed to the session's checkpoint directory (shared
storage on a cluster), which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_lake.sources.lake import shared_root


def linked_components(links: DataFrame) -> DataFrame:
    """(`node`, `component`): every node of `links` (columns `a`, `b`) with the smallest node it can reach.

    Links count in both directions; rows with a NULL end are ignored; a row with equal ends names a node
    without neighbours.
    """
    shared_root(links.sparkSession)  # makes sure a checkpoint directory is set
    known = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    both = known.toDF("node", "to").union(known.select("b", "a")).distinct().checkpoint()
    nodes = both.select("node").distinct().select("node", F.col("node").alias("parent")).checkpoint()
    both = both.where("node <> to")
    while True:
        up = nodes.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        tops = nodes.join(up, "parent")
        near = both.join(tops.select(F.col("node").alias("to"), "top"), "to").groupBy("node").agg(F.min("top").alias("near"))
        hooked = tops.join(near, "node", "left").withColumn("least", F.least("top", "near"))
        moves = F.array(
            F.struct("node", F.col("least").alias("parent"), F.col("parent").alias("was")),
            F.struct(F.col("parent").alias("node"), F.col("least").alias("parent"), F.lit(None).alias("was")),
        )
        nodes = (
            hooked.select(F.explode(moves).alias("m"))
            .groupBy(F.col("m.node").alias("node"))
            .agg(F.min("m.parent").alias("parent"), F.max("m.was").alias("was"))
            .checkpoint()
        )
        if nodes.where("parent <> was").isEmpty():
            return nodes.select("node", F.col("parent").alias("component"))
        nodes = nodes.drop("was")
