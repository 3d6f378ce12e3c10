"""Greedy colouring of a graph held as a table of links: linked nodes never share a colour, and none could take a smaller one.

Nodes are ranked, those with most links first, and each takes the smallest colour that no linked node of a higher rank
has. Only one colouring keeps this rule, so it can be approached from any start: every round, blocks of nodes work out
their colours in order of rank from the latest colours of the others, until nothing changes. Most chains of nodes that
wait for each other lie within a block and settle in one round.

A node only looks at links to higher ranks. These are nodes with at least as many links as its own, so there are never
more of them than the square root of twice the number of all links, even for a node that is linked to every other.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_lake.sources.lake import shared_root

BLOCK_LINKS = 500_000


def smallest_colours(block: pd.DataFrame) -> pd.DataFrame:
    """Colours of one block's nodes, in order of rank. Rows: `node`, its `degree`, and `other` with its latest
    `colour`, a linked node of a higher rank; a node without one is its own `other`."""
    colours: dict[int, int] = {}
    ranked = block.sort_values(["degree", "node"], ascending=[False, True], kind="stable")
    for node, links in ranked.groupby("node", sort=False):
        taken = {colours.get(o, c) for o, c in zip(links["other"], links["colour"])}
        colours[node] = next(c for c in range(1, len(taken) + 2) if c not in taken)
    return pd.DataFrame({"node": list(colours), "colour": list(colours.values())}, dtype="int64")


def greedy_colours(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(`node`, `colour`, `degree`) of all `nodes`, colours counted from 1; `links` holds each pair (`a`, `b`) in both
    directions, once."""
    shared_root(nodes.sparkSession)  # makes sure a checkpoint directory is set
    degrees = links.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    ranked = nodes.select("node").join(degrees, "node", "left").fillna(0, ["degree"]).checkpoint()
    blocks = 1 + links.count() // BLOCK_LINKS
    a, b = (ranked.select(F.col("node").alias(x), F.struct(-F.col("degree"), "node").alias(f"rank_{x}")) for x in "ab")
    above = links.join(a, "a").join(b, "b").where("rank_b < rank_a").select(F.col("a").alias("node"), F.col("b").alias("other"))
    above = ranked.join(above, "node", "left").checkpoint()

    colours = ranked.select("node", F.lit(0).cast("long").alias("colour")).checkpoint()
    while True:
        seen = above.join(colours.select(F.col("node").alias("other"), "colour"), "other", "left")
        dealt = seen.select(
            "node",
            "degree",
            F.coalesce("other", "node").alias("other"),
            F.coalesce("colour", F.lit(0)).alias("colour"),
            F.pmod(F.xxhash64("node"), F.lit(blocks)).alias("block"),
        )
        new = dealt.groupBy("block").applyInPandas(smallest_colours, "node long, colour long").checkpoint()
        # Both sides hold one row per node: merged, they don't pass through the driver as a broadcast would.
        moved = new.join(colours.withColumnRenamed("colour", "was").hint("merge"), "node").where("colour <> was")
        if blocks == 1 or moved.isEmpty():
            return new.join(ranked, "node")
        colours = new
