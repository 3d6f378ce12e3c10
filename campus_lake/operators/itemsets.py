"""Closed item sets: groups of items that enough baskets share and that no further item could join without losing one.

The search starts from the items that all baskets hold and adds one item at a time. Every new set is closed at once with
the items that all its baskets share. A closed set can be reached along several ways, but only along one of them does
closing add no item smaller than the one just added; the others are dropped, so no set is found twice and none is kept in
memory to compare with. All sets of one size of search step are worked out together by grouping and joining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_lake.operators.relational import union_parts
from campus_lake.sources.lake import shared_root


def closed_sets(rows: DataFrame, basket: str, item: str, least: int) -> DataFrame:
    """(`items`, `support`): every closed set of at least one item that `least` baskets or more share, items ascending.
    `rows` holds whole-number items, each once per basket; a basket's own items must fit a row."""
    shared_root(rows.sparkSession)  # makes sure a checkpoint directory is set
    common = rows.groupBy(item).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select(item)
    baskets = rows.join(common, item, "left_semi").groupBy(basket).agg(F.sort_array(F.collect_list(item)).alias("items"))
    # Equal baskets are one row. `path`: the set so far, the item added last at its end.
    step = (
        baskets.groupBy("items")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.expr("CAST(array() AS array<bigint>)").alias("path"), F.lit(rows.select(basket).distinct().count()).alias("support"), "items", "n")
        .checkpoint()
    )
    last = F.try_element_at("path", F.lit(-1))
    found = []
    while True:
        counts = (
            step.select("path", "support", "n", F.explode("items").alias("item"))
            .groupBy("path", "support", "item")
            .agg(F.sum("n").alias("shared"))
            .where(F.col("shared") >= least)
            .checkpoint()
        )
        everywhere = F.collect_list(F.when(F.col("shared") == F.col("support"), F.col("item")))
        first_way = F.forall("set", lambda x: last.isNull() | (x >= last) | F.array_contains("path", x))
        sets = counts.groupBy("path", "support").agg(F.sort_array(everywhere).alias("set")).where(first_way).checkpoint()
        found.append(sets.where(F.size("set") > 0).select(F.col("set").alias("items"), "support"))
        more = counts.where((F.col("shared") < F.col("support")) & (last.isNull() | (F.col("item") > last)))
        longer = more.join(sets.select("path", "set"), "path").select(
            "path", "item", F.array_append("set", F.col("item")).alias("next"), "shared"
        )
        step = (
            step.select("path", "items", "n", F.explode("items").alias("item"))
            .where(last.isNull() | (F.col("item") > last))
            .join(longer, ["path", "item"])
            .select(F.col("next").alias("path"), F.col("shared").alias("support"), "items", "n")
            .checkpoint()
        )
        if step.isEmpty():
            return union_parts(found)
