"""Splitting rows into the smallest groups that still hold k rows each, so that nobody stands alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campus_lake.operators.relational import union_parts
from campus_lake.sources.lake import shared_root


def groups_of_at_least(rows: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """(`columns`, `n`, `grp`): each distinct combination of the columns with its rows and the number of its group.

    Starting from one group, every group is cut in two along one column, as evenly as possible, as long as both sides keep
    k rows. In the end no group can be cut: not by putting all values of a column up to some value on one side, NULL being
    the least. All groups are cut together, and a cut is found from counts per distinct value, so a group of any size is
    as many rows as it has values. The columns must cast to whole numbers in their order. Fewer than k rows give none.
    """
    shared_root(rows.sparkSession)  # makes sure a checkpoint directory is set
    cells = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).withColumn("path", F.lit("")).checkpoint()
    if (cells.agg(F.sum("n")).first()[0] or 0) < k:
        return cells.where("false").select(*columns, "n", F.lit(0).cast("long").alias("grp"))

    def number(c: str):
        return F.unix_date(c) if dict(rows.dtypes)[c] == "date" else F.col(c).cast("long")

    axes = F.array(*[F.struct(F.lit(i).alias("axis"), number(c).cast("long").alias("value")) for i, c in enumerate(columns)])
    group = Window.partitionBy("path", "axis")
    done = []
    while True:
        counts = cells.select("path", "n", F.inline(axes)).groupBy("path", "axis", "value").agg(F.sum("n").alias("n"))
        below = F.sum("n").over(group.orderBy(F.asc_nulls_first("value")).rowsBetween(Window.unboundedPreceding, 0))
        smaller = F.least("below", F.col("total") - F.col("below"))
        cuts = (
            counts.select("path", "axis", "value", below.alias("below"), F.sum("n").over(group).alias("total"))
            .where(smaller >= k)
            .groupBy("path")
            .agg(F.max_by(F.struct("axis", "value"), F.struct(smaller, "axis", "value")).alias("cut"))
        )
        sides = cells.join(cuts, "path", "left").select("*", F.get(axes, F.col("cut.axis"))["value"].alias("mine")).checkpoint()
        done.append(sides.where("cut IS NULL").select(*columns, "n", "path"))
        low = F.col("mine").isNull() | F.coalesce(F.col("mine") <= F.col("cut.value"), F.lit(False))
        cells = sides.where("cut IS NOT NULL").select(*columns, "n", F.concat("path", F.when(low, "0").otherwise("1")).alias("path"))
        if cells.isEmpty():
            break
    cells = union_parts(done)
    numbers = cells.select("path").distinct().select("path", F.monotonically_increasing_id().alias("grp")).checkpoint()
    return cells.join(numbers, "path").select(*columns, "n", "grp")
