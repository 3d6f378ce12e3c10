"""Deduplication with an explicit, deterministic survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campus_lake.operators.snapshots import SNAPSHOT, orderable_columns


def survivor_order(df: DataFrame, first: Sequence[str] = (SNAPSHOT, "id")) -> list[Column]:
    """Newest snapshot, then highest id, then the greatest remaining columns in table order, NULLs last."""
    lead = [c for c in first if c in df.columns]
    rest = [c for c in orderable_columns(df, set(lead))]
    return [F.col(c).desc_nulls_last() for c in lead + rest]


def snapshot_order(id_col: str = "id", ts_col: str = SNAPSHOT) -> list[Column]:
    """Newest snapshot, then highest id: a total order on distinct rows of a raw table, whose rows equal in
    snapshot time and id are copies. Being two columns only, it lets Catalyst prune every column a query
    does not read, down to the Parquet scan."""
    return [F.col(ts_col).desc_nulls_last(), F.col(id_col).desc_nulls_last()]


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key (NULL keys equal each other), keeping the first row in `order`.

    `row_number() = 1` is planned with a partial `WindowGroupLimit` ahead of the shuffle, so a hot key
    (for instance all rows with a NULL year) arrives at its reducer already cut to one row per map task.
    """
    order = list(order) if order is not None else survivor_order(df)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
