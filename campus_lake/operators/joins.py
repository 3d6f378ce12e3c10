"""Join helpers: attaching pre-aggregated facts, null-safe keys, anti-joins and joins with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on `keys` where NULL matches NULL (and nothing else); the output has one copy of each key,
    taken from whichever side holds the row."""
    l = left.withColumn("__left_row", F.lit(True))
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = l[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    j = l.join(r, cond, how)
    from_left = F.col("__left_row").isNotNull()
    return j.select(
        *[F.when(from_left, l[k]).otherwise(F.col(f"__r_{k}")).alias(k) for k in keys],
        *[c for c in j.columns if c not in keys and not c.startswith("__r_") and c != "__left_row"],
    )


def find_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str = "id") -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent.

    Only distinct key values are compared with the parents, so a key that most rows share is one row there. The orphan
    rows are then fetched by the few keys that are left.
    """
    parents = parent.select(F.col(pk).alias("__key"))
    keys = child.select(F.col(fk).alias("__key")).where("__key IS NOT NULL").distinct().join(parents, "__key", "left_anti")
    return child.join(keys, F.col(fk) == F.col("__key"), "left_semi")


def join_splitting_hot_keys(
    fact: DataFrame, dim: DataFrame, key: str, how: str = "left", support: float = 0.01
) -> DataFrame:
    """Many-to-one join of a large `fact` to `dim` (unique on `key`), with hot keys split off.

    A key holding a large share of the fact rows would put all of them in one task of a shuffle join.
    Spark's frequent-items aggregate first names, in one pass with bounded counters, every key holding at least
    `support` of the rows, and never more than 1/support keys. Their rows meet the same number of dimension rows by
    broadcast; the others go through an ordinary shuffle join, in which no key holds that share any more. `fact` is
    read more than once: pass a written table, not an expensive plan. `how` is "inner" or "left".
    """
    keys = fact.where(F.col(key).isNotNull()).freqItems([key], support).first()[0]
    hot = F.coalesce(F.col(key).isin(keys), F.lit(False))
    hot_dim = dim.where(hot)
    if hot_dim.count() > len(keys):
        raise ValueError(f"the dimension is not unique on {key}")
    return fact.where(hot).join(F.broadcast(hot_dim), key, how).unionByName(fact.where(~hot).join(dim.where(~hot), key, how))
