"""Mixing sources to target weights, by Poisson replication.

Each source gets a mean repetition rate that brings its share of the text to the target. A document's number of
copies is read off the Poisson distribution with that mean at a point hashed from its id, so reruns, and lost
executors, give the same mix. All copies are then dealt and ordered by hash over the whole cluster.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Exponent on a source's share where no weights are given: below 1, small sources gain.
TEMPERATURE = 0.5
# Up to so many sources, their rates (some bytes each) are broadcast; beyond, they are joined by shuffle.
BROADCAST_SOURCES = 100_000
# exp(-mean) stays a normal number; a larger mean is drawn as a sum of means of at most this size.
MEAN_STEP = 500.0


def poisson_copies(keys: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Invert the Poisson distribution of each mean at a point hashed from each 64-bit key."""
    parts = np.maximum(1, np.ceil(means / MEAN_STEP)).astype(np.int64)
    total = np.zeros(len(keys), np.int64)
    for part in range(int(parts.max(initial=0))):
        x = keys.view(np.uint64) + np.uint64(part) * np.uint64(0x9E3779B97F4A7C15)
        for shift, odd in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(odd)
        point = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53
        mean = np.where(part < parts, means / parts, 0.0)
        chance = np.exp(-mean)
        below, k = chance.copy(), np.zeros(len(keys), np.int64)
        # Rounding leaves the sum a little under 1: stop where a step no longer adds to it.
        while len(open_ := np.flatnonzero((point >= below) & ((k <= mean) | (below + chance > below)))):
            k[open_] += 1
            chance[open_] *= mean[open_] / k[open_]
            below[open_] += chance[open_]
        total += k
    return total


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None, epochs: float = 1.0) -> DataFrame:
    """(`_source`, `_mean`): each source's mean number of copies, so that the mix holds `epochs` times the
    characters of `docs`, shared out by weight. Without weights, shares are damped by TEMPERATURE. Sources
    without a weight get none."""
    sizes = docs.groupBy(F.col("source").alias("_source")).agg(F.sum(F.length(F.coalesce("text", F.lit("")))).alias("_size"))
    if weights is None:
        sizes = sizes.withColumn("_weight", F.pow(F.col("_size"), TEMPERATURE))
    else:
        given = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "_source string, _weight double")
        sizes = sizes.join(given, sizes["_source"].eqNullSafe(given["_source"]), "left").select(
            sizes["_source"], "_size", F.coalesce("_weight", F.lit(0.0)).alias("_weight")
        )
    total = sizes.agg(F.sum("_size").alias("size"), F.sum("_weight").alias("weight")).first()
    scale = epochs * (total["size"] or 0) / (total["weight"] or 1.0)
    mean = F.when(F.col("_size") > 0, F.col("_weight") * scale / F.col("_size")).otherwise(F.lit(0.0))
    return sizes.select("_source", mean.alias("_mean"))


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """The documents of a training mix, in random order: all columns of `docs` and `copy` (from 1).

    A document appears as often as its hash says, on average its source's rate; with a rate below 1 some don't
    appear. A NULL source is a source of its own; sources without any text have rate 0. Repeated rows of one
    doc_id get the same number of copies. A column `copy` of `docs` is replaced.
    """
    docs = docs.drop("copy")
    rates = source_rates(docs, weights, epochs).checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)

    @F.pandas_udf("long")
    def copies(key: pd.Series, mean: pd.Series) -> pd.Series:
        return pd.Series(poisson_copies(key.to_numpy(), mean.to_numpy()))

    counted = docs.join(rates, docs["source"].eqNullSafe(rates["_source"])).withColumn(
        "_n", copies(F.xxhash64("doc_id", F.lit(seed)), F.col("_mean"))
    )
    numbers = F.when(F.col("_n") > 0, F.sequence(F.lit(1), F.col("_n").cast("int")))
    each = counted.withColumn("copy", F.explode(numbers))
    order = F.xxhash64("doc_id", "copy", F.lit(seed + 1))
    dealt = each.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order")
    return dealt.select(*docs.columns, "copy")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents mixed with damped source shares, one epoch in size."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
