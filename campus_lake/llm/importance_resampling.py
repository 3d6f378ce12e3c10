"""Importance resampling: draw the documents that look most like a target text collection.

A document's features are its words, and on request its pairs of neighbouring words, hashed into a fixed number of
buckets by CRC-32. A bucket's gain is the logarithm of how much commoner it is in the target than in the corpus. A
document's score is its mean gain plus noise fixed by its id (the Gumbel trick), so the highest scores are a random draw
without replacement in which likelier documents come first.

Few words make up most of any text. The frequent ones and the frequent pairs are looked up in a small table that every
task holds: CRC-32 states of words, which a pair continues from, and buckets of pairs. All others are hashed where they
stand. Both ways give the same bucket, so the table changes the speed and never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from campus_lake.sources.lake import shared_root

BUCKETS = 10_000
# Frequent features that every task holds; a few megabytes.
HEAD = 20_000
# Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class WordStates(dict):
    """CRC-32 of frequent words; others are hashed on demand and not kept."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """Buckets of frequent pairs; others continue from the state of their first word."""

    def __init__(self, states: WordStates, buckets: int):
        super().__init__()
        self.states, self.buckets = states, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


class Features:
    """Buckets of a text's features, by the table of frequent ones."""

    def __init__(self, frequent: list[bytes], longest: int, buckets: int):
        self.frequent, self.longest, self.buckets = frequent, longest, buckets
        self.states = WordStates((f, crc32(f)) for f in frequent if b" " not in f)
        self.pairs = PairBuckets(self.states, buckets)
        self.pairs.update((p, self.pairs[p]) for p in (tuple(f.split(b" ")) for f in frequent if b" " in f))

    def __reduce__(self):
        return Features, (self.frequent, self.longest, self.buckets)

    def of(self, words: list[bytes]) -> np.ndarray:
        found = np.fromiter(map(self.states.__getitem__, words), np.int64, len(words)) % self.buckets
        if self.longest == 1 or len(words) < 2:
            return found
        pairs = np.fromiter(map(self.pairs.__getitem__, zip(words, words[1:])), np.int64, len(words) - 1)
        return np.concatenate([found, pairs])


def _texts(df: DataFrame) -> DataFrame:
    return df.select(F.col("text").cast("binary").alias("text"))


def frequent_features(docs: DataFrame, longest: int, most: int = HEAD) -> list[bytes]:
    """The commonest words and pairs of all texts, `most` at most.

    Each batch of texts names those that make up at least 1/`most` of its features: no more than `most`, and every
    feature with that share of the corpus has it in some batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen: Counter = Counter()
            for text in b.column("text"):
                words = split_words(text.as_py())
                seen.update(words)
                if longest == 2:
                    seen.update(map(b" ".join, zip(words, words[1:])))
            least = seen.total() / most
            named = [(f, n) for f, n in seen.items() if n >= least]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f for f, _ in named], pa.binary()), pa.array([n for _, n in named], pa.int64())], ["feature", "n"]
            )

    counts = _texts(docs).mapInArrow(run, "feature binary, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    return [bytes(r["feature"]) for r in counts.orderBy(F.desc("n"), "feature").limit(most).collect()]


def bucket_totals(docs: DataFrame, features: Features) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    size = features.buckets
    shared = docs.sparkSession.sparkContext.broadcast(features)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for b in batches:
            for text in b.column("text"):
                total += np.bincount(shared.value.of(split_words(text.as_py())), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    rows = _texts(docs).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(size, np.int64)
    for r in rows:
        totals[r["bucket"]] = r["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio between target and corpus frequency, each bucket counted once more than seen."""
    odds = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def _weights(docs: DataFrame, features: Features, gains: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((features, gains))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, gains = shared.value
        for b in batches:
            rows = np.zeros((b.num_rows, 3), np.int64)
            for i, text in enumerate(b.column("text")):
                words = split_words(text.as_py())
                if words:
                    found = features.of(words)
                    rows[i] = len(words), len(found), gains[found].sum() // len(found)
            columns = [b.column("doc_id"), *map(pa.array, np.ascontiguousarray(rows.T))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    schema = StructType([docs.schema["doc_id"]])
    for name in ("n_words", "n_features", "weight"):
        schema = schema.add(name, LongType())
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def rank_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
) -> DataFrame:
    """Every document's `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank`.

    Of the documents with at least `min_words` words, the `percent` % with the highest scores are drawn and ranked from
    1, ties to the smaller doc_id; the others have no rank. `longest` is 1 for words alone, 2 for pairs as well. NULL and
    empty texts have no features and weight 0. Rows that repeat a doc_id are ranked one by one, in any order. A NULL
    doc_id takes its noise from an empty id. An empty target, or an empty table, changes nothing else.
    """
    if longest not in (1, 2):
        raise ValueError("features are runs of 1 or 2 words")
    shared_root(docs.sparkSession)  # makes sure a checkpoint directory is set
    features = Features(frequent_features(docs, longest), longest, buckets)
    gains = bucket_gains(bucket_totals(docs, features), bucket_totals(target, features))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = _weights(docs, features, gains).withColumn("score", F.col("weight") + noise).checkpoint()

    # Scores are whole numbers within some ten thousand of 0, so their counts stay small whatever the corpus. They say
    # where the draw ends and how many documents come before each score; only ties are left to sort.
    able = F.col("n_words") >= min_words
    counts = scored.where(able).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    drawn = int(counts["count"].sum()) * percent // 100
    counts["before"] = counts["count"].cumsum() - counts["count"]
    places = counts[counts["before"] < drawn][["score", "before"]]
    last = int(places["score"].min()) if drawn else None
    inside = able & (F.col("score") >= last) if drawn else F.lit(False)
    before = docs.sparkSession.createDataFrame(
        [tuple(map(int, r)) for r in places.itertuples(index=False)], "score long, before long"
    )
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    first = scored.where(inside).join(F.broadcast(before), "score").withColumn("place", place)
    ranked = first.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))).drop("before", "place")
    rest = scored.where(~inside).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_words", "n_features", "weight", "score", "rank")


def resample(docs: DataFrame, target: DataFrame, **choices) -> DataFrame:
    """The drawn documents themselves, with all their columns; choices as for `rank_documents`. Rows that share a drawn
    doc_id are all drawn, rows without one never."""
    drawn = rank_documents(docs, target, **choices).where("rank IS NOT NULL").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark texts."""
    docs, target = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return rank_documents(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
