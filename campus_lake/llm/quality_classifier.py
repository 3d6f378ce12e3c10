"""Document classes by hierarchical empirical Bayes.

A logistic classifier weighs each document's own evidence. Sites add theirs: the mean quality of a host, and of each
path on it, is estimated from all its documents by grouped sums. Sparse hosts shrink toward the whole corpus and sparse
paths toward their host, as strongly as the spread between hosts (or paths) suggests. The result replaces the corpus-wide
prior in each document's odds by that of its path.

Toxic documents are told by words that labelled toxic documents hold far more often than others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_lake.sources.lake import shared_root

# The document classifier is fitted to so many labelled documents at most, drawn by hash.
TRAINING_DOCS = 20_000
# A word marks toxic documents if it lies in such a share of the labelled ones (and in 3 at least), this many times as
# often as in others.
TOXIC_SHARE, TOXIC_LIFT = 0.02, 20.0
# Up to so many paths, their priors (some bytes each) are broadcast; beyond, they are joined by shuffle.
BROADCAST_PATHS = 100_000

SYMBOLS = re.compile(rb"[#*$%&|<>{}=~^\\]")
FEATURES = ("symbols", "shouts", "capitals", "digits", "same_as_last", "distinct", "word_length", "short")


def text_features(text: bytes | None) -> list[float]:
    """Shares that tell prose from junk, each between 0 and about 1; all zero but `short` for texts without words."""
    t = text or b""
    w = t.split()
    if not w:
        return [0.0] * 7 + [1.0]
    n, size = len(w), max(1, len(t))
    letters = len(t.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    figures = len(t.translate(None, b"0123456789"))
    return [
        min(1.0, len(SYMBOLS.findall(t)) / n),
        min(1.0, t.count(b"!") / n),
        (size - letters) / size,
        (size - figures) / size,
        sum(map(bytes.__eq__, w, w[1:])) / n,
        len(set(w)) / n,
        min(1.0, size / n / 20),
        1.0 / n,
    ]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights (the constant first) by Newton's method; with no rows, all zero."""
    x = np.c_[np.ones(len(x)), x]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w


def toxic_words(labelled: DataFrame) -> list[str]:
    """Words that mark toxic documents, from a bounded set of labelled ones (`text`, `toxic`). Each lies in a fiftieth of
    the toxic ones, so there are at most 50 times as many as an average one holds."""
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\s\p{Punct}]+"))
    totals = labelled.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    toxic, rest = totals["t"] or 0, totals["n"] - (totals["t"] or 0)
    seen = labelled.select("toxic", F.explode(words).alias("word")).where("word <> ''").groupBy("word")
    counts = seen.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    lift = (F.col("t") / max(1, toxic)) / ((F.col("c") + 0.5) / max(1, rest))
    marked = counts.where((F.col("t") >= max(3, TOXIC_SHARE * toxic)) & (lift > TOXIC_LIFT)).orderBy(F.desc("t"), "word")
    return [r["word"] for r in marked.collect()]


def _evidence(docs: DataFrame, marks: list[str], host: str, path: str) -> DataFrame:
    """One pass over the texts: (`doc_id`, `host`, `path`, `features`, `toxic_marks`)."""
    found = re.compile(rb"(?<![^\W_])(?:" + b"|".join(re.escape(m.encode()) for m in marks) + rb")(?![^\W_])") if marks else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [t.as_py() for t in b.column("text")]
            features = pa.array([text_features(t) for t in texts], pa.list_(pa.float64()))
            marked = pa.array([len(found.findall(t.lower())) if found and t else 0 for t in texts], pa.int64())
            columns = [b.column("doc_id"), b.column("host"), b.column("path"), features, marked]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "host", "path", "features", "toxic_marks"])

    read = docs.select(
        "doc_id",
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"),
        F.col("text").cast("binary").alias("text"),
    )
    return read.mapInArrow(run, "doc_id long, host string, path string, features array<double>, toxic_marks long")


def _strength(groups: DataFrame, mean, within: str) -> float:
    """How many documents the prior of a group counts for, by the method of moments: many if groups differ no more than
    chance makes them, few if they differ widely."""
    spread = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("sum") / F.col("n") - mean, 2)).alias("between"),
        F.count("*").alias("k"),
        F.sum("n").alias("n"),
        F.sum(within).alias("within"),
    ).first()
    if not spread["n"] or spread["k"] < 2:
        return 1.0
    noise = max(spread["within"] / spread["n"], 1e-9)
    real = max((spread["between"] - noise * spread["k"]) / spread["n"], noise * 1e-4)
    return float(noise / real)


def classify(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """(`doc_id`, `host`, `path`, `text_score`, `site_prior`, `score`, `kept`, `toxic`) for every document.

    `text_score` is the chance of good quality by the text alone, `site_prior` that of its path, and `score` joins both;
    `kept` means at least even odds and no toxic word. `labels` holds `doc_id`, `quality` and `toxic` (0 or 1); NULL labels are left out.
    Without labels every document scores 0.5 and is kept (`toxic` is false). NULL hosts and paths form the site named ''.
    """
    shared_root(docs.sparkSession)  # makes sure a checkpoint directory is set
    known = labels.select(F.col("doc_id").alias("_id"), "quality", "toxic").where("quality IS NOT NULL AND toxic IS NOT NULL")
    drawn = known.orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_DOCS).checkpoint()
    chosen = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id"))
    marks = toxic_words(chosen)
    seen = _evidence(docs, marks, host, path).checkpoint()
    rows = seen.join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).select("features", "quality").toPandas()
    x = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    w = fit_logistic(x, rows["quality"].to_numpy(float))
    odds = F.lit(float(w[0]))
    for k, weight in enumerate(w[1:]):
        odds = odds + F.get("features", F.lit(k)) * float(weight)
    scored = seen.withColumn("text_score", 1 / (1 + F.exp(-odds)))

    p = F.col("text_score")
    paths = scored.groupBy("host", "path").agg(
        F.sum(p).alias("sum"), F.count("*").alias("n"), F.sum(F.pow(p, 2)).alias("squares")
    )
    paths = paths.withColumn("within", F.col("squares") - F.pow("sum", 2) / F.col("n")).checkpoint()
    hosts = paths.groupBy("host").agg(
        F.sum("sum").alias("sum"), F.sum("n").alias("n"), F.sum("squares").alias("squares")
    )
    hosts = hosts.withColumn("within", F.col("squares") - F.pow("sum", 2) / F.col("n")).checkpoint()
    total = hosts.agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).first()
    mean = (total["sum"] or 0.0) / total["n"] if total["n"] else 0.5
    trust = _strength(hosts, mean, "within")
    shrunk = hosts.select(F.col("host").alias("_host"), ((F.col("sum") + trust * mean) / (F.col("n") + trust)).alias("of_host"))
    joined = paths.join(shrunk, F.col("host") == F.col("_host"))
    trust = _strength(joined, F.col("of_host"), "within")
    prior = joined.select(
        F.col("host").alias("_host"),
        F.col("path").alias("_path"),
        ((F.col("sum") + trust * F.col("of_host")) / (F.col("n") + trust)).alias("site_prior"),
    ).checkpoint()
    if prior.count() <= BROADCAST_PATHS:
        prior = F.broadcast(prior)

    def log_odds(c):
        c = F.greatest(F.least(c, F.lit(1 - 1e-9)), F.lit(1e-9))
        return F.ln(c / (1 - c))

    both = log_odds(p) - log_odds(F.lit(mean)) + log_odds(F.col("site_prior"))
    out = scored.join(prior, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")))
    return out.withColumn("score", 1 / (1 + F.exp(-both))).select(
        "doc_id", "host", "path", "text_score", "site_prior", "score",
        ((F.round("score", 12) >= 0.5) & (F.col("toxic_marks") == 0)).alias("kept"),
        (F.col("toxic_marks") > 0).alias("toxic"),
    )


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and toxicity of every document; sources count as hosts, languages as their paths."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return classify(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
