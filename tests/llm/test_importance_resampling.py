"""Importance resampling against a plain version, on small texts made up for the test."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from campus_lake.llm.importance_resampling import Features, rank_documents, resample, split_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_ranks(docs, target, percent, min_words, longest, buckets):
    def features(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = WORD.findall(low)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    s, t = (Counter(b for text in side for b in features(text)[1]) for side in ([d[1] for d in docs], target))
    big_s, big_t = s.total(), t.total()

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (big_s + buckets) / ((s[b] + 1) * (big_t + buckets))))

    rows = []
    for i, text in docs:
        n, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[: len(able) * percent // 100])}
    return {(*r, rank.get(r[0])) for r in rows}


def texts():
    topics = ["river stone WATER boat", "tax law Court judge", "élève 2024 naïve cœur", "a-b c_d e.f"]
    docs = [(i, " ".join([topics[i % 4]] * (1 + i % 7) + [f"w{i}", "the"] * (i % 5))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "!?"), (1003, "boat " * 5000)]
    return docs, ["the boat on the river WATER", "stone, boat", None, ""]


@pytest.mark.parametrize("longest", [1, 2])
def test_equals_plain_version(spark, longest):
    docs, target = texts()
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    got = rank_documents(frame, aim, percent=30, min_words=5, longest=longest, buckets=97)
    assert {tuple(r) for r in got.collect()} == plain_ranks(docs, target, 30, 5, longest, 97)
    assert got.count() == len(docs)


def test_frequent_features_change_no_bucket():
    words = split_words("L'été the cat the cat sat 12".encode())
    assert [w.decode() for w in words] == ["l", "été", "the", "cat", "the", "cat", "sat", "12"]
    without, with_ = Features([], 2, 1000), Features([b"the", b"the cat", b"cat"], 2, 1000)
    assert (without.of(words) == with_.of(words)).all()


def test_odd_input(spark):
    schema = "doc_id long, text string"
    aim = spark.createDataFrame([("boat",)], "text string")
    assert rank_documents(spark.createDataFrame([], schema), aim).count() == 0
    docs = spark.createDataFrame([(1, "boat " * 30)] * 3 + [(None, "law " * 30)] * 2, schema)
    got = rank_documents(docs, aim.limit(0), percent=100).orderBy("rank").collect()
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
    assert all(r["n_features"] == 30 for r in got)


def test_drawn_documents_resemble_the_target(spark):
    docs = spark.range(2000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 10 == 0, F.repeat(F.lit("river boat water "), 10)).otherwise(F.repeat(F.lit("tax law court "), 10)).alias("text"),
    )
    target = spark.createDataFrame([("river boat water " * 50_000,)], "text string")
    drawn = resample(docs, target, percent=10)
    assert drawn.columns == docs.columns
    assert drawn.count() == 200
    assert drawn.where("text LIKE 'river%'").count() > 180
