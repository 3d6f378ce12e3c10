"""Language-model scores by deleted interpolation.

A token's probability mixes its relative frequency after the word before it, its relative frequency overall, and a
uniform share. The mixing weights depend on how often the preceding word was seen, and are learned by
expectation-maximisation on documents held out from the counts.

The counts never gather in one place. Texts are read once into blocks of documents. Each block asks for the counts
of its own distinct words and word pairs, dealt by hash to the tasks that add them up, and gets them back. So a word
that fills a third of the corpus costs one entry per block. Documents that the weights are learned from have blocks of
their own, and only these take part in that step.

Words and pairs are told apart by hashes that are longer the larger the corpus: 20 bits more than its tokens need, so
that about one in a million meets another's count.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_lake.llm.blocks import document_groups, pack, ranges, unpack
from campus_lake.sources.lake import shared_root

FOLDS, TEST_FOLD, WEIGHT_FOLD = 7, 2, 3
# Text per block: larger blocks repeat more words, so they ask for less, but take more memory in a task.
BLOCK_BYTES = 12_000_000
# Tokens whose counts one task adds up.
BUCKET_TOKENS = 2_000_000
SPARE_BITS = 20
END = np.uint64(0xA0761D6478BD642F) & ~np.uint64(1)
# Steps per power of two to which probability ratios are rounded when the weights are learned.
RATIO_STEPS = 4


def _fold(doc_id: int) -> int:
    return crc32(str(doc_id).encode()) % FOLDS


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents: ids, sizes in tokens, hashes of the distinct words, and all tokens as numbers of these."""

    def block(ids: list[int], texts: list[bytes | None]) -> pa.RecordBatch:
        number: defaultdict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        number[b" "]  # the end of a text; no word holds a space
        tokens = [np.fromiter(map(number.__getitem__, [*(t or b"").lower().split(), b" "]), np.int32) for t in texts]
        words = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number)) & ~np.uint64(1)
        words[0] = END
        sizes = np.fromiter(map(len, tokens), np.int32, len(tokens))
        learned = sizes[[_fold(i) != TEST_FOLD for i in ids]].sum()
        packed = [[pack(a)] for a in (np.array(ids, np.int64), sizes, words, np.concatenate(tokens))]
        row = [[uuid.uuid4().hex], [_fold(ids[0]) == WEIGHT_FOLD], [int(sizes.sum())], [int(learned)], *packed]
        names = ["block", "weighs", "size", "learned", "ids", "sizes", "words", "tokens"]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in row], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in document_groups(batches, BLOCK_BYTES, lambda i: _fold(i) == WEIGHT_FOLD):
            yield block(ids, texts)

    schema = "block string, weighs boolean, size long, learned long, ids binary, sizes binary, words binary, tokens binary"
    known = docs.where("doc_id IS NOT NULL")
    return known.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


class _Block:
    """A block's tokens with their folds, and the keys of its distinct words and pairs in ascending order. Keys are hashes
    without their lowest `cut` bits; the next one tells words from pairs."""

    def __init__(self, row: dict, cut: int):
        self.ids, self.sizes = unpack(row["ids"], "i8"), unpack(row["sizes"], "i4")
        words, self.tokens = unpack(row["words"], "u8"), unpack(row["tokens"], "i4").astype(np.int64)
        self.fold = np.array([_fold(i) for i in self.ids.tolist()])
        self.token_fold = np.repeat(self.fold, self.sizes)
        # Each text starts after the end of another.
        self.before = np.r_[0, self.tokens[:-1]]
        pair, self.pair = np.unique(self.before * len(words) + self.tokens, return_inverse=True)
        a, b = np.divmod(pair, len(words))
        mixed = (words[a] ^ (words[a] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[b]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        keys = np.r_[words >> np.uint64(cut + 1) << np.uint64(1), mixed >> np.uint64(cut) | np.uint64(1)] << np.uint64(cut)
        self.n_words, self.order = len(words), np.argsort(keys)
        self.keys = keys[self.order]

    def counts(self, fold: np.ndarray) -> np.ndarray:
        """How often each key occurs among the chosen tokens."""
        words = np.bincount(self.tokens[fold], minlength=self.n_words)
        pairs = np.bincount(self.pair[fold], minlength=len(self.keys) - self.n_words)
        return np.r_[words, pairs][self.order].astype(np.int32)


def _questions(blocks: DataFrame, buckets: int, cut: int) -> DataFrame:
    """Per block and key range: the keys with their counts in all training texts, and in the weight fold where the block
    is of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r.as_py() for b in batches for r in b.to_struct_array()):
            b = _Block(row, cut)
            train = b.counts(b.token_fold != TEST_FOLD)
            parts = ranges(b.keys, buckets)
            steps = [pack(np.diff(b.keys[p], prepend=np.uint64(0)) >> np.uint64(cut)) for _, p in parts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["block"]] * len(parts)),
                    pa.array([row["weighs"]] * len(parts)),
                    pa.array([k for k, _ in parts], pa.int32()),
                    pa.array(steps, pa.binary()),
                    pa.array([pack(train[p]) for _, p in parts], pa.binary()),
                ],
                ["block", "weighs", "bucket", "keys", "train"],
            )

    return blocks.mapInArrow(run, "block string, weighs boolean, bucket int, keys binary, train binary")


def _answers(questions: DataFrame) -> DataFrame:
    """Add up each key range and answer every block with the totals of its keys, and those of the weight fold where the
    block is of it; one row of each range also carries its number of distinct training words."""

    def total(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [np.cumsum(unpack(r["keys"], "u8"), dtype=np.uint64) for r in rows]
        known, at = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.concatenate([unpack(r["train"], "i4") for r in rows])
        weighs = np.repeat([r["weighs"] for r in rows], list(map(len, keys)))
        train = np.bincount(at, n, len(known)).astype(np.int64)
        held = np.bincount(at[weighs], n[weighs], len(known)).astype(np.int64)
        vocabulary = int(((known & np.uint64(1) == 0) & (train > 0)).sum())
        parts = np.split(at, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table(
            {
                "block": table["block"],
                "weighs": table["weighs"],
                "bucket": table["bucket"],
                "train": pa.array([pack(train[p]) for p in parts], pa.binary()),
                "held": pa.array([pack(held[p]) if r["weighs"] else None for p, r in zip(parts, rows)], pa.binary()),
                "words": pa.array([vocabulary] + [0] * (len(rows) - 1), pa.int64()),
            }
        )

    return questions.groupBy("bucket").applyInArrow(
        total, "block string, weighs boolean, bucket int, train binary, held binary, words long"
    )


def _frequencies(b: _Block, answers: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Corpus counts of each token, of the word before it, and of the two together."""
    rows = answers.sort_by("bucket")[column].to_pylist()
    counts = np.empty(len(b.keys), np.int64)
    counts[b.order] = np.concatenate([unpack(r, "i8") for r in rows])
    words, pairs = counts[: b.n_words], counts[b.n_words :]
    return words[b.tokens], words[b.before], pairs[b.pair]


def _band(context: np.ndarray) -> np.ndarray:
    """Contexts are grouped by the power of two of their frequency; 0 holds those never seen."""
    return np.ceil(np.log2(context + 1.0)).astype(np.int64)


def _ratios(blocks: DataFrame, answers: DataFrame, tokens: int, words: int, cut: int) -> pd.DataFrame:
    """Held-out tokens by context band and rounded log-ratios of both relative frequencies to the uniform share: a
    few thousand rows, whatever the corpus."""

    def tally(left: pa.Table, right: pa.Table) -> pa.Table:
        b = _Block(left.to_pylist()[0], cut)
        all_, held = _frequencies(b, right, "train"), _frequencies(b, right, "held")
        c, before, pair = (x - y for x, y in zip(all_, held))
        with np.errstate(divide="ignore", invalid="ignore"):
            steps = [
                np.where(x > 0, np.rint(np.log2(x / y * (words + 1)) * RATIO_STEPS), -999).astype(np.int64)
                for x, y in ((pair, before), (c, tokens))
            ]
        t = pa.table({"band": _band(before), "two": steps[0], "one": steps[1]})
        t = t.group_by(["band", "two", "one"]).aggregate([([], "count_all")])
        return t.rename_columns(["band", "two", "one", "n"])

    both = blocks.where("weighs").groupBy("block").cogroup(answers.where("weighs").groupBy("block"))
    rows = both.applyInArrow(tally, "band long, two long, one long, n long")
    return rows.groupBy("band", "two", "one").agg(F.sum("n").alias("n")).toPandas()


def learn_weights(seen: pd.DataFrame, rounds: int = 60) -> np.ndarray:
    """Weights of pair, word and uniform share for each of 65 context bands, by expectation-maximisation."""
    weights = np.tile([0.0, 0.9, 0.1], (65, 1))
    for band, s in seen.groupby("band"):
        ratio = np.c_[np.exp2(s["two"] / RATIO_STEPS), np.exp2(s["one"] / RATIO_STEPS), np.ones(len(s))]
        ratio[:, :2][s[["two", "one"]].to_numpy() == -999] = 0
        w, n = np.full(3, 1 / 3), s["n"].to_numpy(float)
        for _ in range(rounds):
            part = ratio * w
            w = (n / part.sum(1)) @ part + 1e-3  # no share is ever quite zero
            w /= w.sum()
        weights[int(band)] = w
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Score each whole text: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are words with A-Z in lower case and one end per text. Documents of the test fold (by the id's CRC-32) are
    scored but not learned from. `base_score` uses add-one word frequencies; `score` is the mixture's base-10 log
    probability. NULL and empty texts hold the end alone. Repeated rows count and are scored each. Rows without a doc_id
    belong to no fold and are left out. An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)  # makes sure a checkpoint directory is set
    blocks = _blocks(docs).checkpoint()
    sums = blocks.agg(F.sum("size"), F.sum("learned"), F.sum(F.expr("CASE WHEN weighs THEN size END"))).first()
    size, tokens, held = (n or 0 for n in sums)
    cut = max(0, 63 - SPARE_BITS - size.bit_length())
    answers = _answers(_questions(blocks, 1 + size // BUCKET_TOKENS, cut)).checkpoint()
    words = answers.agg(F.sum("words")).first()[0] or 0
    weights = learn_weights(_ratios(blocks, answers, max(1, tokens - held), words, cut))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        b = _Block(left.to_pylist()[0], cut)
        c, before, pair = _frequencies(b, right, "train")
        band = _band(before)
        w = weights[band]
        # A context never seen has no pairs: its share goes to the others.
        unseen = before == 0
        w = np.where(unseen[:, None], np.c_[np.zeros(len(w)), w[:, 1:] / w[:, 1:].sum(1, keepdims=True)], w)
        p = w[:, 0] * pair / np.maximum(before, 1) + w[:, 1] * c / max(tokens, 1) + w[:, 2] / (words + 1)
        starts = np.cumsum(b.sizes) - b.sizes
        n = len(b.ids)
        return pa.table(
            {
                "doc_id": b.ids,
                "held_out": b.fold == TEST_FOLD,
                "n_tokens": b.sizes.astype(np.int64),
                "n_known": np.add.reduceat((c > 0).astype(np.int64), starts),
                "train_tokens": np.full(n, tokens, np.int64),
                "base_score": np.add.reduceat(np.log10((c + 1) / (tokens + words + 1)), starts),
                "score": np.add.reduceat(np.log10(p), starts),
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    counts = answers.select("block", "bucket", "train")
    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
