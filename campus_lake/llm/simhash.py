"""SimHash near-duplicates: fingerprints of word shingles, linked where few bits differ.

Candidates come from a covering code. Each 32-bit half of a fingerprint is sent to the anchors near it; two
fingerprints that differ in at most three bits agree in one half up to a single bit, and then share an anchor
there. The anchors are the words of the binary Hamming code of length 31 (covering radius 1), read on the low 31
bits of a half. Sending a half to every anchor within radius 1 + threshold 1 = 2 makes 1 or 16 copies of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_lake.operators.graph import linked_components
from campus_lake.sources.lake import shared_root

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit number: a bit is set if it is set in over half of the
    shingles' XXH64 values. Repeated shingles count each time; a text without words gives 0."""
    w = (text or b"").lower().split()  # on bytes, both touch ASCII only
    if not w:
        return 0
    shingles = map(b" ".join, zip(*[w[i:] for i in range(words)])) if len(w) > words else [b" ".join(w)]
    h = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(h), 65536):
        ones += np.unpackbits(h[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(h), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(`doc_id`, `bits`): the fingerprint of each document's whole `text`; NULL texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = pa.array([fingerprint(t.as_py(), words) for t in b.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), bits], ["doc_id", "bits"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, bits long")


def _flips() -> list[list[int]]:
    """For each syndrome of the Hamming code, the bit masks that lead to the code words within distance 2."""
    flips = [[0]]
    for s in range(1, 32):
        pairs = {frozenset((i, i ^ s)) for i in range(1, 32) if i != s}
        flips.append([1 << (s - 1)] + [sum(1 << (i - 1) for i in p) for p in pairs])
    return flips


def _anchors(half):
    """Code words near a half: its syndrome is the exclusive-or of the positions of its set bits."""
    syndrome = F.lit(0)
    for k in range(5):
        group = sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)
        syndrome = syndrome + F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(group))) % 2, k)
    table = F.array(*[F.array(*[F.lit(m).cast("long") for m in row]) for row in _flips()])
    return F.transform(F.get(table, syndrome), lambda m: half.bitwiseXOR(m))


def _forest(bits: np.ndarray, most: int) -> tuple[list[int], list[int]]:
    """Links that join what differs in at most `most` bits, as few as a spanning forest needs.

    Each value claims the unclaimed ones near it, so a dense group shrinks quickly and no pair is met twice."""
    a, b = [], []
    left = np.arange(len(bits))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = np.bitwise_count(bits[left] ^ bits[x]) <= most
            found = left[near]
            a += [x] * len(found)
            b += found.tolist()
            queue += found.tolist()
            left = left[~near]
    return a, b


def _links_at_anchors(most: int):
    """Compare the fingerprints at each anchor; rows arrive sorted by anchor."""

    def pairs(anchor: np.ndarray, bits: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        bits = bits.view(np.uint64)  # bits of a signed number are counted on its absolute value
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        sizes = np.diff(np.r_[starts, len(anchor)])
        two = starts[sizes == 2]
        two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= most]
        a, b = [ids[two]], [ids[two + 1]]
        for at, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            x, y = _forest(bits[at : at + n], most)
            a.append(ids[at : at + n][x])
            b.append(ids[at : at + n][y])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[list[np.ndarray]] = []
        for batch in batches:
            cols = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not len(cols[0]):
                continue
            kept.append(cols)
            if cols[0][0] == cols[0][-1] == kept[0][0][0]:
                continue  # one anchor so far: its rows go on
            whole = [np.concatenate(c) for c in zip(*kept)]
            end = int(np.searchsorted(whole[0], whole[0][-1]))
            yield pairs(*[c[:end] for c in whole])
            kept = [[c[end:] for c in whole]]
        if kept:
            yield pairs(*[np.concatenate(c) for c in zip(*kept)])

    return run


def near_links(prints: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """Links (`a`, `b`) between ids of distinct fingerprints (`bits`, `id`) that differ in up to `most` bits.

    Together the links connect exactly what the relation connects; not every linked pair is listed. `most` may be
    up to 3: beyond it the halves may differ in two bits each.
    """
    if not 0 <= most <= 3:
        raise ValueError("the anchors cover up to 3 differing bits")
    low = F.lit((1 << 31) - 1).cast("long")
    sides = F.array(F.col("bits").bitwiseAND(low), F.shiftright("bits", 32).bitwiseAND(low))
    spread = (
        prints.select("bits", "id", F.posexplode(sides).alias("side", "half"))
        .select("bits", "id", "side", F.explode(_anchors(F.col("half"))).alias("anchor"))
        .select((F.col("anchor") * 2 + F.col("side")).alias("anchor"), "bits", "id")
    )
    near = spread.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_links_at_anchors(most), "a long, b long")
    return near.distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """(`doc_id`, `fingerprint`, `component_id`) for every document: its fingerprint in hexadecimal and the
    smallest doc_id it reaches over links of at most `most` differing bits.

    Equal fingerprints are one node, so a group of copies costs one row however large it is. Texts without words
    share the fingerprint 0 and are linked like any other. An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)  # makes sure a checkpoint directory is set
    prints = fingerprints(docs, words).checkpoint()
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("id")).checkpoint()
    joined = linked_components(near_links(nodes, most))
    named = nodes.join(joined, nodes["id"] == joined["node"], "left").select(
        "bits", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
