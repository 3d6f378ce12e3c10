"""SentencePiece encoding and decoding with a given model, by a batched numpy Viterbi search.

Text splits into words with their leading spaces; no piece of the models served here crosses such a border. The
distinct words of a batch are grouped by length and each group advances together, one character at a time. Hashes
of all substrings are looked up among the sorted hashes of the pieces, and every position keeps a pointer back to
the longest piece that may end there.

In a BPE model a piece may follow another only if merging the two side by side would leave them as they are. With
that condition exactly one path reaches each position, and it is the one that merging the whole word gives. So ids
equal those of the SentencePiece library, whose merges a search for the best sum of scores would not reproduce.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
WORD = re.compile(r" *[^ ]+| +")
BASE = 0x9E3779B97F4A7C15 | 1
NEVER = np.int64(1) << 40
WRAP = (1 << 64) - 1
# Characters of text handled at once; bounds a task's memory.
BATCH_CHARS = 24_000_000


def _hash(text: str) -> int:
    h = 0
    for c in text:
        h = (h * BASE + (ord(c) + 1) * 0xD6E8FEB86659FD93) & WRAP
    return h


class PieceCodec:
    """Tables of one BPE model with byte fallback. Small (a few MB), so it travels with the task."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb

        m = pb.ModelProto.FromString(model)
        if m.trainer_spec.model_type != pb.TrainerSpec.BPE or not m.trainer_spec.byte_fallback:
            raise ValueError("a BPE model with byte fallback is needed")
        if m.normalizer_spec.name != "identity" or m.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("the model must keep text as it is")
        self.prefix = " " if m.normalizer_spec.add_dummy_prefix else ""
        normal = {p.piece.replace("▁", " "): (i, p.score) for i, p in enumerate(m.pieces) if p.type == p.NORMAL}
        self.byte_ids = [i for i, p in enumerate(m.pieces) if p.type == p.BYTE]
        self.bytes_of = [b""] * len(m.pieces)
        for piece, (i, _) in normal.items():
            self.bytes_of[i] = piece.encode()
        for value, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([value])
        self.score = {p: s for p, (_, s) in normal.items()}
        self.id_of = {p: i for p, (i, _) in normal.items()}
        order = {s: k for k, s in enumerate(sorted({s for s in self.score.values()}, reverse=True), 1)}
        # One row for each piece that merging can produce, sorted by hash; the last row stands for unknown characters.
        rows = sorted((_hash(p), p) for p in normal if len(p) == 1 or len(self.merged(p, last=True)) == 2)
        at = {p: k for k, (_, p) in enumerate(rows)}
        self.keys = np.array([h for h, _ in rows], np.uint64)
        # Where each leading 20 bits start among the keys: a probe then passes `crowd` keys at most.
        self.lead = np.searchsorted(self.keys, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)).astype(np.int32)
        self.crowd = int(np.bincount((self.keys >> np.uint64(44)).astype(np.int64)).max())
        self.hashes = np.append(self.keys, np.uint64(0x5851F42D4C957F2D))
        self.ids = np.array([self.id_of[p] for _, p in rows] + [-1], np.int32)
        self.rank = np.array([order[self.score[p]] if len(p) > 1 else 0 for _, p in rows] + [0], np.int64)
        parts = [[at.get(x, len(rows)) for x in (self.merged(p, last=True) if len(p) > 1 else (p, p))] for _, p in rows]
        self.left, self.right = np.array(parts + [[len(rows)] * 2], np.int32).T
        self.longest = max(map(len, normal))
        self.widest = max(len(p) for p in normal if not p.strip(" "))
        self.powers = np.array([pow(BASE, k, 1 << 64) for k in range(self.longest + 1)], np.uint64)
        self.shift = self.powers[np.array([len(p) for _, p in rows] + [1])]

    def merged(self, word: str, last: bool = False) -> list[str]:
        """Plain merging, best score first, then leftmost. With `last`: the two parts before the final merge of
        a piece (or what is left, if merging stops earlier)."""
        parts = list(word)
        while len(parts) > (2 if last else 1):
            score, at = max(((self.score.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(pairwise(parts))))
            if score == -np.inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each substring hash among the pieces, or -1."""
        at = np.minimum(self.lead[hashes >> np.uint64(44)], len(self.keys) - 1)
        for _ in range(self.crowd):
            at = np.minimum(at + (self.keys[at] < hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, np.int32(-1))

    def stays(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether pieces a and b side by side are left alone by merging.

        Undoes the merges of both, latest first, and looks for a pair across the border that would have merged
        before either side grew on."""
        ok = np.ones(len(a), bool)
        todo = np.arange(len(a))
        next_a = np.full(len(a), NEVER)
        next_b = next_a.copy()
        while len(todo):
            joint = self.find(self.hashes[a] * self.shift[b] + self.hashes[b])
            rank = np.where(joint >= 0, self.rank[joint], NEVER)
            crossed = (rank < next_a) & (rank <= next_b) & (joint >= 0)
            ok[todo[crossed]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~crossed & ((ra > 0) | (rb > 0))
            a, b, ra, rb, todo, next_a, next_b = (x[go] for x in (a, b, ra, rb, todo, next_a, next_b))
            first = ra > rb
            next_a, next_b = np.where(first, ra, next_a), np.where(first, next_b, rb)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return ok

    def _search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece rows and lengths that end at each position of words of one length (a row of `codes` each)."""
        m, n = codes.shape
        h = np.zeros((n + 1, m), np.uint64)
        for i in range(n):
            h[i + 1] = h[i] * np.uint64(BASE) + (codes[:, i].astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        most = min(n, self.longest)
        last, length = np.full((n + 1, m), -1, np.int32), np.zeros((n + 1, m), np.int32)
        for i in range(1, n + 1):
            free = np.arange(m)
            for k in range(min(most, i), 0, -1):
                row = self.find(h[i][free] - h[i - k][free] * self.powers[k])
                if k == 1:
                    row = np.where(row < 0, len(self.keys), row)
                fits = np.flatnonzero(row >= 0)
                if k < i and len(fits):
                    fits = fits[self.stays(last[i - k][free[fits]], row[fits])]
                last[i][free[fits]], length[i][free[fits]] = row[fits], k
                free = np.delete(free, fits)
                if not len(free):
                    break
        return last, length

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in one array, with the start and the number of each word's ids in it."""
        given, words = words, [" " + w.lstrip(" ") if w.startswith("  ") else w for w in words]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts, counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        flats, total = [np.empty(0, np.int32)], 0

        def put(which, flat: np.ndarray, n) -> None:
            nonlocal total
            starts[which], counts[which] = total + np.cumsum(n) - n, n
            flats.append(flat)
            total += len(flat)

        for n in np.unique(sizes):
            members, step = np.flatnonzero(sizes == n), max(1, 2_000_000 // n)
            for part in (members[i : i + step] for i in range(0, len(members), step)):
                text = "".join([words[k] for k in part])
                codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, n)
                last, length = self._search(codes)
                out = np.full((len(part), n), -2, np.int32)
                at, rows = np.full(len(part), n), np.arange(len(part))
                while len(rows):
                    begin = at - length[at, rows]
                    out[rows, begin] = self.ids[last[at, rows]]
                    rows, at = rows[begin > 0], begin[begin > 0]
                put(part, out[out != -2], (out != -2).sum(1))
                for j in np.flatnonzero((out == -1).any(1)):  # characters without a piece become their bytes
                    word = words[part[j]]
                    whole = [
                        y
                        for at, x in enumerate(out[j].tolist())
                        if x != -2
                        for y in ([x] if x >= 0 else [self.byte_ids[v] for v in word[at].encode()])
                    ]
                    put(part[j : j + 1], np.array(whole, np.int32), np.array([len(whole)]))
        ids = np.concatenate(flats)
        for k, w in enumerate(given):
            if w.startswith("  "):
                whole = self._spaced(w, ids[starts[k] : starts[k] + counts[k]])
                put([k], whole, np.array([len(whole)]))
        return np.concatenate(flats), starts, counts

    def _spaced(self, word: str, core: np.ndarray) -> np.ndarray:
        """Ids of a word that starts with several spaces, from those of the word with one space. Only the last
        space can join the text; the others fill up the longest pieces of spaces from the left."""
        spaces = len(word) - len(word.lstrip(" "))
        alone = spaces == len(word) or core[0] == self.id_of[" "]
        spaces, tail = (spaces, core[1:]) if alone else (spaces - 1, core)
        runs = [self.id_of[" " * min(self.widest, spaces - i)] for i in range(0, spaces, self.widest)]
        return np.concatenate([np.array(runs, np.int32), tail])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has. NULL and empty texts have none."""
        known: defaultdict[str, int] = defaultdict()
        known.default_factory = known.__len__  # a new word gets the next number
        used, sizes = [], []
        for t in texts:
            w = WORD.findall(self.prefix + t.replace("▁", " ")) if t else []
            used.append(np.fromiter(map(known.__getitem__, w), np.int64, len(w)))
            sizes.append(len(w))
        if not known:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        ids, starts, counts = self.encode_words(list(known))
        words = np.concatenate(used)
        n = counts[words]
        ends = np.cumsum(n)
        flat = ids[np.arange(ends[-1]) + np.repeat(starts[words] - (ends - n), n)]
        return flat, np.diff(np.r_[0, ends][np.r_[0, np.cumsum(sizes)].astype(int)])

    def decode(self, ids: list[int]) -> str:
        """The text of ids. Gives back what was encoded, except that U+2581, the model's own mark for a space,
        becomes a space."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def _parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch with up to BATCH_CHARS of text each; a longer text has a range of its own."""
    start = size = 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if size and size + n > BATCH_CHARS:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def encode_documents(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """(`doc_id`, `token_ids`, `n_tokens`, `round_trip`) of each whole text: its ids, and whether decoding them
    gives the text back. NULL and empty texts have no ids. Nothing is shuffled; repeated documents give repeated rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, end in _parts(b.column("text")):
                part = b.slice(start, end - start)
                texts = part.column("text").to_pylist()
                ids, counts = codec.encode(texts)
                ends = np.cumsum(counts)
                same = [
                    codec.decode(ids[e - n : e].tolist()) == (t or "").replace("▁", " ")
                    for t, e, n in zip(texts, ends, counts)
                ]
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists, pa.array(counts), pa.array(same)],
                    ["doc_id", "token_ids", "n_tokens", "round_trip"],
                )

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean"
    )


def load_codec(path: str | None = None) -> PieceCodec:
    """A model from a file on the machine that starts the job; by default MODEL in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return PieceCodec(f.read())


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), load_codec())
