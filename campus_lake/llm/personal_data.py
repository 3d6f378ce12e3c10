"""Personal data in texts, by weak supervision.

Four kinds are found by pattern alone: mail addresses, IP addresses, payment cards and phone numbers. Secrets such
as passwords, tokens and access keys have no fixed form. For those, every code-like string is a candidate, and
labelers vote on it: a format pattern, a gazetteer of words that name secrets, the context before it, and the mix of
its characters. Expectation-maximisation over the counts of vote patterns estimates how reliable each labeler is, and
the resulting probabilities train a logistic classifier that decides on every candidate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_lake.sources.lake import shared_root

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
Span = tuple[str, int, int]

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that fails once fails from each of its digits, so only its first is tried.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CODE = re.compile(r"[A-Za-z0-9_+/-]{12,}")

SECRET_FORMAT = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_\w{20,}|sk-\w{20,}|[0-9a-f]{16,}")
# Words that name a secret when they stand right before it.
SECRET_NAMES = "password passwd pwd passphrase secret token apikey api_key access_key private_key credential".split()
NAMED = re.compile(rf"(?i)(?:{'|'.join(SECRET_NAMES)})\W{{0,5}}$")
# Shorter values count as candidates right after such a word: any text after `=`, letters with digits after `:` or a space.
SHORT = re.compile(
    rf"(?i)(?:{'|'.join(SECRET_NAMES)})[\"']?(?:\s?=\s?[\"']?|(?:\s?:\s?|\s)[\"']?(?=[^\s\"',;]*[0-9])(?=[^\s\"',;]*[a-z]))([^\s\"',;<>=]{{4,}})"
)
ROOTS = ("pass", "pwd", "secret", "token", "key", "credential")
ASSIGNED = re.compile(r"[=:]\s?[\"']?$")
LABELERS = 4


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    d = [int(x) for x in reversed(digits)]
    return (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Goes from one @ to the next: what precedes it is read backwards, so long words cost no more than their length."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = LOCAL.match(text[max(done, text.rfind("@", done, at) + 1) : at][::-1])
        after = DOMAIN.match(text, at + 1) if before else None
        if after:
            yield "email", at - before.end(), after.end()
            done = after.end()
        at = text.find("@", max(done, at + 1))


def base_spans(text: str) -> list[Span]:
    """Spans of the four fixed kinds as (kind, start, end), by kind, then start. Leftmost matches of each pattern
    that don't overlap; those that fail their kind's check are dropped."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if max(map(int, (x[-4:] if not x[:-4].strip("0") else "999" for x in m[0].split(".")))) <= 255]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def candidates(text: str, taken: list[Span]) -> list[tuple[int, int, str]]:
    """Code-like strings outside the `taken` spans as (start, end, traits): one letter per labeler (y, n, or - for no
    opinion), then the classifier's features."""
    out = []
    low = text.lower()
    if any(r in low for r in ROOTS):
        for m in SHORT.finditer(text):
            a, b = m.span(1)
            if b - a < 12 and not any(x < b and a < y for _, x, y in taken):
                # Their form says nothing.
                assigned = "y" if ASSIGNED.search(text[max(0, a - 24) : a]) else "-"
                out.append((a, b, f"-y{assigned}-00000"))
    for m in CODE.finditer(text):
        w = m[0]
        digits = sum("0" <= c <= "9" for c in w)
        if not digits or any(a < m.end() and m.start() < b for _, a, b in taken):
            continue
        before = text[max(0, m.start() - 24) : m.start()]
        upper, share = w.upper() == w, digits / len(w)
        changes = sum((a.isdigit()) != (b.isdigit()) for a, b in zip(w, w[1:]))
        votes = (
            "y" if SECRET_FORMAT.fullmatch(w) else "n",
            "y" if NAMED.search(before) else "-",
            "y" if ASSIGNED.search(before) else "-",
            "y" if changes >= 4 else "n" if changes <= 1 else "-",
        )
        features = (min(len(w) // 8, 5), min(int(share * 5), 4), int(upper), min(changes // 2, 4), int("-" in w or "/" in w))
        out.append((*m.span(), "".join(votes) + "".join(map(str, features))))
    return out


def joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def scan(docs: DataFrame) -> DataFrame:
    """One pass over the texts: (`doc_id`, `base` spans, `candidates`)."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("traits", pa.string())])
    schema = "doc_id long, base array<struct<kind string, start long, end long>>, candidates array<struct<start long, end long, traits string>>"
    based = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            base, more = [], []
            for t in b.column("text"):
                text = t.as_py() or ""
                spans = base_spans(text)
                base.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                more.append([dict(zip(("start", "end", "traits"), c)) for c in candidates(text, spans)])
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(base, pa.list_(based)), pa.array(more, pa.list_(span))],
                ["doc_id", "base", "candidates"],
            )

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (1 yes, -1 no, 0 none) with their counts.

    Returns each pattern's probability of being a secret, and each labeler's chances of (yes, no) given a secret and
    given none. The start is the share of yes among a pattern's votes."""
    p = ((votes > 0).sum(1) + 0.5) / ((votes != 0).sum(1) + 1.0)
    for _ in range(rounds):
        chance = np.empty((2, 2, votes.shape[1]))  # truth, vote, labeler
        for z, w in enumerate((counts * p, counts * (1 - p))):
            yes, no = (w @ (votes > 0)) + 1, (w @ (votes < 0)) + 1
            chance[z] = yes / (yes + no), no / (yes + no)
        prior = (counts @ p + 1) / (counts.sum() + 2)
        odds = np.log(prior / (1 - prior)) + (
            (votes > 0) * np.log(chance[0, 0] / chance[1, 0]) + (votes < 0) * np.log(chance[0, 1] / chance[1, 1])
        ).sum(1)
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p, chance


def train_classifier(traits: list[str], counts: list[int]) -> dict[str, float]:
    """Probability of a secret for each kind of candidate: logistic regression on votes and features, fitted by
    Newton's method to the labels that the votes imply."""
    if not traits:
        return {}
    n = np.array(counts, float)
    votes = np.array([[{"y": 1, "n": -1, "-": 0}[c] for c in t[:LABELERS]] for t in traits])
    label, _ = reliabilities(votes, n)
    x = np.c_[np.ones(len(traits)), votes, [[int(c) for c in t[LABELERS:]] for t in traits]]
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (label - p)) - w
        w += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
    return dict(zip(traits, (1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))).tolist()))


def _secret_traits(seen: DataFrame) -> list[str]:
    """Votes and features of the candidates that count as secrets, learned from all of them. There are a few thousand
    combinations at most, and only their tally reaches the driver."""
    tally = seen.select(F.explode("candidates.traits").alias("t")).groupBy("t").count().orderBy("t").collect()
    chance = train_classifier([r["t"] for r in tally], [r["count"] for r in tally])
    return [t for t, p in chance.items() if p > 0.5]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(`doc_id`, `found`): the spans of each text as structs (kind, start, end), in code points, by kind, then start.

    NULL and empty texts have no spans; repeated rows are scanned each.
    """
    shared_root(docs.sparkSession)  # makes sure a checkpoint directory is set
    seen = scan(docs).checkpoint()
    secret = _secret_traits(seen)
    kept = F.filter("candidates", lambda c: c["traits"].isin(secret))
    more = F.transform(kept, lambda c: F.struct(F.lit("secret").alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return seen.select("doc_id", F.concat("base", more).alias("found"))


def redact(docs: DataFrame) -> DataFrame:
    """`docs` with every span replaced by its kind in angle brackets, as in `<email>`; `n_chars`, where there is such a
    column, is counted anew. Rows without personal data are unchanged, a NULL text included. Every row is redacted by its
    own text, whatever its doc_id."""
    secret = set(_secret_traits(scan(docs)))

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            if not text:
                return text
            spans = base_spans(text)
            spans += [("secret", a, b) for a, b, traits in candidates(text, spans) if traits in secret]
            out, at = [], 0
            for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
                if start >= at:
                    out += [text[at:start], f"<{kind}>"]
                at = max(at, end)
            return "".join([*out, text[at:]])

        return texts.map(one)

    new = docs.withColumns({"text": clean("text"), "_old": F.col("text")})
    if "n_chars" in docs.columns:
        changed = ~F.col("text").eqNullSafe(F.col("_old"))
        new = new.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return new.select(*docs.columns)


def document_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the spans found by pattern, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    texts = F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    base = F.filter("_all", lambda s: ~s.startswith("secret"))
    kinds = F.transform("found", lambda s: s["kind"])
    count = {f"n_{k}": F.size(kinds) - F.size(F.array_remove(kinds, k)) for k in KINDS}
    count = {name: c.cast("long") for name, c in count.items()}
    return (
        found.withColumns(count | {"_all": texts})
        .withColumns({"base_sha256": F.sha2(F.array_join(base, ","), 256), "spans": F.array_join("_all", ",")})
        .drop("found", "_all")
    )
