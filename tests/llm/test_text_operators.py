"""Operators on texts, each against a plain version on small rows made up for the test."""

import re
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from campus_lake.llm import (
    interpolated_lm,
    personal_data,
    quality_classifier,
    quality_rules,
    simhash,
    source_mixing,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The river ran past the old mill and the people of the town came to see it in the evening. " * 3
# Made up: odd and repeated texts, numbers that look like personal data, none of them real.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Two words",
    PROSE,
    PROSE + "Then it rained.",
    PROSE,
    "a b c\na b c\n\n a b c",
    "É à ü ß 日本語 テキスト " * 20,
    "x" * 5000,
    "THE!! END!! " * 40,
    "write to ann.b@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.255",
    "password=ab12cd34ef56ab78cd and 10.0.0.256 and 4111 1111 1111 1112 a@b @ c@d.e.f",
] + [" ".join(np.random.default_rng(k).choice(PROSE.split(), 80)) for k in range(30)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", None][i % 2], f"src{i % 3}", 7, 1) for i, t in enumerate(TEXTS)]
    # Extra columns whose names clash with those of results and of intermediate steps.
    schema = "doc_id long, text string, lang string, source string, n_words long, copy int"
    return spark.createDataFrame(rows, schema).repartition(3).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def words(text):
    return WORD.findall(text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def test_quality_measures(docs):
    got = by_id(quality_rules.judge(docs))
    for i, t in enumerate(TEXTS):
        w = words(t)
        windows = list(zip(w, w[1:], w[2:]))
        count = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if count[x] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if words(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", t or ""))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(repeated),
        ), t
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r.base_failed and r.kept)


def test_simhash_groups_match_all_pairs(docs):
    def plain(t):
        w = ascii_lower(t).encode().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[k : k + 3]), 42) for k in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    bits = [plain(t) for t in TEXTS]
    group = list(range(len(bits)))
    for _ in bits:
        group = [min(group[j] for j in range(len(bits)) if (bits[i] ^ bits[j]).bit_count() <= 3) for i in range(len(bits))]
    got = by_id(simhash.near_duplicates(docs))
    assert [(got[i].fingerprint, got[i].component_id) for i in range(len(bits))] == [
        (f"{b:016x}", g) for b, g in zip(bits, group)
    ]


def test_anchors_lose_no_link(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rng.choice(64, k, replace=False))) for k in (1, 2, 3, 3, 4, 5)]
    values = np.unique(np.concatenate([base, *[base ^ f for f in flips]]))
    rows = [(int(v), i) for i, v in enumerate(values.view(np.int64))]
    links = simhash.near_links(spark.createDataFrame(rows, "bits long, id long")).collect()
    near = {(i, j) for i in range(len(values)) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= 3}
    assert {(max(x), min(x)) for x in links} <= near

    def components(pairs):
        label = list(range(len(values)))
        for _ in range(len(values)):
            for a, b in pairs:
                label[a] = label[b] = min(label[a], label[b])
        return label

    assert components(links) == components(near)


def test_personal_data_base_spans(docs):
    got = by_id(personal_data.find_personal_data(docs))
    assert [tuple(s)[0] for s in got[12].found] == ["email", "ip", "card", "phone"]
    found = [TEXTS[13][s.start : s.end] for s in got[13].found]
    assert "c@d.e.f" in found and "10.0.0.256" not in found
    assert not got[0].found and not got[5].found
    clean = by_id(personal_data.redact(docs))
    assert clean[12].text == "write to <email> or <phone>, card <card>, host <ip>"
    assert clean[0].text is None and clean[5].text == PROSE


def test_secrets_are_learned_from_votes():
    # Votes: format, name, assignment, mix of characters; then features.
    traits = ["yyyy25141", "yy-y25141", "y--y25141", "n--n10000", "n---10100"]
    chance = personal_data.train_classifier(traits, [200, 50, 80, 500, 300])
    assert min(chance[t] for t in traits[:3]) > 0.5 > max(chance[t] for t in traits[3:])


def test_language_model_base_and_gain(docs):
    tokens = {i: words(ascii_lower(t)) + [None] for i, t in enumerate(TEXTS)}
    held = {i: crc32(str(i).encode()) % 7 == 2 for i in tokens}
    count = Counter(x for i, w in tokens.items() if not held[i] for x in w)
    total = sum(count.values())
    got = by_id(interpolated_lm.score_documents(docs))
    for i, w in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(w), sum(count[x] > 0 for x in w), total)
        assert r.base_score == pytest.approx(sum(log10((count[x] + 1) / (total + len(count) + 1)) for x in w))
    prose = [r for r in got.values() if r.held_out and r.n_tokens > 50]
    assert sum(r.score for r in prose) > sum(r.base_score for r in prose)


def test_mixing_reaches_target_weights(spark):
    rows = [(i, "word " * 20, "big" if i % 10 else "small", 1) for i in range(6000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    mixed = source_mixing.mix_sources(many, {"big": 1.0, "small": 1.0})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 3000) < 250 and abs(counts["small"] - 3000) < 450
    assert mixed.columns == many.columns
    draws = source_mixing.poisson_copies(np.arange(50_000), np.full(50_000, 2.5))
    assert abs(draws.mean() - 2.5) < 0.05 and abs(draws.var() - 2.5) < 0.1


def test_classifier_on_held_out_labels(spark):
    junk = ["AB!! CD!! EF## GH%% " * 10, "stupid words and good sense in a plain line of text " * 5]
    rows = [(i, junk[0] if i % 4 == 0 else junk[1] if i % 4 == 1 else f"a plain line of text number {i} " * 6) for i in range(400)]
    many = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"source": F.concat(F.lit("s"), F.col("doc_id") % 5), "lang": F.lit(None).cast("string")}
    )
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 4 == 1)) for i in range(200)], "doc_id long, quality int, toxic int")
    got = by_id(quality_classifier.classify(many, labels))
    assert all((got[i].kept, got[i].toxic) == (i % 4 > 1, i % 4 == 1) for i in range(200, 400))

