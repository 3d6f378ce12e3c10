"""Corpus operators against plain versions that try everything, on random rows made up for the test."""

import random
import re
from collections import Counter
from math import exp, log10
from zlib import crc32

import numpy as np
import pytest

from campus_lake.llm import interpolated_lm, personal_data, quality_classifier, source_mixing, url_filters
from campus_lake.llm.interpolated_lm import learn_weights

RNG = random.Random(7)


def urls():
    hosts = ["example.net", "a.example.net", "EXAMPLE.com", "x.example.com", "notexample.com", "shop.org", "deep.sub.shop.org", "net", "ads.shop.org"]
    paths = ["", "/", "/en/", "/en/x", "/de/", "/de", "/fr/a?net/", "/tracker/1", "#/en/"]
    return ["https://" + RNG.choice(hosts) + RNG.choice(paths) for _ in range(300)] + [None, "", "mailto:a", "://", "x://example.net/en/"]


RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de", "block"), ("org/fr/", "allow"), ("shop.org", "block"), ("shop.org/tracker/1", "allow")]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
    host = host.lower()
    fits = []
    for name, verdict in RULES:
        h, _, p = name.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((len(name), name, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


@pytest.mark.parametrize("as_table", [False, True])
def test_url_rules_try_every_rule(spark, as_table):
    rows = urls()
    rules = [url_filters.site_rule(*r) for r in RULES]
    if as_table:
        rules = url_filters.site_rule_table(spark.createDataFrame([*RULES, RULES[0], (None, "block")], "name string, verdict string"))
    got = url_filters.judge_urls(spark.createDataFrame([(u,) for u in rows], "url string"), rules).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == plain_verdict(r["url"]), r["url"]


def plain_spans(text):
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m)]


def test_personal_data_equals_plain_patterns():
    parts = ["a@b.c", "@", ".", "-", " ", "1", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "x", "é", "255.", "..", "+", "00", "a.b@", "%"]
    for _ in range(4000):
        text = "".join(RNG.choices(parts, k=RNG.randint(1, 12)))
        assert personal_data.base_spans(text) == plain_spans(text), text


def test_copies_follow_the_poisson_distribution():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 40_000)
    for mean in (0.0, 0.3, 2.5, 40.0, 1200.0):
        n = source_mixing.poisson_copies(keys, np.full(len(keys), mean))
        assert n.mean() == pytest.approx(mean, abs=5 * (mean / len(keys)) ** 0.5 + 1e-12)
        assert n.var() == pytest.approx(mean, rel=0.05, abs=0.02)
        if 0 < mean < 1:
            assert (n == 0).mean() == pytest.approx(exp(-mean), abs=0.01)


def test_mix_reaches_the_target_weights(spark):
    rows = [(i, "x" * 50, s) for i, s in enumerate(["a"] * 4000 + ["b"] * 1000 + ["c"] * 500)]
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), {"a": 1, "b": 1, "d": 5}, epochs=2)
    n = Counter(r["source"] for r in mixed.collect())
    assert set(n) == {"a", "b"}
    assert n["a"] == pytest.approx(5500, rel=0.05) and n["b"] == pytest.approx(5500, rel=0.06)


def test_scores_equal_a_plain_mixture(spark, monkeypatch):
    words = "red green blue one two".split()
    docs = {i: " ".join(RNG.choices(words, weights=[9, 5, 3, 1, 1], k=RNG.randint(0, 12))) for i in range(400)}
    fold = {i: crc32(str(i).encode()) % 7 for i in docs}
    tokens = {i: [*t.split(), None] for i, t in docs.items()}
    train = [tokens[i] for i in docs if fold[i] != 2]
    count = Counter(w for t in train for w in t)
    pair = Counter((a, b) for t in train for a, b in zip([None, *t], t))
    before = Counter(a for t in train for a in [None, *t[:-1]])
    total, vocabulary = sum(count.values()), len(count)
    learned = []

    def learn(seen):
        learned.append(learn_weights(seen))
        return learned[0]

    monkeypatch.setattr(interpolated_lm, "learn_weights", learn)
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in interpolated_lm.score_documents(frame).collect()}
    for i, t in tokens.items():
        score = 0.0
        for a, b in zip([None, *t], t):
            w = learned[0][int(np.ceil(np.log2(before[a] + 1)))]
            score += log10(w[0] * pair[a, b] / before[a] + w[1] * count[b] / total + w[2] / (vocabulary + 1))
        assert got[i]["score"] == pytest.approx(score)


def test_sparse_sites_lean_on_the_corpus(spark):
    good = "The people of the town came to see the river in the evening and walked home along the old road. " * 3
    bad = "$$ BUY ## NOW !! 999 ** " * 12
    rows = [(i, good if i % 10 else bad, "big", "x") for i in range(600)]
    rows += [(1000 + i, bad if i % 10 else good, "poor", "x") for i in range(600)] + [(2000, bad, "tiny", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(r[0], int(r[1] == good), 0) for r in rows if r[0] % 3 == 0], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r for r in quality_classifier.classify(docs, labels).collect()}
    assert len(got) == len(rows)
    assert got[1]["site_prior"] > 0.8 > 0.2 > got[1001]["site_prior"]
    # One bad document moves its site only part of the way from the corpus mean.
    assert got[1001]["site_prior"] < got[2000]["site_prior"] < got[1]["site_prior"]
    assert all(r["kept"] == (text == good) for i, text, *_ in rows if (r := got[i]))
