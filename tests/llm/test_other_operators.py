"""URL filters, nearest neighbours and the SentencePiece codec on small rows made up for the test."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from campus_lake.llm import nn_descent, sentencepiece_codec, url_filters
from campus_lake.sources.lake import shared_root


def test_urls(spark):
    # Made-up addresses under reserved names.
    cases = {
        None: ("", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de": ("example.net", "/de", "net/", "block"),
        "http://example.net?en/": ("example.net", "", None, "allow"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "https://x.example.com/de/1": ("x.example.com", "/de/1", "example.com/de/", "block"),
        "https://ads.example.org/fr/": ("ads.example.org", "/fr/", "org/fr/", "allow"),
        "https://my-ads.example.org/a": ("my-ads.example.org", "/a", None, "block"),
    }
    urls = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, host string")
    got = url_filters.judge_urls(urls, url_filters.SITE_RULES + url_filters.WORD_RULES).collect()
    assert len(got) == 2 * len(cases)
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in got)
    assert url_filters.judge_urls(urls.limit(0), url_filters.SITE_RULES).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    v = rng.standard_normal((600, 16)).astype(np.float32)
    v[300:330] = v[0]  # copies of one vector
    rows = [(i, [float(y) for y in x]) for i, x in enumerate(v)]
    rows += [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] + [1.0] * 15), (1080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nn_descent.nearest(table, F.col("vec_id") % 20 == 0, 20).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 600, 20))
    hits = 0
    for q, ranks in found.items():
        score = v.astype(float) @ v[q].astype(float)
        order = [i for i in np.lexsort((np.arange(600), -np.round(score, 9))) if i != q][:20]
        assert sorted(ranks) == list(range(1, 21))
        assert all(s == pytest.approx(score[i]) for i, s in ranks.values())
        hits += len(set(order) & {i for i, _ in ranks.values()})
    assert hits >= 0.9 * 20 * len(found)
    assert nn_descent.nearest(table.limit(0), F.lit(True)).count() == 0


def _found_share(spark, v):
    """Share of the true 20 nearest that are found for every twentieth vector."""
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(v)), "embedding": pa.array(list(v))}))
    found = {(r.query_id, r.vec_id) for r in nn_descent.nearest(table, F.col("vec_id") % 20 == 0, 20).collect()}
    asked = range(0, len(v), 20)
    score = v[asked].astype(float) @ v.astype(float).T
    score[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-score, axis=1)[:, :20]
    return np.mean([(q, i) in found for q, row in zip(asked, best.tolist()) for i in row])


def test_neighbours_among_near_copies(spark):
    rng = np.random.default_rng(5)
    v = rng.standard_normal((1800, 16))
    v[::3] = v[0] + 0.0003 * rng.standard_normal((600, 16))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    assert _found_share(spark, v.astype(np.float32)) >= 0.95


def test_the_graph_finds_neighbours_across_cells(spark, monkeypatch):
    for name, value in (("CELL", 60), ("CELLINGS", 2)):
        monkeypatch.setattr(nn_descent, name, value)
    v = np.random.default_rng(8).standard_normal((3000, 16)).astype(np.float32)
    assert _found_share(spark, v) >= 0.95


def test_turns_find_neighbours_and_leave_only_the_result(spark, monkeypatch):
    for name, value in (("CELL", 200), ("SENT", 40_000), ("ASKED", 500)):
        monkeypatch.setattr(nn_descent, name, value)
    root = shared_root(spark)
    before = {path for path, _, files in os.walk(root) if files}
    v = np.random.default_rng(9).standard_normal((1500, 16)).astype(np.float32)
    assert _found_share(spark, v) >= 0.95
    assert len({path for path, _, files in os.walk(root) if files} - before) == 1


def test_a_large_vector_changes_no_other(spark):
    v = np.random.default_rng(6).standard_normal((1200, 16)).astype(np.float32)
    v[7] *= 1e7
    assert _found_share(spark, v) >= 0.95


@pytest.fixture(scope="module")
def codec():
    return sentencepiece_codec.load_codec()


def test_ids_equal_the_library(codec):
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    r = random.Random(4)
    pieces = [p for p in codec.id_of if p.strip()]
    texts = ["", " ", "   a  b", "\n\n  x\t", "日本語 🎉 é\x00", "x" + " " * 40 + "y", "z" * 700]
    texts += ["".join(r.choice(pieces) for _ in range(r.randint(1, 12))) for _ in range(2000)]
    ids, counts = codec.encode(texts)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == library.encode(texts)
    assert [codec.decode(p.tolist()) for p in parts] == texts


def test_documents_round_trip(spark, codec):
    rows = [(1, None), (2, ""), (3, "plain text"), (3, "plain text"), (4, "é " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sentencepiece_codec.encode_documents(docs, codec).collect()
    assert len(got) == 5 and all(r.round_trip and r.n_tokens == len(r.token_ids) for r in got)
    assert sentencepiece_codec.encode_documents(docs.limit(0), codec).count() == 0
