"""Embedding whitening against numpy's eigenvectors, on small vectors made up for the test."""

import numpy as np
import pytest

from campus_lake.llm.whitening import fit_whitening, identity_error, principal_components

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_components_match_numpy():
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (2, 2), (7, 7), (12, 5), (33, 33)):
        a = rng.standard_normal((rank, size)) * np.logspace(0, -5, size)
        values, vectors = principal_components(a.T @ a)
        want = np.linalg.svd(a, compute_uv=True)
        assert len(values) == rank
        np.testing.assert_allclose(np.sqrt(values), want[1][:rank], rtol=1e-6)
        np.testing.assert_allclose(np.abs((vectors * want[2][:rank]).sum(1)), 1, atol=1e-6)
    assert len(principal_components(np.zeros((3, 3)))[0]) == 0
    values, vectors = principal_components(np.eye(4) * 2)
    np.testing.assert_allclose(values, 2)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)


def test_equals_plain_version(spark):
    rng = np.random.default_rng(2)
    v = (rng.standard_normal((400, 10)) * np.linspace(1, 0.1, 10)).astype(np.float32)
    v[100:220] = v[0]  # copies of one vector
    odd = [(1000, None, ""), (1001, [None] * 10, ""), (1002, [float("nan")] * 10, ""), (1003, [float("inf")] * 10, ""), (1004, [], ""), (1005, [1.0], "")]
    rows = [(i, [float(y) for y in x], "") for i, x in enumerate(v)] + [(None, [float(y) for y in v[5]], "")] + odd
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = fit_whitening(frame, 4)
    x = np.floor(1024 * np.r_[v, v[5:6]].astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    assert (model.n, model.sums.tolist()) == (n, sums.tolist())
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    np.testing.assert_allclose(model.eigenvalues, values[::-1][:4], rtol=1e-9)
    np.testing.assert_allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    out = model.apply(frame)
    got = {r["vec_id"]: r for r in out.collect()}
    assert len(got) == n
    want = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    for i in range(400):
        assert int(got[i]["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        np.testing.assert_allclose(np.abs(got[i]["whitened"]), np.abs(want[i]), atol=1e-7)
    assert identity_error(out, model) < 1e-9


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [None]])
def test_no_spread_no_components(spark, vectors):
    frame = spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)
    model = fit_whitening(frame)
    out = model.apply(frame)
    assert [list(r["whitened"]) for r in out.collect()] == [[] for v in vectors if v]
    assert identity_error(out, model) == 0


def test_fewer_components_than_asked(spark):
    frame = spark.createDataFrame([(i, [float(i % 7), 2.0 * (i % 7), 1.0], "") for i in range(50)], SCHEMA)
    model = fit_whitening(frame)
    assert len(model.eigenvalues) == 1
    assert model.explained[0] == pytest.approx(1)


def test_deviation_beyond_64_bits_is_exact(spark):
    frame = spark.createDataFrame([(i, [3e5 * (i % 3), 1.0], "") for i in range(3000)], SCHEMA)
    model = fit_whitening(frame)
    row = model.apply(frame).where("vec_id = 0").first()
    assert int(row["deviation"]) == (3000 * 100_000 - int(model.sums[0])) ** 2 > 2**63


def test_deviation_of_a_huge_entry(spark):
    frame = spark.createDataFrame([(i, [2.0**29 if i == 7 else float(i), 1.0], "") for i in range(100)], SCHEMA)
    model = fit_whitening(frame)
    got = {r["vec_id"]: int(r["deviation"]) for r in model.apply(frame).collect()}
    x = [1024 * (2**29 if i == 7 else i) + 100_000 for i in range(100)]
    assert got == {i: (100 * a - sum(x)) ** 2 for i, a in enumerate(x)}
