"""Identity clusters against a brute-force union-find; sketches against exact answers and their bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd
import pytest

from campus_lake.jobs import analyses as J
from campus_lake.plans.identity import identity_clusters
from campus_lake.plans.sketches import APPROX_FREQUENT_ABSENTEES_SQL
from tests.compare import assert_same, duck
from tests.conftest import scale_dir


def _union_find_clusters(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str)] = min(ra, rb, key=str)

    for i, m in pairs:
        find(("i", i))
        if m is not None:
            union(("i", i), ("m", m))
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        ids = sorted(v for k, v in members if k == "i")
        mats = sorted(v for k, v in members if k == "m")
        for i in ids:
            out[i] = (ids[0], len(ids), len(mats), mats)
    return out


def test_identity_clusters_match_union_find(spark):
    raw = spark.read.parquet(scale_dir("odd") + "/etudiants.parquet")
    pairs = [(r.id, r.matricule) for r in raw.select("id", "matricule").collect()]
    expected = _union_find_clusters(pairs)
    got = {r.id: (r.cluster_id, r.nb_ids, r.nb_matricules, list(r.matricules)) for r in identity_clusters(raw).collect()}
    assert got == expected
    assert any(v[2] >= 2 for v in got.values())


def test_identity_clusters_chain(spark):
    # Made-up links: 1-A, 2-A, 2-B, 3-B joins three ids through two registration numbers; 4 stands alone.
    raw = spark.createDataFrame([(1, "A"), (2, "A"), (2, "B"), (3, "B"), (4, None)], "id bigint, matricule string")
    got = {r.id: (r.cluster_id, r.nb_ids, r.nb_matricules, list(r.matricules)) for r in identity_clusters(raw).collect()}
    assert got == {1: (1, 3, 2, ["A", "B"]), 2: (1, 3, 2, ["A", "B"]), 3: (1, 3, 2, ["A", "B"]), 4: (4, 1, 0, [])}


def _clean(spark, name, d):
    from campus_lake.jobs import silver as JS

    return getattr(JS, name)(spark, d).toPandas()


def test_grade_quantiles_within_rank_bounds(spark):
    d = scale_dir("sf0.01")
    got = J.approx_grade_quantiles(spark, d).toPandas().set_index("cours_id", drop=False)
    grades = _clean(spark, "clean_grades", d)
    for cid, g in grades.groupby("cours_id", dropna=False):
        vals = sorted(g["note_finale"])
        n = len(vals)
        row = got.loc[cid] if not pd.isna(cid) else got[got["cours_id"].isna()].iloc[0]
        assert row["nb_notes"] == n
        for q, col in ((0.25, "q1"), (0.5, "mediane"), (0.75, "q3")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert any(abs(r - target) <= 0.01 * n for r in ranks), (cid, col)
        assert row["q1"] <= row["mediane"] <= row["q3"]


def test_distinct_enrolled_within_bounds(spark):
    d = scale_dir("sf0.01")
    got = J.approx_distinct_enrolled(spark, d).toPandas()
    enr = _clean(spark, "clean_enrolments", d)
    exact = enr.groupby(["cours_id", "annee_academique"], dropna=False).agg(
        n=("id", "size"), d=("etudiant_id", "nunique")
    ).reset_index()
    m = got.merge(exact, on=["cours_id", "annee_academique"], how="outer")
    assert len(m) == len(got) == len(exact)
    assert (m["nb_inscriptions"] == m["n"]).all()
    small = m[m["d"] < 100]
    assert (small["nb_etudiants_approx"] == small["d"]).all()
    assert ((m["nb_etudiants_approx"] - m["d"]).abs() <= 0.05 * m["d"]).all()
    assert (m["nb_etudiants_approx"] <= m["nb_inscriptions"]).all()


def test_frequent_absentees_bounds(spark):
    d = scale_dir("sf0.01")
    got = J.approx_frequent_absentees(spark, d).toPandas().set_index("etudiant_matricule")
    ab = _clean(spark, "clean_absences", d)
    n = len(ab)
    counts = ab["etudiant_matricule"].dropna().value_counts()
    for m, c in counts.items():
        if c >= 0.002 * n:
            assert m in got.index
            assert abs(got.loc[m, "nb_absences_estime"] - c) <= 0.0005 * n
        if c < 0.001 * n:
            assert m not in got.index


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_absentees_match_their_exact_statement(spark, scale):
    d = scale_dir(scale)
    assert_same(J.approx_frequent_absentees(spark, d), duck(d), APPROX_FREQUENT_ABSENTEES_SQL)
