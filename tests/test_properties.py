"""Properties the rules must keep whatever the layout of their input: row order, partitioning and repeated
landings change nothing, marts keep their base tables' row counts, and exact arithmetic is exact."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campus_lake.functions.numeric import mean_finish, mean_parts
from campus_lake.operators.dedupe import dedupe
from campus_lake.plans import marts as M
from campus_lake.plans import reports as R
from campus_lake.plans import silver as S
from campus_lake.sources.raw import RawTables
from tests.compare import rows_of_spark
from tests.conftest import scale_dir

SILVER = ["etudiants", "cours", "notes", "inscriptions", "departements", "feedbacks_cours", "absences"]


def _silver(raw_of):
    return {t: S.SILVER_TABLES[t][1](raw_of(S.SILVER_TABLES[t][0])) for t in SILVER}


def _marts(s):
    gs, ab = M.student_grade_stats(s["notes"]), M.student_absence_stats(s["absences"])
    return {
        "profile": M.student_profile(s["etudiants"], s["departements"], gs, ab),
        "courses": M.course_performance(s["cours"], s["inscriptions"], s["notes"]),
        "departments": M.department_stats(s["departements"], s["etudiants"], s["cours"]),
        "risk": M.student_risk(s["etudiants"], gs, ab, ordered=False),
        "satisfaction": M.course_satisfaction(s["feedbacks_cours"]),
    }


def _same(a, b):
    assert Counter(rows_of_spark(a)) == Counter(rows_of_spark(b))


@pytest.fixture(scope="module")
def odd(spark):
    return RawTables(spark, scale_dir("odd"))


def test_row_order_and_partitioning_change_nothing(spark, odd):
    def shuffled(t):
        return odd[t].repartition(7).orderBy(F.rand(seed=11)).repartition(5)

    base, moved = _silver(lambda t: odd[t]), _silver(shuffled)
    for t in SILVER:
        _same(moved[t], base[t])
    mb, mm = _marts(base), _marts(moved)
    for name in mb:
        _same(mm[name], mb[name])


def test_rows_landed_twice_change_nothing(spark, odd):
    base = _silver(lambda t: odd[t])
    twice = _silver(lambda t: odd[t].unionByName(odd[t]))
    for t in SILVER:
        _same(twice[t], base[t])
    mb, mt = _marts(base), _marts(twice)
    for name in mb:
        _same(mt[name], mb[name])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_marts_keep_their_base_tables_row_counts(spark, scale):
    raw = RawTables(spark, scale_dir(scale))
    s = _silver(lambda t: raw[t])
    m = _marts(s)
    assert m["profile"].count() == s["etudiants"].count()
    assert m["courses"].count() == s["cours"].count()
    assert m["departments"].count() == s["departements"].count()
    active = s["etudiants"].where(F.col("statut") == "actif").count()
    assert m["risk"].count() == active


def test_histogram_counts_sum_to_the_non_null_count(spark, odd):
    s = _silver(lambda t: odd[t])
    profile = _marts(s)["profile"]
    hist = R.average_distribution(profile)
    assert hist.agg(F.sum("nb_etudiants")).first()[0] == profile.where(F.col("moyenne_generale").isNotNull()).count()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2000), min_size=1, max_size=30))
def test_exact_mean_rounds_half_up(spark, hundredths):
    df = spark.createDataFrame([(h / 100.0,) for h in hundredths], "x DOUBLE")
    got = df.agg(*mean_parts("x", "m")).select(mean_finish("m")).first()[0]
    exact = (Decimal(sum(hundredths)) / Decimal(100 * len(hundredths))).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert got == float(exact)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3) | st.none(), st.integers(0, 5), st.integers(0, 5)), min_size=1, max_size=25))
def test_dedupe_keeps_the_greatest_row_per_key(spark, rows):
    df = spark.createDataFrame(rows, "k INT, a INT, b INT")
    got = sorted(rows_of_spark(dedupe(df, ["k"], [F.col("a").desc(), F.col("b").desc()])), key=str)
    best = {}
    for k, a, b in rows:
        if k not in best or (a, b) > best[k][1:]:
            best[k] = (k, a, b)
    assert got == sorted(best.values(), key=str)
