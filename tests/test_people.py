"""Matched applicants, absences in context, alerts, transcripts and anonymous records, on rows made up for the test and
against reference SQL."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from campus_lake.functions.numeric import coerce_number
from campus_lake.functions.text import without_accents
from campus_lake.jobs import analyses as J
from campus_lake.operators.grouping import groups_of_at_least
from campus_lake.operators.similarity import nearest_texts
from campus_lake.plans import people as P
from campus_lake.plans import silver as S
from campus_lake.streaming.jobs import stream_absence_alerts
from tests.compare import assert_same, duck, rows_of_spark
from tests.conftest import scale_dir


@pytest.mark.parametrize("name,sql", [("absence_context", P.ABSENCE_CONTEXT_SQL), ("student_transcripts", P.STUDENT_TRANSCRIPTS_SQL)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, scale, name, sql):
    d = scale_dir(scale)
    assert_same(getattr(J, name)(spark, d), duck(d), sql)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_nearest_texts_equal_all_pairs(spark, most):
    rng = random.Random(most)
    names = ["".join(rng.choices("abcé ", k=rng.randint(1, 16))) for _ in range(150)]

    def typo(t: str) -> str:
        for _ in range(rng.randint(0, 4)):
            i = rng.randint(0, len(t))
            t = t[:i] + rng.choice(["", "a", "x"]) + t[i + rng.randint(0, 1) :]
        return t

    left = [typo(rng.choice(names)) for _ in range(300)] + [None, names[0], names[0]]
    right = [(i, n) for i, n in enumerate(names + names[:20])] + [(999, None)]
    got = nearest_texts(spark.createDataFrame([(t,) for t in left], "text string"), spark.createDataFrame(right, "id int, text string"), most, F.col("id"))
    want = {}
    for t in {t for t in left if t}:
        best = min((edits(t, r), i) for i, r in right if r)
        if best[0] <= most:
            want[t] = best
    assert {r["text"]: (r["distance"], r["match"]) for r in got.collect() if r["text"]} == want


def test_applicants(spark):
    born = dt.date(2001, 2, 3)
    students = [(3, "C", "Élodie", "  DE  la Tour ", born), (2, "B", "elodie", "de la tour", born), (4, "D", None, "X", born), (5, "E", "Jean", "Petit", born)]
    people = [("a", "Elodie", "de la Tours", born), ("b", "Jean", "Petit", dt.date(2001, 3, 4)), ("c", "", "X", born), ("d", "Jean", "Petit", None), ("e", "Jean", "Grand", born)]
    got = P.match_applicants(
        spark.createDataFrame(people, "_id string, prenom string, nom string, date_naissance date"),
        spark.createDataFrame(students, "id bigint, matricule string, prenom string, nom string, date_naissance date"),
    )
    assert sorted(rows_of_spark(got)) == [("a", 2, "B", 1), ("b", 5, "E", 2)]


def test_text_helpers(spark):
    texts = ["3.7", " 12 ", "-1e2", ".5", "3.", "", None, "NaN", "N/A", "1F", "2d", "1e999", "0x1", "Infinity", "1 2", "\t7\n"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(coerce_number("t")).collect()
    assert [r[0] for r in got] == [3.7, 12.0, -100.0, 0.5, 3.0, None, None, None, None, None, None, None, None, None, None, 7.0]
    row = spark.createDataFrame([("Éloïse Ñandú é ø",)], "t string").select(without_accents("t")).first()
    assert row[0] == "Eloise Nandu e ø"


def test_alerts(spark):
    def day(n):
        return dt.date(2025, 1, 1) + dt.timedelta(n)

    # a: third absence on day 29, still critical on day 30, then again on day 100; b: never three in 30 days.
    days = {"a": [0, 10, 29, 30, 98, 99, 100, 100], "b": [0, 15, 30, 45, 60], "c": [5, 5, 5]}
    rows = [(m, day(n), False) for m, ns in days.items() for n in ns]
    rows += [("b", day(16), True), ("b", day(17), None), ("b", None, False), (None, day(1), False)]
    got = P.absence_alerts(spark.createDataFrame(rows, "etudiant_matricule string, date date, justifiee boolean"))
    assert sorted(rows_of_spark(got)) == [("a", day(29), 3), ("a", day(100), 4), ("c", day(5), 3)]


def test_alert_stream_equals_reference_and_restarts(spark, scratch_dir):
    d = scale_dir("odd")
    for _ in range(2):
        assert_same(stream_absence_alerts(spark, d, scratch_dir), duck(d), P.ABSENCE_ALERTS_SQL)


def cut_exists(rows: list[tuple], k: int) -> bool:
    for axis in range(3):
        values = [r[axis] for r in rows]
        for v in set(values):
            low = sum(x is None or (v is not None and x <= v) for x in values)
            if k <= low <= len(rows) - k:
                return True
    return False


def test_nobody_stands_alone_and_no_group_is_too_coarse(spark):
    d = scale_dir("odd")
    students = S.clean_students(J._raw(spark, d)["etudiants"])
    out = J.anonymous_students(spark, d, k=7).collect()
    assert len(out) == students.count()
    groups = {g: list(rows) for g, rows in itertools.groupby(sorted(out, key=lambda r: r["groupe"]), key=lambda r: r["groupe"])}
    assert all(len(rows) == rows[0]["taille"] >= 7 for rows in groups.values())
    columns = ["departement_id", "annee_etude", "date_naissance"]
    cells = groups_of_at_least(students, columns, 7).collect()
    members: dict = {}
    for c in cells:
        members.setdefault(c["grp"], []).extend([tuple(c[x] for x in columns)] * c["n"])
    assert not any(cut_exists(rows, 7) for rows in members.values())
    assert sorted(len(m) for m in members.values()) == sorted(len(g) for g in groups.values())
    assert J.anonymous_students(spark, d, k=10**6).count() == 0
