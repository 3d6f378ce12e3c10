"""Enrolment subtotals, dropout, course influence and absence shifts, against reference SQL and plain versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from campus_lake.jobs import analyses as J
from campus_lake.plans import insights as I
from tests.compare import assert_same, duck, rows_of_spark
from tests.conftest import scale_dir

ENROLMENTS = "etudiant_id bigint, cours_id bigint, annee_academique string"


@pytest.mark.parametrize("name,sql", [("enrolment_cube", I.ENROLMENT_CUBE_SQL), ("dropout_curve", I.DROPOUT_CURVE_SQL)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference(spark, scale, name, sql):
    d = scale_dir(scale)
    assert_same(getattr(J, name)(spark, d), duck(d), sql)


def test_dropout_by_hand(spark):
    # Four students start together: one leaves after a year, one after two; one is seen for two years, one for three.
    years = {1: [2022], 2: [2021, 2022], 3: [2023, 2024], 4: [2022, 2023, 2024]}
    rows = [(s, 1, f"{y}-{y + 1}") for s, ys in years.items() for y in ys]
    students = spark.createDataFrame([(s, 7) for s in years], "id bigint, departement_id bigint")
    got = sorted(rows_of_spark(I.dropout_curve(spark.createDataFrame(rows, ENROLMENTS), students)))
    assert got == [(7, 1, 4, 1, 0.75), (7, 2, 3, 1, 0.5), (7, 3, 1, 0, 0.5)]


def test_influence_equals_matrix_version(spark):
    rng = random.Random(2)
    rows = {(s, rng.randint(0, 3) * 3 + y, f"{2020 + y}-{2021 + y}") for s in range(80) for y in range(3) for _ in range(2)}
    got = dict(rows_of_spark(I.course_influence(spark.createDataFrame([*rows, (None, 1, "2020-2021")], ENROLMENTS))))
    courses = sorted({c for _, c, _ in rows})
    m = np.zeros((len(courses), len(courses)))
    for s, a, y in rows:
        for t, b, z in rows:
            if s == t and int(z[:4]) == int(y[:4]) + 1:
                m[courses.index(b), courses.index(a)] += 1
    m = np.where(m.sum(0) > 0, m / np.maximum(1, m.sum(0)), 1 / len(courses))
    score = np.full(len(courses), 1 / len(courses))
    for _ in range(200):
        score = 0.15 / len(courses) + 0.85 * m @ score
    assert sum(got.values()) == pytest.approx(1, abs=1e-4)
    assert [got[c] for c in courses] == pytest.approx(score.tolist(), abs=1e-5)


def test_planted_shifts_are_found_and_no_others(spark):
    monday = dt.date(2024, 1, 1)

    def absences(code, levels):
        return [(code, monday + dt.timedelta(7 * w + i % 5)) for w, n in enumerate(levels) for i in range(n)]

    rows = absences("A", [4] * 10 + [12] * 10 + [0] * 9 + [1]) + absences("b ", [5, 6, 5, 4, 5, 6, 5, 5, 4, 5] * 2) + absences("C", [3]) + [(None, monday), ("A", None)]
    got = rows_of_spark(I.absence_shifts(spark.createDataFrame(rows, "cours_code string, date date")))
    assert sorted(got) == [("A", monday + dt.timedelta(70), 4.0, 12.0), ("A", monday + dt.timedelta(140), 12.0, 0.1)]
