"""Follow-up queries against their reference SQL and small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from campus_lake.jobs import analyses as J
from campus_lake.jobs.gold import gold_refresh
from campus_lake.jobs.silver import silver_refresh
from campus_lake.plans import followup as U
from campus_lake.plans import silver as S
from campus_lake.plans.forecast import predict_final_grades
from tests.compare import assert_same, duck, rows_of_spark
from tests.conftest import scale_dir

CASES = [
    ("student_progression", U.STUDENT_PROGRESSION_SQL),
    ("student_retention", U.STUDENT_RETENTION_SQL),
    ("teacher_double_booking", U.TEACHER_DOUBLE_BOOKING_SQL),
    ("course_clashes", U.COURSE_CLASHES_SQL),
    ("event_attendance", U.EVENT_ATTENDANCE_SQL),
    ("room_occupancy", U.ROOM_OCCUPANCY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, name, sql):
    d = scale_dir("odd")
    assert_same(getattr(J, name)(spark, d), duck(d), sql)


def test_dropped_records(spark):
    one, two, three = (dt.datetime(2025, m, 1) for m in (1, 2, 3))
    rows = [(1, "actif", one), (1, "radié", two), (2, "actif", one), (2, None, three), (3, None, two), (3, None, two), (4, "x", three)]
    students = spark.createDataFrame(rows, "id BIGINT, statut STRING, extracted_at TIMESTAMP_NTZ")
    got = sorted(rows_of_spark(U.dropped_records({"etudiants": students, "cours": students.where("id = 1")})))
    assert got == [("etudiants", "1", two, "radié"), ("etudiants", "3", two, None)]


def test_risk_changes(spark):
    rows = [(1, "a", "Faible", 0), (2, "a", "Élevé", 40), (1, "b", "Faible", 0), (2, "b", "Faible", 5), (1, "c", "Modéré", 10), (2, "d", "Modéré", 20)]
    scores = spark.createDataFrame(rows, "run INT, matricule STRING, niveau_risque STRING, score_risque BIGINT")
    assert sorted(rows_of_spark(U.risk_changes(scores)), key=str) == [
        (2, "a", "Faible", "Élevé", 0, 40, 40),
        (2, "c", "Modéré", None, 10, None, None),
        (2, "d", None, "Modéré", None, 20, None),
    ]


def test_clashes_need_two_sessions_and_a_shared_student(spark):
    sessions = [(1, "A ", "10:00", "12:00"), (2, "b", "11:00", "13:00"), (3, "b", "12:00", "13:00"), (4, "C", "10:00", "11:00"), (5, "D", "10:00", "13:00")]
    timetable = spark.createDataFrame([(*s, 1, "Lundi") for s in sessions], "id INT, cours_code STRING, heure_debut STRING, heure_fin STRING, semaine INT, jour STRING")
    courses = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "A")], "id INT, code STRING")
    taken = [(7, 1), (7, 2), (7, 5), (8, 1), (8, 2), (9, 3), (None, 3), (None, 4)]
    enrolments = spark.createDataFrame([(*t, "2024-2025") for t in taken], "etudiant_id INT, cours_id INT, annee_academique STRING")
    assert sorted(rows_of_spark(U.course_clashes(timetable, courses, enrolments))) == [(1, 2, 2, 1), (2, 5, 1, 1)]


def test_rooms_whose_course_code_two_courses_share(spark):
    timetable = spark.createDataFrame([(1, "R", "a", 1, "Lundi", "08:00", "10:00")], "id INT, salle STRING, cours_code STRING, semaine INT, jour STRING, heure_debut STRING, heure_fin STRING")
    rooms = spark.createDataFrame([(1, "r ", 10)], "id INT, nom STRING, capacite BIGINT")
    courses = spark.createDataFrame([(1, "A"), (2, "A")], "id INT, code STRING")
    enrolments = spark.createDataFrame([(7, 1, "2024-2025"), (7, 2, "2024-2025"), (8, 2, "2024-2025")], "etudiant_id INT, cours_id INT, annee_academique STRING")
    assert rows_of_spark(U.room_occupancy(timetable, rooms, courses, enrolments)) == [("R", 1, 1, 2.0, 10, 2, 20.0)]


def test_predictions_beat_the_mean_and_cover_every_pair(spark):
    d = scale_dir("sf0.01")
    got = {r[:2]: r[2:] for r in rows_of_spark(J.predict_final_grades(spark, d))}
    con = duck(d)
    grades = f"SELECT etudiant_id, cours_id, note_finale, annee_academique AS y FROM ({S.CLEAN_GRADES_SQL}) g"
    mean = con.execute(f"SELECT avg(note_finale) FROM ({grades}) WHERE y < '2024-2025'").fetchone()[0]
    real = con.execute(f"SELECT * FROM ({grades}) WHERE y = '2024-2025' AND etudiant_id + cours_id IS NOT NULL").fetchall()
    enrolled = con.execute(f"SELECT etudiant_id, cours_id FROM ({S.CLEAN_ENROLMENTS_SQL}) WHERE annee_academique = '2024-2025' AND etudiant_id + cours_id IS NOT NULL").fetchall()
    assert got.keys() == {r[:2] for r in real} | set(enrolled)
    assert all(0 <= p <= 20 and risk == (p < 10) for p, risk in got.values())
    error = sum((got[r[:2]][0] - r[2]) ** 2 for r in real)
    assert error <= 0.985**2 * sum((mean - r[2]) ** 2 for r in real)


def test_predictions_without_earlier_grades(spark):
    g = spark.createDataFrame([(1, 1, 12.0, "2023-2024"), (2, None, 14.0, None), (3, 1, 2.0, "2024-2025")], "etudiant_id BIGINT, cours_id BIGINT, note_finale DOUBLE, annee_academique STRING")
    assert sorted(rows_of_spark(predict_final_grades(g, g))) == [(3, 1, 12.0, False)]
    assert rows_of_spark(predict_final_grades(g, g, "2023-2024")) == []


def test_column_profile_against_exact_counts(spark):
    d = scale_dir("odd")
    con = duck(d)
    rows = J.column_profile(spark, d).orderBy("table_name", "colonne", "extracted_at").collect()
    assert len({r[:3] for r in rows}) == len(rows)
    before = {}
    for r in rows:
        where = f"FROM {r.table_name} WHERE extracted_at = '{r.extracted_at}'"
        n, nulls, distinct = con.execute(f"SELECT count(*), count(*) - count({r.colonne}), count(DISTINCT {r.colonne}) {where}").fetchone()
        assert (r.nb_lignes, r.nb_nuls) == (n, nulls)
        assert r.taux_nuls_pct == pytest.approx(nulls / n * 100, abs=0.0051)
        last = before.get(r[0:1] + r[2:3])
        assert r.derive_nuls == (None if last is None else pytest.approx(r.taux_nuls_pct - last, abs=1e-6))
        assert abs(r.nb_distinctes_approx - distinct) <= max(2, 0.05 * distinct), r
        before[r[0:1] + r[2:3]] = r.taux_nuls_pct
