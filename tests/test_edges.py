"""Edge cases of the cleaning rules, marts and lookups, on small hand-built rows.

Names, emails and codes below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from campus_lake.plans import lookups as L
from campus_lake.plans import marts as M
from campus_lake.plans import silver as S
from campus_lake.schemas import raw_schema

T1 = datetime(2024, 11, 4, 2, 0, 0)
T2 = datetime(2025, 2, 3, 2, 0, 0)


def raw(spark, table, rows):
    """A raw table from dicts: missing fields are NULL, `extracted_at` defaults to the first run."""
    schema = raw_schema(table)
    data = [tuple({"extracted_at": T1, **r}.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def student(i, **kw):
    base = {"id": i, "matricule": f"E{i:04d}", "nom": "nom", "prenom": "prenom", "email": f"e{i}@x.test",
            "departement_id": 1, "annee_etude": 1, "statut": "actif", "moyenne_generale": 12.0}
    return {**base, **kw}


def by_id(df, col):
    return {r["id"]: r[col] for r in df.collect()}


def test_student_validation_and_derived_columns(spark):
    rows = [
        student(1, email=None),
        student(2, statut="Actif"),
        student(3, statut=None),
        student(4, email=""),
        student(5, annee_etude=0),
        student(6, annee_etude=6),
        student(7, annee_etude=None),
        student(8, moyenne_generale=13.99),
        student(9, moyenne_generale=14.0),
        student(10, moyenne_generale=None),
        student(11, nom="  dupont ", prenom=" jean-luc  marie ", email=" A.B@X.TEST "),
    ]
    s = S.clean_students(raw(spark, "etudiants", rows))
    assert sorted(by_id(s, "id")) == [4, 5, 6, 7, 8, 9, 10, 11]
    levels = by_id(s, "niveau")
    assert levels[5] == levels[6] == levels[7] == "Inconnu"
    flags = by_id(s, "est_boursier_potentiel")
    assert (flags[8], flags[9], flags[10]) == (False, True, False)
    r = s.where("id = 11").first()
    assert (r["nom"], r["email"]) == ("DUPONT", "a.b@x.test")
    assert r["nom_complet"] == f"{r['prenom']} DUPONT" and r["prenom"].startswith("Jean-luc")


def test_course_hours_and_codes_differing_in_case(spark):
    rows = [
        {"id": 1, "code": "info", "intitule": "A", "heures_cm": 10, "heures_td": 10, "heures_tp": None},
        {"id": 2, "code": "INFO", "intitule": "B", "heures_cm": 10, "heures_td": 10, "heures_tp": 5},
    ]
    c = S.clean_courses(raw(spark, "cours", rows))
    assert by_id(c, "heures_total") == {1: None, 2: 25}
    assert sorted(by_id(c, "code").values()) == ["INFO", "INFO"]


def grade(i, note, student_id=1, course=1, year="2024-2025", **kw):
    return {"id": i, "etudiant_id": student_id, "cours_id": course, "note_finale": note, "annee_academique": year, **kw}


def test_grade_range_and_honours_band_edges(spark):
    notes = [-0.01, 20.01, None, 0.0, 9.99, 10.0, 12.0, 14.0, 16.0, 20.0]
    rows = [grade(i + 1, n, course=i + 1) for i, n in enumerate(notes)]
    g = S.clean_grades(raw(spark, "notes", rows))
    bands = by_id(g, "mention_calculee")
    assert sorted(bands) == [4, 5, 6, 7, 8, 9, 10]
    assert [bands[i] for i in range(4, 11)] == [
        "Ajourné", "Ajourné", "Passable", "Assez Bien", "Bien", "Très Bien", "Très Bien"
    ]
    assert by_id(g, "est_admis")[5] is False and by_id(g, "est_admis")[6] is True


def test_newer_invalid_grade_removes_its_key(spark):
    rows = [
        grade(1, 12.0, extracted_at=T1),
        grade(2, 25.0, extracted_at=T2),  # same student, course and year under another id
        grade(3, 11.0, course=2, extracted_at=T1),
        grade(3, None, course=2, extracted_at=T2),  # the same id made invalid in the next run
    ]
    assert S.clean_grades(raw(spark, "notes", rows)).count() == 0


def test_grade_moved_to_another_course_keeps_only_the_correction(spark):
    rows = [grade(1, 12.0, course=1, extracted_at=T1), grade(1, 12.0, course=2, extracted_at=T2)]
    g = S.clean_grades(raw(spark, "notes", rows)).collect()
    assert [(r["id"], r["cours_id"]) for r in g] == [(1, 2)]


def test_grades_with_null_year_are_one_key(spark):
    rows = [grade(1, 12.0, year=None), grade(2, 13.0, year=None)]
    assert S.clean_grades(raw(spark, "notes", rows)).count() == 1


def test_feedback_satisfaction_edges(spark):
    rows = [
        {"_id": "a", "cours_code": "C1", "note_globale": 3.49},
        {"_id": "b", "cours_code": "C1", "note_globale": 3.5},
        {"_id": "c", "cours_code": "C1", "note_globale": 5.01},
        {"_id": "d", "cours_code": None, "note_globale": 4.0},
    ]
    f = {r["_id"]: r["satisfait"] for r in S.clean_feedback(raw(spark, "feedbacks_cours", rows)).collect()}
    assert f == {"a": False, "b": True}


def test_impossible_absence_date_is_kept_as_null(spark):
    rows = [{"id": 1, "date": "2025-02-30"}, {"id": 2, "date": "31/01/2025"}, {"id": 3, "date": "2025-01-31"}]
    a = by_id(S.clean_absences(raw(spark, "absences", rows)), "date")
    assert a[1] is None and a[2] is None and str(a[3]) == "2025-01-31"


def test_renamed_department_code_counts_each_student_once(spark):
    deps = raw(spark, "departements", [
        {"id": 1, "nom": "Informatique", "code": "INF", "extracted_at": T1},
        {"id": 1, "nom": "Informatique", "code": "INFO", "extracted_at": T2},
    ])
    d = S.clean_departments(deps)
    assert [r["code"] for r in d.collect()] == ["INFO"]
    st = S.clean_students(raw(spark, "etudiants", [student(1), student(2, departement_id=99)]))
    gs = M.student_grade_stats(S.clean_grades(raw(spark, "notes", [grade(1, 12.0)])))
    ab = M.student_absence_stats(S.clean_absences(raw(spark, "absences", [
        {"id": 1, "etudiant_matricule": "E0001", "justifiee": None},
        {"id": 2, "etudiant_matricule": "E0001", "justifiee": False},
    ])))
    p = {r["id"]: r for r in M.student_profile(st, d, gs, ab).collect()}
    assert len(p) == 2 and p[1]["departement_code"] == "INFO" and p[2]["departement_code"] is None
    assert (p[1]["nb_absences"], p[1]["nb_absences_injustifiees"]) == (2, 1)


def test_course_pass_rate_rounds_like_the_percentage_formula(spark):
    courses = S.clean_courses(raw(spark, "cours", [{"id": 1, "code": "C1", "intitule": "T"}]))
    grades = S.clean_grades(
        raw(spark, "notes", [grade(i, 12.0 if i <= 23 else 8.0, student_id=i) for i in range(1, 81)])
    )
    enrol = S.clean_enrolments(raw(spark, "inscriptions", []))
    r = M.course_performance(courses, enrol, grades).first()
    assert r["taux_reussite_pct"] == 28.7 and r["nb_inscrits"] == 0


def _risk(spark, grades_by_student, unjustified_by_student):
    students = S.clean_students(raw(spark, "etudiants", [student(i) for i in grades_by_student]))
    g_rows, a_rows, n = [], [], 0
    for sid, notes in grades_by_student.items():
        for k, note in enumerate(notes):
            n += 1
            g_rows.append(grade(n, note, student_id=sid, course=k + 1))
    n = 0
    for sid, count in unjustified_by_student.items():
        for _ in range(count):
            n += 1
            a_rows.append({"id": n, "etudiant_matricule": f"E{sid:04d}", "justifiee": False})
    gs = M.student_grade_stats(S.clean_grades(raw(spark, "notes", g_rows)))
    ab = M.student_absence_stats(S.clean_absences(raw(spark, "absences", a_rows)))
    return {r["matricule"]: r for r in M.student_risk(students, gs, ab).collect()}


def test_risk_thresholds_use_the_exact_mean(spark):
    r = _risk(
        spark,
        {1: [9.99, 10.0, 10.0], 2: [10.0], 3: [12.0], 4: [15.0], 5: [15.0], 6: [15.0], 7: []},
        {4: 1, 5: 3, 6: 6},
    )
    assert (r["E0001"]["moyenne"], r["E0001"]["score_risque"]) == (10.0, 50)
    assert (r["E0002"]["score_risque"], r["E0002"]["niveau_risque"]) == (25, "Modéré")
    assert (r["E0003"]["score_risque"], r["E0003"]["niveau_risque"]) == (0, "Faible")
    assert [r[f"E000{i}"]["niveau_risque"] for i in (4, 5, 6)] == ["Modéré", "Élevé", "Critique"]
    assert (r["E0007"]["score_risque"], r["E0007"]["niveau_risque"]) == (40, "Élevé")


def test_one_code_with_two_titles_gives_two_satisfaction_rows(spark):
    rows = [
        {"_id": "a", "cours_code": "C1", "cours_intitule": "Titre 1", "annee_academique": "2024-2025", "note_globale": 4.0},
        {"_id": "b", "cours_code": "C1", "cours_intitule": "Titre 2", "annee_academique": "2024-2025", "note_globale": 2.0},
    ]
    assert M.course_satisfaction(S.clean_feedback(raw(spark, "feedbacks_cours", rows))).count() == 2


def test_absence_lookup_false_filters_and_empty_student_does_not(spark):
    rows = [
        {"id": 1, "etudiant_matricule": "E0001", "justifiee": False},
        {"id": 2, "etudiant_matricule": "E0001", "justifiee": True},
        {"id": 3, "etudiant_matricule": "E0002", "justifiee": None},
    ]
    cur = raw(spark, "absences", rows)
    assert sorted(by_id(L.find_absences(cur, justified=False), "id")) == [1]
    assert sorted(by_id(L.find_absences(cur, student=""), "id")) == [1, 2, 3]
    assert sorted(by_id(L.find_absences(cur, student="e0001"), "id")) == [1, 2]
