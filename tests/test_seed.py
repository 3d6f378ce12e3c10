"""Golden results on a small seed-shaped data set: one snapshot of departments, students, courses,
enrolments, grades, absences, scholarships and feedback, with results worked out by hand.

Keys, statuses and numbers follow the shape of a small university; names, emails and texts are made up.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from campus_lake.plans import marts as M
from campus_lake.plans import reports as R
from campus_lake.plans import silver as S
from campus_lake.schemas import raw_schema

AT = datetime(2025, 3, 1, 2, 0, 0)
YEAR = "2024-2025"

# (id, code, budget)
DEPARTMENTS = [(1, "INFO", 15e6), (2, "MATH", 10e6), (3, "PHY", 12e6), (4, "GEST", 11e6), (5, "LANG", 8e6)]
# (id, department, year of study, status, stored average)
STUDENTS = [
    (1, 1, 3, "actif", 14.5), (2, 1, 2, "actif", 16.2), (3, 2, 4, "actif", 13.8), (4, 1, 3, "actif", 15.0),
    (5, 4, 1, "actif", 11.5), (6, 1, 3, "actif", 17.1), (7, 3, 4, "actif", 12.9), (8, 2, 2, "actif", 15.7),
    (9, 1, 5, "actif", 13.2), (10, 4, 2, "actif", 14.8), (11, 1, 3, "suspendu", 9.5), (12, 3, 4, "actif", 16.8),
    (13, 1, 1, "actif", 13.0), (14, 2, 3, "actif", 14.2), (15, 4, 5, "diplome", 15.9),
]
# (id, code, credits, lecture, tutorial and lab hours, teacher, department, semester)
COURSES = [
    (1, "INFO301", 4, 30, 15, 15, 1, 1, "S5"), (2, "INFO302", 4, 30, 10, 20, 6, 1, "S5"),
    (3, "INFO201", 3, 25, 15, 10, 5, 1, "S3"), (4, "INFO101", 3, 20, 10, 15, 5, 1, "S1"),
    (5, "MATH301", 4, 35, 20, 0, 2, 2, "S5"), (6, "MATH201", 3, 30, 15, 0, 7, 2, "S3"),
    (7, "PHY301", 4, 35, 15, 10, 3, 3, "S5"), (8, "GEST201", 3, 30, 15, 0, 4, 4, "S3"),
    (9, "INFO401", 5, 40, 15, 20, 1, 1, "S7"), (10, "INFO402", 4, 30, 15, 15, 5, 1, "S7"),
]
# (student, course)
ENROLMENTS = [
    (1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 4), (3, 5), (3, 6), (4, 1), (4, 2), (4, 3), (5, 8), (6, 1),
    (6, 2), (6, 9), (7, 7), (8, 5), (8, 6), (9, 9), (9, 10), (10, 8), (12, 7), (13, 4), (14, 5), (14, 6),
]
# (student, course, final grade, stored honours)
GRADES = [
    (1, 1, 14.6, "Bien"), (1, 2, 14.2, "Assez Bien"), (1, 3, 13.6, "Assez Bien"), (2, 1, 16.4, "Très Bien"),
    (2, 2, 16.2, "Bien"), (4, 1, 15.0, "Bien"), (4, 2, 14.8, "Bien"), (6, 1, 17.4, "Très Bien"),
    (6, 2, 17.2, "Très Bien"), (9, 9, 13.0, "Assez Bien"), (9, 10, 12.8, "Assez Bien"),
]
# (id, student, course code, date, justified)
ABSENCES = [
    (1, 1, "INFO302", "2025-02-10", False), (2, 3, "MATH301", "2025-02-11", True),
    (3, 11, "INFO301", "2025-02-10", False), (4, 11, "INFO201", "2025-02-11", False),
    (5, 5, "GEST201", "2025-02-13", True), (6, 7, "PHY301", "2025-02-14", False),
    (7, 2, "INFO301", "2025-02-17", True), (8, 9, "INFO401", "2025-02-12", False),
]
# (id, student, monthly amount, months, year, status)
SCHOLARSHIPS = [
    (1, 2, 75000, 10, YEAR, "active"), (2, 6, 75000, 10, YEAR, "active"), (3, 1, 40000, 10, YEAR, "active"),
    (4, 12, 75000, 10, YEAR, "active"), (5, 9, 55000, 10, YEAR, "active"), (6, 15, 75000, 10, "2023-2024", "terminée"),
]
# (document, course code, student, rating, recommends)
FEEDBACK = [
    ("f1", "INFO302", 1, 4.6, True), ("f2", "INFO302", 4, 4.4, True), ("f3", "INFO301", 2, 3.8, True),
    ("f4", "MATH301", 3, 4.2, False), ("f5", "INFO401", 9, 4.8, True),
]


def mat(i: int) -> str:
    return f"ETU{i:03d}"


def frame(spark, table, rows):
    schema = raw_schema(table)
    return spark.createDataFrame([tuple({**r, "extracted_at": AT}.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def seed(spark):
    raw = {
        "departements": [{"id": i, "nom": f"Departement {c}", "code": c, "budget": b} for i, c, b in DEPARTMENTS],
        "etudiants": [
            {"id": i, "matricule": mat(i), "nom": f"nom{i}", "prenom": f"prenom{i}", "email": f"e{i}@etud.test",
             "departement_id": d, "annee_etude": y, "statut": s, "moyenne_generale": m}
            for i, d, y, s, m in STUDENTS
        ],
        "cours": [
            {"id": i, "code": c, "intitule": f"Cours {c}", "credits": cr, "heures_cm": a, "heures_td": b,
             "heures_tp": t, "enseignant_id": e, "departement_id": d, "semestre": s}
            for i, c, cr, a, b, t, e, d, s in COURSES
        ],
        "inscriptions": [
            {"id": n + 1, "etudiant_id": s, "cours_id": c, "annee_academique": YEAR} for n, (s, c) in enumerate(ENROLMENTS)
        ],
        "notes": [
            {"id": n + 1, "etudiant_id": s, "cours_id": c, "note_finale": g, "mention": m, "annee_academique": YEAR}
            for n, (s, c, g, m) in enumerate(GRADES)
        ],
        "absences": [
            {"id": i, "etudiant_matricule": mat(s), "cours_code": c, "date": d, "heure": "08:00", "justifiee": j}
            for i, s, c, d, j in ABSENCES
        ],
        "bourses": [
            {"id": i, "etudiant_matricule": mat(s), "type_bourse": "Excellence", "montant_mensuel": m,
             "duree_mois": n, "annee_academique": y, "statut": st}
            for i, s, m, n, y, st in SCHOLARSHIPS
        ],
        "feedbacks_cours": [
            {"_id": i, "cours_code": c, "cours_intitule": f"Cours {c}", "annee_academique": YEAR,
             "etudiant_matricule": mat(s), "note_globale": g, "recommande": r}
            for i, c, s, g, r in FEEDBACK
        ],
    }
    frames = {t: frame(spark, t, rows) for t, rows in raw.items()}
    silver = {t: S.SILVER_TABLES[t][1](frames[t]) for t in S.SILVER_TABLES}
    gs, ab = M.student_grade_stats(silver["notes"]), M.student_absence_stats(silver["absences"])
    marts = {
        "dm_etudiants_complet": M.student_profile(silver["etudiants"], silver["departements"], gs, ab),
        "dm_performance_cours": M.course_performance(silver["cours"], silver["inscriptions"], silver["notes"]),
        "dm_stats_departement": M.department_stats(silver["departements"], silver["etudiants"], silver["cours"]),
        "dm_etudiants_risque": M.student_risk(silver["etudiants"], gs, ab),
        "dm_satisfaction_cours": M.course_satisfaction(silver["feedbacks_cours"]),
    }
    return silver, marts, R.all_reports(spark, marts)


def test_silver_keeps_every_row(seed):
    silver, _, _ = seed
    counts = {t: df.count() for t, df in silver.items()}
    assert counts == {"etudiants": 15, "cours": 10, "notes": 11, "inscriptions": 25, "departements": 5,
                      "feedbacks_cours": 5, "absences": 8, "bourses": 5}
    differs = silver["notes"].where("mention <> mention_calculee").select("note_finale", "mention_calculee")
    assert sorted(tuple(r) for r in differs.collect()) == [(14.2, "Bien"), (16.2, "Très Bien")]
    assert [r[0] for r in silver["bourses"].orderBy("id").select("montant_annuel").collect()] == [
        750000, 750000, 400000, 750000, 550000
    ]
    assert silver["absences"].where("justifiee = false").count() == 5


def test_student_marts(seed):
    _, marts, _ = seed
    m1 = {r["matricule"]: r for r in marts["dm_etudiants_complet"].collect()}
    assert len(m1) == 15
    got = {
        k: (r["moyenne_notes_calculee"], r["nb_cours_passes"], r["nb_cours_admis"], r["taux_reussite_pct"],
            r["nb_absences"], r["nb_absences_injustifiees"])
        for k, r in m1.items()
    }
    assert got["ETU001"] == (14.13, 3, 3, 100.0, 1, 1)
    assert got["ETU009"] == (12.9, 2, 2, 100.0, 1, 1)
    assert got["ETU002"] == (16.3, 2, 2, 100.0, 1, 0)
    assert got["ETU004"] == (14.9, 2, 2, 100.0, 0, 0)
    assert got["ETU006"] == (17.3, 2, 2, 100.0, 0, 0)
    assert got["ETU011"] == (None, None, None, None, 2, 2)
    assert got["ETU007"] == (None, None, None, None, 1, 1)
    m4 = {r["matricule"]: (r["score_risque"], r["niveau_risque"]) for r in marts["dm_etudiants_risque"].collect()}
    assert len(m4) == 13 and "ETU011" not in m4 and "ETU015" not in m4
    assert m4["ETU007"] == (50, "Élevé")
    assert all(m4[mat(i)] == (40, "Élevé") for i in (3, 5, 8, 10, 12, 13, 14))
    assert m4["ETU001"] == m4["ETU009"] == (10, "Modéré")
    assert m4["ETU002"] == m4["ETU004"] == m4["ETU006"] == (0, "Faible")


def test_course_department_and_satisfaction_marts(seed):
    _, marts, _ = seed
    m2 = {r["code"]: r for r in marts["dm_performance_cours"].collect()}
    cols = ["heures_total", "nb_inscrits", "moyenne_classe", "ecart_type", "note_min", "note_max", "taux_reussite_pct"]

    def row(code):
        return tuple(m2[code][c] for c in cols)

    assert row("INFO301") == (60, 4, 15.85, 1.29, 14.6, 17.4, 100.0)
    assert row("INFO302") == (60, 4, 15.6, 1.36, 14.2, 17.2, 100.0)
    assert row("INFO201") == (50, 2, 13.6, None, 13.6, 13.6, 100.0)
    assert row("INFO402") == (60, 1, 12.8, None, 12.8, 12.8, 100.0)
    assert row("MATH201") == (45, 3, None, None, None, None, None)
    m3 = {r["code"]: (r["nb_etudiants"], r["nb_actifs"], r["moyenne_departement"], r["nb_boursiers_potentiels"],
                      r["nb_cours"]) for r in marts["dm_stats_departement"].collect()}
    assert m3 == {"INFO": (7, 6, 14.07, 4, 6), "MATH": (3, 3, 14.57, 2, 2), "PHY": (2, 2, 14.85, 1, 1),
                  "GEST": (3, 2, 14.07, 2, 1), "LANG": (0, 0, None, 0, 0)}
    m5 = {r["cours_code"]: (r["nb_repondants"], r["note_globale_moy"], r["taux_recommandation_pct"],
                            r["taux_satisfaction_pct"]) for r in marts["dm_satisfaction_cours"].collect()}
    assert m5 == {"INFO302": (2, 4.5, 100.0, 100.0), "INFO301": (1, 3.8, 100.0, 100.0),
                  "MATH301": (1, 4.2, 0.0, 100.0), "INFO401": (1, 4.8, 100.0, 100.0)}


def test_reports(seed):
    _, _, reports = seed
    hist = reports["average_distribution"].orderBy("bin").collect()
    assert [r["nb_etudiants"] for r in hist] == [1, 0, 1, 0, 3, 1, 3, 1, 3, 2]
    assert hist[0]["borne_inf"] == 9.5 and abs(hist[-1]["borne_sup"] - 17.1) < 1e-9
    assert abs(hist[0]["borne_sup"] - hist[0]["borne_inf"] - 0.76) < 1e-9
    levels = {r["niveau"]: r["moyenne"] for r in reports["average_by_level"].collect()}
    assert levels == {"L1": 12.25, "L2": 15.57, "L3": 14.06, "M1": 14.5, "M2": 14.55}
    shares = [(r["niveau_risque"], r["nb_etudiants"], r["pct"]) for r in reports["risk_distribution"].collect()]
    assert shares == [("Élevé", 8, 62.0), ("Faible", 3, 23.0), ("Modéré", 2, 15.0)]
    kpi = reports["kpi_summary"].first()
    assert tuple(kpi) == (15, 5, 10, 14.27, 8, 100.0)
