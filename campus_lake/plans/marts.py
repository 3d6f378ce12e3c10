"""Gold data marts built from the silver tables.

Facts are aggregated to the entity's key before they are joined, so joins never multiply rows and every
mart keeps its base table's row count. Per-student grade and absence statistics are separate functions so a
refresh can compute them once and share them between the student profile and the risk mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_lake import policy
from campus_lake.functions.labels import band
from campus_lake.functions.numeric import (
    mean_finish,
    mean_parts,
    pct,
    stddev_finish,
    stddev_parts,
    zero_if_null,
)
from campus_lake.plans.sqlparts import count_where_sql, mean_sql, pct_sql, stddev_sql, with_ctes
from campus_lake.plans import silver as S


def student_grade_stats(grades: DataFrame) -> DataFrame:
    """Per student id: grade count, pass count and the exact sum of grades in hundredths.

    Partial aggregation runs before the shuffle, so a student with very many grades costs one row per map
    task. `grade_units` and `grade_n` are kept so consumers can round the mean or test thresholds exactly.
    """
    return grades.groupBy("etudiant_id").agg(
        F.count(F.lit(1)).alias("nb_notes"),
        F.count_if(F.col("est_admis")).alias("nb_admis"),
        *mean_parts("note_finale", "grade"),
    )


def student_absence_stats(absences: DataFrame) -> DataFrame:
    """Per registration number as stored: all absences and those with `justifiee = false`."""
    return absences.groupBy("etudiant_matricule").agg(
        F.count(F.lit(1)).alias("nb_absences"),
        F.count_if(F.col("justifiee") == F.lit(False)).alias("nb_absences_injustifiees"),
    )


def student_profile(
    students: DataFrame,
    departments: DataFrame,
    grade_stats: DataFrame,
    absence_stats: DataFrame,
) -> DataFrame:
    """Student 360 (dm_etudiants_complet): one row per clean student of any status."""
    dept = departments.select(
        F.col("id").alias("__dept_id"),
        F.col("nom").alias("departement_nom"),
        F.col("code").alias("departement_code"),
    )
    g = grade_stats.withColumnRenamed("etudiant_id", "__gid")
    a = absence_stats.withColumnRenamed("etudiant_matricule", "__mat")
    j = (
        students.join(dept, students["departement_id"] == dept["__dept_id"], "left")
        .join(g, students["id"] == g["__gid"], "left")
        .join(a, students["matricule"] == a["__mat"], "left")
    )
    return j.select(
        "id",
        "matricule",
        "nom_complet",
        "email",
        "annee_etude",
        "niveau",
        "statut",
        "moyenne_generale",
        "departement_nom",
        "departement_code",
        mean_finish("grade").alias("moyenne_notes_calculee"),
        F.col("nb_notes").alias("nb_cours_passes"),
        F.col("nb_admis").alias("nb_cours_admis"),
        pct("nb_admis", "nb_notes").alias("taux_reussite_pct"),
        zero_if_null("nb_absences").alias("nb_absences"),
        zero_if_null("nb_absences_injustifiees").alias("nb_absences_injustifiees"),
    )


def course_performance(courses: DataFrame, enrolments: DataFrame, grades: DataFrame) -> DataFrame:
    """Course performance (dm_performance_cours): one row per clean course, all years pooled."""
    enrolled = enrolments.groupBy(F.col("cours_id").alias("__eid")).agg(F.count(F.lit(1)).alias("__n_insc"))
    stats = grades.groupBy(F.col("cours_id").alias("__gid")).agg(
        F.count(F.lit(1)).alias("__n_notes"),
        F.count_if(F.col("est_admis")).alias("__n_admis"),
        F.min("note_finale").alias("note_min"),
        F.max("note_finale").alias("note_max"),
        *mean_parts("note_finale", "grade"),
        *stddev_parts("note_finale", "grade"),
    )
    j = courses.join(enrolled, courses["id"] == enrolled["__eid"], "left").join(
        stats, courses["id"] == stats["__gid"], "left"
    )
    return j.select(
        "id",
        "code",
        "intitule",
        "credits",
        "heures_total",
        "semestre",
        "departement_id",
        zero_if_null("__n_insc").alias("nb_inscrits"),
        mean_finish("grade").alias("moyenne_classe"),
        stddev_finish("grade").alias("ecart_type"),
        "note_min",
        "note_max",
        pct("__n_admis", "__n_notes").alias("taux_reussite_pct"),
    )


def department_stats(departments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Department statistics (dm_stats_departement): one row per clean department, empty ones included."""
    st = students.groupBy(F.col("departement_id").alias("__sid")).agg(
        F.count(F.lit(1)).alias("__n_etu"),
        F.count_if(F.col("statut") == F.lit(policy.ACTIVE_STATUS)).alias("__n_actifs"),
        F.count_if(F.col("est_boursier_potentiel")).alias("__n_boursiers"),
        *mean_parts("moyenne_generale", "avg"),
    )
    co = courses.groupBy(F.col("departement_id").alias("__cid")).agg(F.count(F.lit(1)).alias("__n_cours"))
    j = departments.join(st, departments["id"] == st["__sid"], "left").join(
        co, departments["id"] == co["__cid"], "left"
    )
    return j.select(
        "id",
        "nom",
        "code",
        "responsable",
        "budget",
        zero_if_null("__n_etu").alias("nb_etudiants"),
        zero_if_null("__n_actifs").alias("nb_actifs"),
        mean_finish("avg").alias("moyenne_departement"),
        zero_if_null("__n_boursiers").alias("nb_boursiers_potentiels"),
        zero_if_null("__n_cours").alias("nb_cours"),
    )


def risk_score(grade_units, grade_n, unjustified):
    """Risk score: points per unjustified absence plus a penalty from the exact, unrounded grade mean.

    The mean is compared as an exact rational: mean < 10 exactly when units < 1000 * n (hundredths).
    """
    below_pass = grade_units < grade_n * F.lit(int(policy.PASS_MARK * 100))
    below_fair = grade_units < grade_n * F.lit(int(policy.RISK_FAIR_MARK * 100))
    penalty = (
        F.when(grade_n.isNull() | (grade_n == 0), F.lit(policy.RISK_PENALTY_NO_GRADES))
        .when(below_pass, F.lit(policy.RISK_PENALTY_BELOW_PASS))
        .when(below_fair, F.lit(policy.RISK_PENALTY_BELOW_FAIR))
        .otherwise(F.lit(0))
    )
    return (unjustified * F.lit(policy.RISK_POINTS_PER_UNJUSTIFIED) + penalty).cast("bigint")


def student_risk(
    students: DataFrame, grade_stats: DataFrame, absence_stats: DataFrame, ordered: bool = True
) -> DataFrame:
    """At-risk students (dm_etudiants_risque): one row per active student, by descending score."""
    active = students.where(F.col("statut") == F.lit(policy.ACTIVE_STATUS))
    g = grade_stats.withColumnRenamed("etudiant_id", "__gid")
    a = absence_stats.withColumnRenamed("etudiant_matricule", "__mat")
    j = active.join(g, active["id"] == g["__gid"], "left").join(a, active["matricule"] == a["__mat"], "left")
    unjust = zero_if_null("nb_absences_injustifiees")
    score = risk_score(F.col("grade__units"), F.col("grade__n"), unjust)
    out = j.select(
        "matricule",
        "nom_complet",
        "niveau",
        "departement_id",
        mean_finish("grade").alias("moyenne"),
        zero_if_null("nb_absences").alias("nb_absences"),
        unjust.alias("absences_injustifiees"),
        score.alias("score_risque"),
    ).withColumn("niveau_risque", band("score_risque", policy.RISK_BANDS, policy.RISK_LOW))
    return out.orderBy(F.col("score_risque").desc(), F.col("matricule").asc()) if ordered else out


def course_satisfaction(feedback: DataFrame) -> DataFrame:
    """Course satisfaction (dm_satisfaction_cours): one row per (code, title, year) as stored."""
    return (
        feedback.groupBy("cours_code", "cours_intitule", "annee_academique")
        .agg(
            F.count(F.lit(1)).alias("nb_repondants"),
            *mean_parts("note_globale", "note"),
            F.count_if(F.col("recommande")).alias("nb_recommandations"),
            F.count_if(F.col("satisfait")).alias("nb_satisfaits"),
        )
        .select(
            "cours_code",
            "cours_intitule",
            "annee_academique",
            "nb_repondants",
            mean_finish("note").alias("note_globale_moy"),
            "nb_recommandations",
            "nb_satisfaits",
            pct("nb_recommandations", "nb_repondants").alias("taux_recommandation_pct"),
            pct("nb_satisfaits", "nb_repondants").alias("taux_satisfaction_pct"),
        )
    )


# Mart name in the lake -> query name.
MART_NAMES = {
    "dm_etudiants_complet": "student_profile",
    "dm_performance_cours": "course_performance",
    "dm_stats_departement": "department_stats",
    "dm_etudiants_risque": "student_risk",
    "dm_satisfaction_cours": "course_satisfaction",
}

# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the marts, over the raw tables as views.

_SILVER_CTES = {
    "clean_students": S.CLEAN_STUDENTS_SQL,
    "clean_departments": S.CLEAN_DEPARTMENTS_SQL,
    "clean_grades": S.CLEAN_GRADES_SQL,
    "clean_absences": S.CLEAN_ABSENCES_SQL,
    "clean_courses": S.CLEAN_COURSES_SQL,
    "clean_enrolments": S.CLEAN_ENROLMENTS_SQL,
    "clean_feedback": S.CLEAN_FEEDBACK_SQL,
    "clean_scholarships": S.CLEAN_SCHOLARSHIPS_SQL,
}


def silver_ctes(*names: str) -> dict[str, str]:
    return {n: _SILVER_CTES[n] for n in names}


GRADE_STATS_SQL = f"""SELECT etudiant_id, CAST(count(*) AS BIGINT) AS nb_notes,
  {count_where_sql('est_admis')} AS nb_admis, {mean_sql('note_finale')} AS moyenne,
  CAST(sum(CAST(round(note_finale * 100) AS BIGINT)) AS BIGINT) AS units
FROM clean_grades GROUP BY etudiant_id"""

ABSENCE_STATS_SQL = f"""SELECT etudiant_matricule, CAST(count(*) AS BIGINT) AS nb_abs,
  {count_where_sql('justifiee = false')} AS nb_inj
FROM clean_absences GROUP BY etudiant_matricule"""

STUDENT_PROFILE_SQL = with_ctes(
    f"""SELECT s.id, s.matricule, s.nom_complet, s.email, s.annee_etude, s.niveau, s.statut, s.moyenne_generale,
  d.nom AS departement_nom, d.code AS departement_code,
  g.moyenne AS moyenne_notes_calculee, g.nb_notes AS nb_cours_passes, g.nb_admis AS nb_cours_admis,
  {pct_sql('g.nb_admis', 'g.nb_notes')} AS taux_reussite_pct,
  coalesce(a.nb_abs, 0) AS nb_absences, coalesce(a.nb_inj, 0) AS nb_absences_injustifiees
FROM clean_students s
LEFT JOIN clean_departments d ON s.departement_id = d.id
LEFT JOIN grade_stats g ON s.id = g.etudiant_id
LEFT JOIN absence_stats a ON s.matricule = a.etudiant_matricule""",
    {
        **silver_ctes("clean_students", "clean_departments", "clean_grades", "clean_absences"),
        "grade_stats": GRADE_STATS_SQL,
        "absence_stats": ABSENCE_STATS_SQL,
    },
)

COURSE_PERFORMANCE_SQL = with_ctes(
    f"""SELECT c.id, c.code, c.intitule, c.credits, c.heures_total, c.semestre, c.departement_id,
  coalesce(e.n, 0) AS nb_inscrits, g.moyenne_classe, g.ecart_type, g.note_min, g.note_max,
  {pct_sql('g.n_admis', 'g.n_notes')} AS taux_reussite_pct
FROM clean_courses c
LEFT JOIN (SELECT cours_id, CAST(count(*) AS BIGINT) AS n FROM clean_enrolments GROUP BY cours_id) e
  ON c.id = e.cours_id
LEFT JOIN (SELECT cours_id, count(*) AS n_notes, {count_where_sql('est_admis')} AS n_admis,
    {mean_sql('note_finale')} AS moyenne_classe, {stddev_sql('note_finale')} AS ecart_type,
    min(note_finale) AS note_min, max(note_finale) AS note_max
  FROM clean_grades GROUP BY cours_id) g ON c.id = g.cours_id""",
    silver_ctes("clean_courses", "clean_enrolments", "clean_grades"),
)

DEPARTMENT_STATS_SQL = with_ctes(
    f"""SELECT d.id, d.nom, d.code, d.responsable, d.budget,
  coalesce(s.n, 0) AS nb_etudiants, coalesce(s.n_actifs, 0) AS nb_actifs, s.moyenne AS moyenne_departement,
  coalesce(s.n_b, 0) AS nb_boursiers_potentiels, coalesce(c.n, 0) AS nb_cours
FROM clean_departments d
LEFT JOIN (SELECT departement_id, CAST(count(*) AS BIGINT) AS n, {count_where_sql("statut = 'actif'")} AS n_actifs,
    {count_where_sql('est_boursier_potentiel')} AS n_b, {mean_sql('moyenne_generale')} AS moyenne
  FROM clean_students GROUP BY departement_id) s ON d.id = s.departement_id
LEFT JOIN (SELECT departement_id, CAST(count(*) AS BIGINT) AS n FROM clean_courses GROUP BY departement_id) c
  ON d.id = c.departement_id""",
    silver_ctes("clean_departments", "clean_students", "clean_courses"),
)

_RISK_BODY = """SELECT s.matricule, s.nom_complet, s.niveau, s.departement_id, g.moyenne,
  coalesce(a.nb_abs, 0) AS nb_absences, coalesce(a.nb_inj, 0) AS absences_injustifiees,
  CAST(coalesce(a.nb_inj, 0) * 10 + CASE WHEN g.nb_notes IS NULL THEN 40
    WHEN g.units < 1000 * g.nb_notes THEN 50 WHEN g.units < 1200 * g.nb_notes THEN 25 ELSE 0 END AS BIGINT)
    AS score_risque
FROM clean_students s
LEFT JOIN grade_stats g ON s.id = g.etudiant_id
LEFT JOIN absence_stats a ON s.matricule = a.etudiant_matricule
WHERE s.statut = 'actif'"""

RISK_CTES = {
    **silver_ctes("clean_students", "clean_grades", "clean_absences"),
    "grade_stats": GRADE_STATS_SQL,
    "absence_stats": ABSENCE_STATS_SQL,
    "risk_base": _RISK_BODY,
}

RISK_SELECT_SQL = """SELECT *, CASE WHEN score_risque >= 60 THEN 'Critique' WHEN score_risque >= 30 THEN 'Élevé'
  WHEN score_risque >= 10 THEN 'Modéré' ELSE 'Faible' END AS niveau_risque
FROM risk_base"""

STUDENT_RISK_SQL = with_ctes(RISK_SELECT_SQL + "\nORDER BY score_risque DESC, matricule", RISK_CTES)

COURSE_SATISFACTION_SQL = with_ctes(
    f"""SELECT cours_code, cours_intitule, annee_academique, CAST(count(*) AS BIGINT) AS nb_repondants,
  {mean_sql('note_globale')} AS note_globale_moy,
  {count_where_sql('recommande')} AS nb_recommandations, {count_where_sql('satisfait')} AS nb_satisfaits,
  {pct_sql(count_where_sql('recommande'), 'count(*)')} AS taux_recommandation_pct,
  {pct_sql(count_where_sql('satisfait'), 'count(*)')} AS taux_satisfaction_pct
FROM clean_feedback GROUP BY cours_code, cours_intitule, annee_academique""",
    silver_ctes("clean_feedback"),
)


# Row count of every mart.
GOLD_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart, CAST(count(*) AS BIGINT) AS row_count FROM (\n{sql}\n) q"
    for name, sql in [
        ("dm_etudiants_complet", STUDENT_PROFILE_SQL),
        ("dm_performance_cours", COURSE_PERFORMANCE_SQL),
        ("dm_stats_departement", DEPARTMENT_STATS_SQL),
        ("dm_etudiants_risque", STUDENT_RISK_SQL),
        ("dm_satisfaction_cours", COURSE_SATISFACTION_SQL),
    ]
)
