"""Analyses over the silver tables and marts: per-year splits, distributions, load and funnel summaries.

All are grouped aggregations with map-side partial aggregation, so a hot key (the first-year course every
student takes, a student with very many absences) is cut to one partial row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campus_lake import policy
from campus_lake.functions.dates import hhmm_to_minutes
from campus_lake.functions.numeric import (
    mean_finish,
    mean_parts,
    pct,
    round_half_up_units,
    stddev_finish,
    stddev_parts,
    zero_if_null,
)
from campus_lake.operators.joins import join_null_safe, join_splitting_hot_keys
from campus_lake.plans import marts as M
from campus_lake.plans.sqlparts import count_where_sql, mean_sql, pct_sql, stddev_sql, with_ctes


def student_year_averages(grades: DataFrame) -> DataFrame:
    """Per student and academic year: grades sat, grades passed, exact mean grade and pass rate."""
    return (
        grades.groupBy("etudiant_id", "annee_academique")
        .agg(
            F.count(F.lit(1)).alias("nb_notes"),
            F.count_if(F.col("est_admis")).alias("nb_admis"),
            *mean_parts("note_finale", "g"),
        )
        .select(
            "etudiant_id",
            "annee_academique",
            "nb_notes",
            "nb_admis",
            mean_finish("g").alias("moyenne"),
            pct("nb_admis", "nb_notes").alias("taux_reussite_pct"),
        )
    )


def course_year_performance(enrolments: DataFrame, grades: DataFrame) -> DataFrame:
    """Per course and academic year present in enrolments or grades (NULLs match only each other)."""
    keys = ["cours_id", "annee_academique"]
    e = enrolments.groupBy(*keys).agg(F.count(F.lit(1)).alias("nb_inscrits"))
    g = grades.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("nb_notes"),
        F.count_if(F.col("est_admis")).alias("__admis"),
        F.min("note_finale").alias("note_min"),
        F.max("note_finale").alias("note_max"),
        *mean_parts("note_finale", "g"),
        *stddev_parts("note_finale", "g"),
    )
    j = join_null_safe(e, g, keys, "full")
    return j.select(
        *keys,
        zero_if_null("nb_inscrits").alias("nb_inscrits"),
        zero_if_null("nb_notes").alias("nb_notes"),
        mean_finish("g").alias("moyenne_classe"),
        stddev_finish("g").alias("ecart_type"),
        "note_min",
        "note_max",
        pct("__admis", "nb_notes").alias("taux_reussite_pct"),
    )


def risk_by_department(risk: DataFrame) -> DataFrame:
    """Active students per department and risk level, with mean and highest risk score."""
    return (
        risk.groupBy("departement_id", "niveau_risque")
        .agg(
            F.count(F.lit(1)).alias("nb_etudiants"),
            *mean_parts("score_risque", "s"),
            F.max("score_risque").alias("score_max"),
        )
        .select("departement_id", "niveau_risque", "nb_etudiants", mean_finish("s").alias("score_moyen"), "score_max")
    )


def mention_distribution(grades: DataFrame) -> DataFrame:
    """Computed honours bands per course and year, each with its share of that course-year's grades.

    The share's denominator is a window over the already aggregated rows (at most one per band), so it
    never sees raw grades.
    """
    counts = grades.groupBy("cours_id", "annee_academique", "mention_calculee").agg(
        F.count(F.lit(1)).alias("nb_notes")
    )
    w = Window.partitionBy("cours_id", "annee_academique")
    return counts.select(
        "cours_id",
        "annee_academique",
        "mention_calculee",
        "nb_notes",
        pct(F.col("nb_notes"), F.sum("nb_notes").over(w)).alias("part_pct"),
    )


def absence_trend_by_month(absences: DataFrame) -> DataFrame:
    """Monthly absences per course code, split by justification state (dated absences only)."""
    j = F.col("justifiee")
    return (
        absences.where(F.col("date").isNotNull())
        .groupBy(F.date_format("date", "yyyy-MM").alias("mois"), "cours_code")
        .agg(
            F.count(F.lit(1)).alias("nb_absences"),
            F.count_if(j == F.lit(True)).alias("nb_justifiees"),
            F.count_if(j == F.lit(False)).alias("nb_injustifiees"),
            F.count_if(j.isNull()).alias("nb_inconnues"),
        )
    )


def scholarship_summary(scholarships: DataFrame) -> DataFrame:
    """Scholarships per academic year, type and status: count, distinct students, annual amounts."""
    return (
        scholarships.groupBy("annee_academique", "type_bourse", "statut")
        .agg(
            F.count(F.lit(1)).alias("nb_bourses"),
            F.count_distinct("etudiant_matricule").alias("nb_etudiants"),
            F.sum("montant_annuel").alias("montant_annuel_total"),
            *mean_parts("montant_annuel", "m", scale=0),
        )
        .select(
            "annee_academique",
            "type_bourse",
            "statut",
            "nb_bourses",
            "nb_etudiants",
            "montant_annuel_total",
            mean_finish("m", 2, 0).alias("montant_annuel_moyen"),
        )
    )


def enrolment_without_grades(enrolments: DataFrame, grades: DataFrame) -> DataFrame:
    """Per course and year of enrolments: how many have a clean grade with the same student, course and year.

    Clean grades hold one row per key, so the left join never multiplies enrolments; NULL never matches.
    """
    keys = ["etudiant_id", "cours_id", "annee_academique"]
    graded = grades.select(*[F.col(k).alias(f"__g_{k}") for k in keys]).withColumn("__graded", F.lit(True))
    cond = None
    for k in keys:
        c = enrolments[k] == graded[f"__g_{k}"]
        cond = c if cond is None else cond & c
    j = enrolments.join(graded, cond, "left")
    return (
        j.groupBy("cours_id", "annee_academique")
        .agg(F.count(F.lit(1)).alias("nb_inscrits"), F.count_if(F.col("__graded").isNotNull()).alias("nb_notees"))
        .select(
            "cours_id",
            "annee_academique",
            "nb_inscrits",
            "nb_notees",
            (F.col("nb_inscrits") - F.col("nb_notees")).alias("nb_sans_note"),
            pct("nb_notees", "nb_inscrits").alias("taux_notees_pct"),
        )
    )


def teacher_course_load(teachers: DataFrame, courses: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Per current teacher: clean courses taught, their total hours and the enrolments in them."""
    per_course = enrolments.groupBy(F.col("cours_id").alias("__cid")).agg(F.count(F.lit(1)).alias("__n_insc"))
    c = courses.join(per_course, courses["id"] == per_course["__cid"], "left")
    load = c.groupBy(F.col("enseignant_id").alias("__tid")).agg(
        F.count(F.lit(1)).alias("__n_cours"),
        F.sum("heures_total").alias("__heures"),
        F.sum("__n_insc").alias("__insc"),
    )
    j = teachers.join(load, teachers["id"] == load["__tid"], "left")
    return j.select(
        "id",
        "matricule",
        "nom",
        "prenom",
        "grade",
        zero_if_null("__n_cours").alias("nb_cours"),
        zero_if_null("__heures").cast("bigint").alias("heures_total"),
        zero_if_null("__insc").cast("bigint").alias("nb_inscriptions"),
    )


def timetable_summary(timetable: DataFrame) -> DataFrame:
    """Sessions, distinct courses and scheduled hours per department, week and weekday.

    Durations are summed in whole minutes, so the total does not depend on summation order.
    """
    start, end = hhmm_to_minutes("heure_debut"), hhmm_to_minutes("heure_fin")
    minutes = F.when(start.isNotNull() & end.isNotNull() & (end > start), end - start)
    return (
        timetable.groupBy("departement", "semaine", "jour")
        .agg(
            F.count(F.lit(1)).alias("nb_seances"),
            F.count_distinct("cours_code").alias("nb_cours"),
            F.coalesce(F.sum(minutes), F.lit(0)).alias("__minutes"),
        )
        .select("departement", "semaine", "jour", "nb_seances", "nb_cours", (F.col("__minutes") / 60.0).alias("heures"))
    )


def application_funnel(applications: DataFrame) -> DataFrame:
    """Applications per desired programme and status, with exact mean file, test and interview scores."""
    return (
        applications.groupBy("formation_souhaitee", "statut")
        .agg(
            F.count(F.lit(1)).alias("nb_candidatures"),
            *mean_parts("scores.note_dossier", "d"),
            *mean_parts("scores.test_admission", "t"),
            *mean_parts("scores.entretien", "e"),
        )
        .select(
            "formation_souhaitee",
            "statut",
            "nb_candidatures",
            mean_finish("d").alias("moyenne_dossier"),
            mean_finish("t").alias("moyenne_test"),
            mean_finish("e").alias("moyenne_entretien"),
        )
    )


def flatten_applications(applications: DataFrame) -> DataFrame:
    """One typed, flat row per application: candidate, diploma, count of documents supplied, scores."""
    docs = F.col("documents")
    has_licence = docs["licence"].isNotNull()
    has_bac = docs["bac"].isNotNull()
    pieces = [docs[f] for f in ("releve_notes", "lettre_motivation", "piece_identite", "cv", "visa_etudiant")]
    nb_pieces = None
    for p in pieces:
        one = F.when(p, F.lit(1)).otherwise(F.lit(0))
        nb_pieces = one if nb_pieces is None else nb_pieces + one
    return applications.select(
        "_id",
        "numero",
        F.col("candidat.nom").alias("nom"),
        F.col("candidat.prenom").alias("prenom"),
        F.col("candidat.email").alias("email"),
        F.col("candidat.nationalite").alias("nationalite"),
        F.col("candidat.date_naissance").alias("date_naissance"),
        "formation_souhaitee",
        "departement",
        "annee_entree",
        F.when(has_licence, F.lit("licence")).when(has_bac, F.lit("bac")).alias("diplome"),
        F.when(has_licence, docs["licence"]["mention"]).when(has_bac, docs["bac"]["mention"]).alias(
            "diplome_mention"
        ),
        F.when(has_licence, docs["licence"]["annee"]).when(has_bac, docs["bac"]["annee"]).alias("diplome_annee"),
        nb_pieces.cast("bigint").alias("nb_pieces"),
        F.col("scores.note_dossier").alias("note_dossier"),
        F.col("scores.test_admission").alias("test_admission"),
        F.col("scores.entretien").alias("entretien"),
        "statut",
        "created_at",
    )


CRITERIA = ["qualite_contenu", "clarte_explications", "disponibilite_enseignant", "pertinence_tp", "difficulte"]


def feedback_criteria_means(feedback: DataFrame) -> DataFrame:
    """Exact mean of each of the five feedback criteria per course code."""
    parts = [p for c in CRITERIA for p in mean_parts(f"notes.{c}", c)]
    return (
        feedback.groupBy("cours_code")
        .agg(F.count(F.lit(1)).alias("nb_repondants"), *parts)
        .select("cours_code", "nb_repondants", *[mean_finish(c).alias(f"moy_{c}") for c in CRITERIA])
    )


# White space at either end of a theme, removed before case folding.
_EDGE_SPACE = r"^\s+|\s+$"


def feedback_theme_counts(feedback: DataFrame) -> DataFrame:
    """Positive and improvement themes per course after trimming and lower-casing: mentions and documents."""
    kinds = F.array(
        F.struct(F.lit("positif").alias("kind"), F.col("points_positifs").alias("items")),
        F.struct(F.lit("amelioration").alias("kind"), F.col("points_amelioration").alias("items")),
    )
    per_kind = feedback.select("_id", "cours_code", F.inline(kinds))
    items = per_kind.select("_id", "cours_code", "kind", F.explode("items").alias("item"))
    mentions = items.select(
        "_id", "cours_code", "kind", F.lower(F.regexp_replace("item", _EDGE_SPACE, "")).alias("theme")
    ).where(F.col("theme").isNotNull() & (F.col("theme") != ""))
    return mentions.groupBy("cours_code", "kind", "theme").agg(
        F.count(F.lit(1)).alias("nb_mentions"), F.count_distinct("_id").alias("nb_avis")
    )


def department_enrolments(enrolments: DataFrame, courses: DataFrame) -> DataFrame:
    """Enrolments, distinct students, distinct courses and credits per course department and year."""
    c = courses.select(F.col("id").alias("cours_id"), "departement_id", "credits")
    # The common first-year course holds a large share of enrolments: its rows meet the course by broadcast.
    j = join_splitting_hot_keys(enrolments, c, "cours_id", "left")
    return j.groupBy("departement_id", "annee_academique").agg(
        F.count(F.lit(1)).alias("nb_inscriptions"),
        F.count_distinct("etudiant_id").alias("nb_etudiants"),
        F.count_distinct("cours_id").alias("nb_cours"),
        F.coalesce(F.sum("credits"), F.lit(0)).cast("bigint").alias("credits_total"),
    )


def timed_sessions(timetable: DataFrame) -> DataFrame:
    """Sessions with a week, a day and a valid time range, with its minutes as `__start` and `__end`."""
    start, end = hhmm_to_minutes("heure_debut"), hhmm_to_minutes("heure_fin")
    return timetable.select("*", start.alias("__start"), end.alias("__end")).where(
        F.col("semaine").isNotNull() & F.col("jour").isNotNull() & (F.col("__end") > F.col("__start"))
    )


def overlapping_sessions(sessions: DataFrame, keys: list[str]) -> DataFrame:
    """Timed sessions that overlap at least one other session with equal `keys`, with how many (`nb_chevauchements`).

    Two sessions overlap when each starts before the other ends; a session ending when another starts does
    not overlap it. No pairs are formed: the sessions overlapping S are those starting before S ends, minus
    those ending at or before S starts, minus S itself. Starts and ends are first counted per key and
    minute (partial aggregation), and the running counts are taken over those minutes, at most 1,440 rows
    per key whatever the number of sessions; each session then reads the counts at its own start and
    end minute through an equi-join.
    """
    minutes = (
        sessions.select(
            *keys,
            F.inline(
                F.array(
                    F.struct(F.col("__start").alias("__t"), F.lit(1).alias("__starts"), F.lit(0).alias("__ends")),
                    F.struct(F.col("__end").alias("__t"), F.lit(0).alias("__starts"), F.lit(1).alias("__ends")),
                )
            ),
        )
        .groupBy(*keys, "__t")
        .agg(F.sum("__starts").alias("__ns"), F.sum("__ends").alias("__ne"))
    )
    w = Window.partitionBy(*keys).orderBy("__t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = minutes.select(
        *keys,
        "__t",
        # Starts strictly before this minute, and ends at or before it.
        (F.sum("__ns").over(w) - F.col("__ns")).alias("__starts_before"),
        F.sum("__ne").over(w).alias("__ends_by"),
    )
    at_end = running.select(*keys, F.col("__t").alias("__end"), "__starts_before")
    at_start = running.select(*keys, F.col("__t").alias("__start"), "__ends_by")
    n = (F.col("__starts_before") - F.col("__ends_by") - F.lit(1)).cast("bigint")
    return (
        sessions.join(at_end, [*keys, "__end"])
        .join(at_start, [*keys, "__start"])
        .withColumn("nb_chevauchements", n)
        .where(F.col("nb_chevauchements") > 0)
    )


def room_conflicts(timetable: DataFrame) -> DataFrame:
    """Sessions that overlap at least one other session in the same room, week and day, with how many. Sessions
    without a room, week, day or a valid time range are left out."""
    keys = ["salle", "semaine", "jour"]
    return overlapping_sessions(timed_sessions(timetable).where(F.col("salle").isNotNull()), keys).select(
        "id", "cours_code", *keys, "heure_debut", "heure_fin", "nb_chevauchements"
    )


def academic_year(d: str | Column) -> Column:
    """Academic year `yyyy-yyyy` of a date: September onwards belongs to the year starting then."""
    d = F.col(d) if isinstance(d, str) else d
    first = F.when(F.month(d) >= 9, F.year(d)).otherwise(F.year(d) - 1)
    return F.concat_ws("-", first.cast("string"), (first + 1).cast("string"))


def absence_rate_by_course(courses: DataFrame, enrolments: DataFrame, absences: DataFrame) -> DataFrame:
    """Per clean course code and academic year with enrolments: students enrolled, absences, absences per
    enrolled student (2 decimals, half up) and the unjustified share of absences.

    Absences are matched to courses by code, both sides trimmed and upper-cased, and to years by the
    academic year of their date; undated absences are left out. Every side is aggregated to one row per
    code and year before the joins, so a course holding a large share of rows is reduced map-side first.
    """
    code = F.upper(F.trim(F.col("code")))
    per_course = enrolments.groupBy("cours_id", "annee_academique").agg(F.count(F.lit(1)).alias("__n"))
    ids = courses.select(F.col("id").alias("cours_id"), code.alias("cours_code"))
    enrolled = (
        per_course.join(ids, "cours_id")
        .groupBy("cours_code", "annee_academique")
        .agg(F.sum("__n").alias("nb_inscrits"))
    )
    absent = (
        absences.where(F.col("date").isNotNull())
        .groupBy(
            F.upper(F.trim(F.col("cours_code"))).alias("cours_code"),
            academic_year("date").alias("annee_academique"),
        )
        .agg(
            F.count(F.lit(1)).alias("nb_absences"),
            F.count_if(F.col("justifiee") == F.lit(False)).alias("nb_absences_injustifiees"),
        )
    )
    j = join_null_safe(enrolled, absent, ["cours_code", "annee_academique"], "left")
    return j.select(
        "cours_code",
        "annee_academique",
        F.col("nb_inscrits").cast("bigint").alias("nb_inscrits"),
        zero_if_null("nb_absences").alias("nb_absences"),
        zero_if_null("nb_absences_injustifiees").alias("nb_absences_injustifiees"),
        round_half_up_units(zero_if_null("nb_absences"), F.col("nb_inscrits"), 2, 0).alias("absences_par_etudiant"),
        pct("nb_absences_injustifiees", "nb_absences").alias("taux_injustifiees_pct"),
    )


def scholarship_candidates(students: DataFrame, scholarships: DataFrame) -> DataFrame:
    """Active students flagged as potential scholarship holders who hold no scholarship of the year.

    `scholarships` are the clean scholarships of one academic year; registration numbers are matched after
    trimming and upper-casing both sides. A left anti join: each student row is kept or dropped, never
    multiplied, and the scholarship side is reduced to distinct numbers first.
    """
    held = scholarships.select(F.upper(F.trim(F.col("etudiant_matricule"))).alias("__m")).distinct()
    candidates = students.where(
        (F.col("statut") == F.lit(policy.ACTIVE_STATUS)) & F.col("est_boursier_potentiel")
    )
    return candidates.join(held, F.upper(F.trim(candidates["matricule"])) == held["__m"], "left_anti").select(
        "id", "matricule", "nom_complet", "departement_id", "niveau", "moyenne_generale"
    )


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_S = M.silver_ctes

STUDENT_YEAR_AVERAGES_SQL = with_ctes(
    f"""SELECT etudiant_id, annee_academique, CAST(count(*) AS BIGINT) AS nb_notes,
  {count_where_sql('est_admis')} AS nb_admis, {mean_sql('note_finale')} AS moyenne,
  {pct_sql(count_where_sql('est_admis'), 'count(*)')} AS taux_reussite_pct
FROM clean_grades GROUP BY etudiant_id, annee_academique""",
    _S("clean_grades"),
)

COURSE_YEAR_PERFORMANCE_SQL = with_ctes(
    f"""SELECT coalesce(e.cours_id, g.cours_id) AS cours_id,
  CASE WHEN e.n IS NOT NULL THEN e.annee_academique ELSE g.annee_academique END AS annee_academique,
  coalesce(e.n, 0) AS nb_inscrits, coalesce(g.n, 0) AS nb_notes, g.moyenne_classe, g.ecart_type,
  g.note_min, g.note_max, {pct_sql('g.n_admis', 'g.n')} AS taux_reussite_pct
FROM (SELECT cours_id, annee_academique, CAST(count(*) AS BIGINT) AS n FROM clean_enrolments GROUP BY ALL) e
FULL OUTER JOIN (SELECT cours_id, annee_academique, CAST(count(*) AS BIGINT) AS n,
    {count_where_sql('est_admis')} AS n_admis, {mean_sql('note_finale')} AS moyenne_classe,
    {stddev_sql('note_finale')} AS ecart_type, min(note_finale) AS note_min, max(note_finale) AS note_max
  FROM clean_grades GROUP BY ALL) g
ON e.cours_id IS NOT DISTINCT FROM g.cours_id AND e.annee_academique IS NOT DISTINCT FROM g.annee_academique""",
    _S("clean_enrolments", "clean_grades"),
)

RISK_BY_DEPARTMENT_SQL = with_ctes(
    f"""SELECT departement_id, niveau_risque, CAST(count(*) AS BIGINT) AS nb_etudiants,
  {mean_sql('score_risque')} AS score_moyen, max(score_risque) AS score_max
FROM risk GROUP BY departement_id, niveau_risque""",
    {**M.RISK_CTES, "risk": M.RISK_SELECT_SQL},
)

MENTION_DISTRIBUTION_SQL = with_ctes(
    f"""SELECT cours_id, annee_academique, mention_calculee, n AS nb_notes,
  {pct_sql('n', 'sum(n) OVER (PARTITION BY cours_id, annee_academique)')} AS part_pct
FROM (SELECT cours_id, annee_academique, mention_calculee, CAST(count(*) AS BIGINT) AS n
  FROM clean_grades GROUP BY ALL)""",
    _S("clean_grades"),
)

ABSENCE_TREND_BY_MONTH_SQL = with_ctes(
    f"""SELECT strftime(date, '%Y-%m') AS mois, cours_code, CAST(count(*) AS BIGINT) AS nb_absences,
  {count_where_sql('justifiee = true')} AS nb_justifiees, {count_where_sql('justifiee = false')} AS nb_injustifiees,
  {count_where_sql('justifiee IS NULL')} AS nb_inconnues
FROM clean_absences WHERE date IS NOT NULL GROUP BY 1, 2""",
    _S("clean_absences"),
)

SCHOLARSHIP_SUMMARY_SQL = f"""SELECT annee_academique, type_bourse, statut, CAST(count(*) AS BIGINT) AS nb_bourses,
  CAST(count(DISTINCT etudiant_matricule) AS BIGINT) AS nb_etudiants,
  CAST(sum(montant_annuel) AS BIGINT) AS montant_annuel_total, {mean_sql('montant_annuel', 2, 0)} AS montant_annuel_moyen
FROM (SELECT *, montant_mensuel * duree_mois AS montant_annuel FROM bourses
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1)
GROUP BY annee_academique, type_bourse, statut"""

ENROLMENT_WITHOUT_GRADES_SQL = with_ctes(
    f"""SELECT e.cours_id, e.annee_academique, CAST(count(*) AS BIGINT) AS nb_inscrits,
  {count_where_sql('g.etudiant_id IS NOT NULL')} AS nb_notees,
  CAST(count(*) - count(*) FILTER (WHERE g.etudiant_id IS NOT NULL) AS BIGINT) AS nb_sans_note,
  {pct_sql(count_where_sql('g.etudiant_id IS NOT NULL'), 'count(*)')} AS taux_notees_pct
FROM clean_enrolments e LEFT JOIN clean_grades g
  ON e.etudiant_id = g.etudiant_id AND e.cours_id = g.cours_id AND e.annee_academique = g.annee_academique
GROUP BY e.cours_id, e.annee_academique""",
    _S("clean_enrolments", "clean_grades"),
)

TEACHER_COURSE_LOAD_SQL = with_ctes(
    """SELECT t.id, t.matricule, t.nom, t.prenom, t.grade, CAST(coalesce(l.n, 0) AS BIGINT) AS nb_cours,
  CAST(coalesce(l.h, 0) AS BIGINT) AS heures_total, CAST(coalesce(l.i, 0) AS BIGINT) AS nb_inscriptions
FROM (SELECT DISTINCT * FROM enseignants WHERE extracted_at = (SELECT max(extracted_at) FROM enseignants)) t
LEFT JOIN (SELECT c.enseignant_id, count(*) AS n, sum(c.heures_total) AS h, sum(e.n) AS i
  FROM clean_courses c LEFT JOIN (SELECT cours_id, count(*) AS n FROM clean_enrolments GROUP BY 1) e ON c.id = e.cours_id
  GROUP BY 1) l ON t.id = l.enseignant_id""",
    _S("clean_courses", "clean_enrolments"),
)

_HHMM = "'^([01][0-9]|2[0-3]):([0-5][0-9])$'"


def _minutes_sql(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, {_HHMM}) THEN CAST(substr({x}, 1, 2) AS INT) * 60 "
        f"+ CAST(substr({x}, 4, 2) AS INT) END)"
    )


TIMETABLE_SUMMARY_SQL = f"""SELECT departement, semaine, jour, CAST(count(*) AS BIGINT) AS nb_seances,
  CAST(count(DISTINCT cours_code) AS BIGINT) AS nb_cours,
  coalesce(sum(CASE WHEN {_minutes_sql('heure_fin')} > {_minutes_sql('heure_debut')}
    THEN {_minutes_sql('heure_fin')} - {_minutes_sql('heure_debut')} END), 0) / 60.0 AS heures
FROM (SELECT DISTINCT * FROM emplois_du_temps WHERE extracted_at = (SELECT max(extracted_at) FROM emplois_du_temps))
GROUP BY departement, semaine, jour"""

_CURRENT_APPLICATIONS = """(SELECT * FROM candidatures
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY extracted_at DESC) = 1)"""

APPLICATION_FUNNEL_SQL = f"""SELECT formation_souhaitee, statut, CAST(count(*) AS BIGINT) AS nb_candidatures,
  {mean_sql('scores.note_dossier')} AS moyenne_dossier, {mean_sql('scores.test_admission')} AS moyenne_test,
  {mean_sql('scores.entretien')} AS moyenne_entretien
FROM {_CURRENT_APPLICATIONS} a GROUP BY formation_souhaitee, statut"""

FLATTEN_APPLICATIONS_SQL = f"""SELECT _id, numero, candidat.nom AS nom, candidat.prenom AS prenom, candidat.email AS email,
  candidat.nationalite AS nationalite, candidat.date_naissance AS date_naissance, formation_souhaitee, departement,
  annee_entree,
  CASE WHEN documents.licence IS NOT NULL THEN 'licence' WHEN documents.bac IS NOT NULL THEN 'bac' END AS diplome,
  CASE WHEN documents.licence IS NOT NULL THEN documents.licence.mention
       WHEN documents.bac IS NOT NULL THEN documents.bac.mention END AS diplome_mention,
  CASE WHEN documents.licence IS NOT NULL THEN documents.licence.annee
       WHEN documents.bac IS NOT NULL THEN documents.bac.annee END AS diplome_annee,
  CAST((CASE WHEN documents.releve_notes THEN 1 ELSE 0 END)
    + (CASE WHEN documents.lettre_motivation THEN 1 ELSE 0 END) + (CASE WHEN documents.piece_identite THEN 1 ELSE 0 END)
    + (CASE WHEN documents.cv THEN 1 ELSE 0 END) + (CASE WHEN documents.visa_etudiant THEN 1 ELSE 0 END) AS BIGINT)
    AS nb_pieces,
  scores.note_dossier AS note_dossier, scores.test_admission AS test_admission, scores.entretien AS entretien,
  statut, created_at
FROM {_CURRENT_APPLICATIONS} a"""

FEEDBACK_CRITERIA_MEANS_SQL = with_ctes(
    "SELECT cours_code, CAST(count(*) AS BIGINT) AS nb_repondants, "
    + ", ".join(f"{mean_sql('notes.' + c)} AS moy_{c}" for c in CRITERIA)
    + " FROM clean_feedback GROUP BY cours_code",
    _S("clean_feedback"),
)

FEEDBACK_THEME_COUNTS_SQL = with_ctes(
    """SELECT cours_code, kind, theme, CAST(count(*) AS BIGINT) AS nb_mentions, CAST(count(DISTINCT _id) AS BIGINT) AS nb_avis
FROM (
  SELECT _id, cours_code, 'positif' AS kind, lower(regexp_replace(unnest(points_positifs), '^\\s+|\\s+$', '', 'g')) AS theme
  FROM clean_feedback
  UNION ALL
  SELECT _id, cours_code, 'amelioration', lower(regexp_replace(unnest(points_amelioration), '^\\s+|\\s+$', '', 'g'))
  FROM clean_feedback
) WHERE theme IS NOT NULL AND theme <> ''
GROUP BY cours_code, kind, theme""",
    _S("clean_feedback"),
)

DEPARTMENT_ENROLMENTS_SQL = with_ctes(
    """SELECT c.departement_id, e.annee_academique, CAST(count(*) AS BIGINT) AS nb_inscriptions,
  CAST(count(DISTINCT e.etudiant_id) AS BIGINT) AS nb_etudiants, CAST(count(DISTINCT e.cours_id) AS BIGINT) AS nb_cours,
  CAST(coalesce(sum(c.credits), 0) AS BIGINT) AS credits_total
FROM clean_enrolments e LEFT JOIN clean_courses c ON e.cours_id = c.id
GROUP BY c.departement_id, e.annee_academique""",
    _S("clean_enrolments", "clean_courses"),
)

# Sessions overlapping another session of the same room, week and day, stated pairwise.
ROOM_CONFLICTS_SQL = f"""WITH cur AS (
  SELECT DISTINCT * FROM emplois_du_temps WHERE extracted_at = (SELECT max(extracted_at) FROM emplois_du_temps)
), s AS (
  SELECT id, cours_code, salle, semaine, jour, heure_debut, heure_fin,
    {_minutes_sql('heure_debut')} AS t0, {_minutes_sql('heure_fin')} AS t1
  FROM cur WHERE salle IS NOT NULL AND semaine IS NOT NULL AND jour IS NOT NULL
), v AS (SELECT * FROM s WHERE t1 > t0)
SELECT a.id, a.cours_code, a.salle, a.semaine, a.jour, a.heure_debut, a.heure_fin,
  CAST(count(*) AS BIGINT) AS nb_chevauchements
FROM v a JOIN v b ON a.salle = b.salle AND a.semaine = b.semaine AND a.jour = b.jour AND a.id <> b.id
  AND b.t0 < a.t1 AND b.t1 > a.t0
GROUP BY a.id, a.cours_code, a.salle, a.semaine, a.jour, a.heure_debut, a.heure_fin"""

ABSENCE_RATE_BY_COURSE_SQL = with_ctes(
    """SELECT e.cours_code, e.annee_academique, CAST(e.nb_inscrits AS BIGINT) AS nb_inscrits,
  CAST(coalesce(a.nb_absences, 0) AS BIGINT) AS nb_absences,
  CAST(coalesce(a.nb_inj, 0) AS BIGINT) AS nb_absences_injustifiees,
  CAST((200 * coalesce(a.nb_absences, 0) + e.nb_inscrits) // (2 * e.nb_inscrits) AS DOUBLE) / 100 AS absences_par_etudiant,
  CASE WHEN a.nb_absences > 0 THEN round(CAST(a.nb_inj AS DOUBLE) / a.nb_absences * 100, 1) END AS taux_injustifiees_pct
FROM enrolled e LEFT JOIN absent a
  ON e.cours_code IS NOT DISTINCT FROM a.cours_code AND e.annee_academique IS NOT DISTINCT FROM a.annee_academique""",
    {
        **_S("clean_enrolments", "clean_courses", "clean_absences"),
        "enrolled": """SELECT upper(trim(c.code)) AS cours_code, e.annee_academique, count(*) AS nb_inscrits
FROM clean_enrolments e JOIN clean_courses c ON e.cours_id = c.id GROUP BY 1, 2""",
        "absent": """SELECT upper(trim(cours_code)) AS cours_code,
  CASE WHEN month(date) >= 9 THEN year(date) ELSE year(date) - 1 END || '-'
    || CASE WHEN month(date) >= 9 THEN year(date) + 1 ELSE year(date) END AS annee_academique,
  count(*) AS nb_absences, count(*) FILTER (WHERE justifiee = false) AS nb_inj
FROM clean_absences WHERE date IS NOT NULL GROUP BY 1, 2""",
    },
)

# Active potential scholarship holders without a scholarship of 2024-2025.
SCHOLARSHIP_CANDIDATES_SQL = with_ctes(
    """SELECT s.id, s.matricule, s.nom_complet, s.departement_id, s.niveau, s.moyenne_generale
FROM clean_students s
WHERE s.statut = 'actif' AND s.est_boursier_potentiel
  AND upper(trim(s.matricule)) NOT IN (
    SELECT upper(trim(etudiant_matricule)) FROM clean_scholarships WHERE etudiant_matricule IS NOT NULL)""",
    _S("clean_students", "clean_scholarships"),
)
