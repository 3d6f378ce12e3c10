"""Records of people put together: applicants who became students, absences beside the student's record of that day,
series of absences, transcripts, and student records in which nobody stands alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campus_lake.functions.numeric import round_half_up_units
from campus_lake.functions.text import without_accents
from campus_lake.operators.grouping import groups_of_at_least
from campus_lake.operators.joins import join_null_safe
from campus_lake.operators.similarity import nearest_texts
from campus_lake.plans import silver as S
from campus_lake.plans.snapshots import STUDENT_HISTORY_SQL
from campus_lake.plans.sqlparts import with_ctes


def person_text(first_name: str, last_name: str, born: str) -> Column:
    """`jean dupont 2001-02-03`: names without accents, case and extra white space, and the date of birth; NULL if one of
    the three is missing or blank."""
    names = [F.regexp_replace(without_accents(F.lower(n)), r"(?U)\s+", " ") for n in (first_name, last_name)]
    parts = [F.trim(n) for n in names] + [F.date_format(born, "yyyy-MM-dd")]
    known = F.lit(True)
    for p in parts:
        known = known & (p != "")
    return F.when(known, F.concat_ws(" ", *parts))


def match_applicants(applicants: DataFrame, students: DataFrame, max_edits: int = 2) -> DataFrame:
    """The nearest student of every applicant within `max_edits` typing errors in names and date of birth; the smallest
    student id on ties. Both tables hold `prenom`, `nom` and `date_naissance`, once per person."""
    text = person_text("prenom", "nom", "date_naissance").alias("text")
    asked = applicants.select("_id", text)
    found = nearest_texts(asked, students.select(text, "id", "matricule"), max_edits, F.struct("id", "matricule"))
    return asked.join(found, "text").select(
        "_id",
        F.col("match.id").alias("etudiant_id"),
        F.col("match.matricule").alias("matricule"),
        F.col("distance").cast("long").alias("nb_ecarts"),
    )


_AS_OF = ("departement_id", "annee_etude", "statut", "moyenne_generale", "valid_from")


def absence_context(absences: DataFrame, history: DataFrame, runs: list) -> DataFrame:
    """Every clean absence with the student's record in force at the end of its day.

    `history` holds validity intervals between the times of `runs`. The last run before the day's end decides, so each
    absence asks for one student at one run and both sides meet in one equality join, whatever the number of versions.
    """
    times = F.array(*[F.lit(r).cast("timestamp_ntz") for r in runs]).cast("array<timestamp_ntz>")
    inside = F.filter(times, lambda r: (r >= F.col("valid_from")) & (F.col("valid_to").isNull() | (r < F.col("valid_to"))))
    record = F.struct(F.col("id").alias("etudiant_id"), *_AS_OF)
    at_run = (
        history.withColumn("__run", F.explode(inside))
        .groupBy(F.col("matricule").alias("etudiant_matricule"), "__run")
        .agg(F.max_by(record, "id").alias("r"))
    )
    midnight = F.date_add("date", 1).cast("timestamp_ntz")
    return (
        absences.withColumn("__run", F.array_max(F.filter(times, lambda r: r < midnight)))
        .join(at_run, ["etudiant_matricule", "__run"], "left")
        .select("id", "etudiant_matricule", "cours_code", "date", "justifiee", "r.etudiant_id", *[f"r.{c}" for c in _AS_OF])
    )


def absence_alerts(absences: DataFrame, days: int = 30, threshold: int = 3) -> DataFrame:
    """Students and days on which their unjustified absences of the last `days` days reach `threshold`, on the first day of
    each continuing series only."""
    student = Window.partitionBy("etudiant_matricule").orderBy("jour")
    recent = Window.partitionBy("etudiant_matricule").orderBy(F.unix_date("jour")).rangeBetween(1 - days, 0)
    return (
        absences.where("NOT justifiee AND date IS NOT NULL AND etudiant_matricule IS NOT NULL")
        .groupBy("etudiant_matricule", F.col("date").alias("jour"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("nb_absences", F.sum("n").over(recent))
        .withColumn("before", F.lag("nb_absences", 1, 0).over(student))
        .where((F.col("nb_absences") >= threshold) & (F.col("before") < threshold))
        .select("etudiant_matricule", "jour", "nb_absences")
    )


def anonymous_students(students: DataFrame, k: int = 5) -> DataFrame:
    """Student records for research: department, year of study and date of birth only as the range of a group of at least
    `k` students; status and average as they are. Groups are as small as whole columns can cut them."""
    known = ["departement_id", "annee_etude", "date_naissance"]
    cells = groups_of_at_least(students, known, k)
    groups = cells.groupBy(F.col("grp").alias("groupe")).agg(
        F.sum("n").alias("taille"),
        F.sort_array(F.collect_set("departement_id")).alias("departements"),
        F.min("annee_etude").alias("annee_min"),
        F.max("annee_etude").alias("annee_max"),
        F.min("date_naissance").alias("naissance_min"),
        F.max("date_naissance").alias("naissance_max"),
    )
    rows = join_null_safe(students.select(*known, "statut", "moyenne_generale"), cells.drop("n"), known, "inner")
    return rows.withColumnRenamed("grp", "groupe").join(groups, "groupe").select(*groups.columns, "statut", "moyenne_generale")


_LINE = ("annee_academique", "cours_id", "code", "intitule", "credits", "note_finale", "mention")


def student_transcripts(students: DataFrame, grades: DataFrame, courses: DataFrame) -> DataFrame:
    """Every student's courses in order with grade, honours and credits; credits earned, and the mean weighted by credits.

    A course passed in several years earns its credits once. All grades in courses with credits count in the mean."""
    lines = (
        grades.where(F.col("etudiant_id").isNotNull())
        .withColumnRenamed("mention_calculee", "__mention")
        .join(courses.select(F.col("id").alias("cours_id"), "code", "intitule", "credits"), "cours_id", "left")
        .groupBy(F.col("etudiant_id").alias("id"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*_LINE[:-1], F.col("__mention").alias("mention"), "est_admis"))
            ).alias("__lines")
        )
    )
    of_lines = F.coalesce("__lines", F.array().cast(lines.schema["__lines"].dataType))
    joined = students.select("id", "matricule", "nom_complet", "niveau").join(lines, "id", "left").withColumn("__lines", of_lines)

    def total(rows: Column, value) -> Column:
        return F.aggregate(rows, F.lit(0).cast("long"), lambda sum_, x: sum_ + value(x))

    passed = F.array_distinct(
        F.transform(F.filter("__lines", lambda x: x["est_admis"]), lambda x: F.struct(x["cours_id"], x["credits"].alias("credits")))
    )
    weighed = F.filter("__lines", lambda x: x["credits"] > 0)
    hundredths = total(weighed, lambda x: F.round(x["note_finale"] * 100).cast("long") * x["credits"])
    return joined.select(
        "id",
        "matricule",
        "nom_complet",
        "niveau",
        F.transform("__lines", lambda x: F.struct(*[x[c].alias(c) for c in _LINE])).alias("lignes"),
        total(passed, lambda x: F.coalesce(x["credits"], F.lit(0))).alias("credits_acquis"),
        round_half_up_units(hundredths, total(weighed, lambda x: x["credits"]), 2, 2).alias("moyenne_ponderee"),
    )


ABSENCE_CONTEXT_SQL = with_ctes(
    f"""SELECT a.id, a.etudiant_matricule, a.cours_code, a.date, a.justifiee, h.id AS etudiant_id,
  {', '.join(f'h.{c}' for c in _AS_OF)}
FROM a LEFT JOIN h ON h.matricule = a.etudiant_matricule AND h.valid_from < a.date + 1
  AND (h.valid_to IS NULL OR h.valid_to >= a.date + 1)
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY h.id DESC NULLS LAST) = 1""",
    {"a": S.CLEAN_ABSENCES_SQL, "h": STUDENT_HISTORY_SQL},
)

STUDENT_TRANSCRIPTS_SQL = with_ctes(
    """SELECT s.id, s.matricule, s.nom_complet, s.niveau,
  coalesce(list({'annee_academique': g.annee_academique, 'cours_id': g.cours_id, 'code': c.code, 'intitule': c.intitule,
    'credits': c.credits, 'note_finale': g.note_finale, 'mention': g.mention_calculee}
    ORDER BY g.annee_academique NULLS FIRST, g.cours_id NULLS FIRST) FILTER (WHERE g.id IS NOT NULL), []) AS lignes,
  CAST(coalesce(any_value(e.n), 0) AS BIGINT) AS credits_acquis,
  CAST((2 * sum(CAST(round(g.note_finale * 100) AS BIGINT) * c.credits) FILTER (WHERE c.credits > 0)
    + sum(c.credits) FILTER (WHERE c.credits > 0)) // (2 * sum(c.credits) FILTER (WHERE c.credits > 0)) AS DOUBLE) / 100
    AS moyenne_ponderee
FROM s LEFT JOIN g ON g.etudiant_id = s.id LEFT JOIN c ON c.id = g.cours_id
LEFT JOIN (SELECT etudiant_id, sum(credits) AS n FROM (SELECT DISTINCT g.etudiant_id, c.id, c.credits FROM g JOIN c ON c.id = g.cours_id
  WHERE g.est_admis) GROUP BY 1) e ON e.etudiant_id = s.id
GROUP BY s.id, s.matricule, s.nom_complet, s.niveau""",
    {"s": S.CLEAN_STUDENTS_SQL, "g": S.CLEAN_GRADES_SQL, "c": S.CLEAN_COURSES_SQL},
)

ABSENCE_ALERTS_SQL = with_ctes(
    """SELECT m AS etudiant_matricule, date AS jour, CAST(n AS BIGINT) AS nb_absences
FROM (SELECT *, lag(n, 1, 0) OVER (PARTITION BY m ORDER BY date) AS before FROM (
  SELECT m, date, sum(n) OVER (PARTITION BY m ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS n FROM d))
WHERE n >= 3 AND before < 3""",
    {
        "a": S.CLEAN_ABSENCES_SQL,
        "d": """SELECT etudiant_matricule AS m, date, count(*) AS n FROM a
WHERE NOT justifiee AND date IS NOT NULL AND etudiant_matricule IS NOT NULL GROUP BY 1, 2""",
    },
)
