"""Wider views of enrolments and absences: subtotals in every direction, how long students stay, which courses lead on to
which, and when absence levels change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campus_lake.operators.relational import union_parts
from campus_lake.plans import silver as S
from campus_lake.plans.followup import first_year
from campus_lake.plans.sqlparts import with_ctes
from campus_lake.sources.lake import shared_root


def enrolment_cube(enrolments: DataFrame, students: DataFrame) -> DataFrame:
    """Enrolments and distinct students by the student's department, level and academic year, with all subtotals.

    A subtotal's column is NULL and its `tous_...` flag true; NULL with a false flag is a group of its own. Enrolments are
    first added up per student and year and per student, so the subtotals run over a few rows per department.
    """
    per_year = enrolments.groupBy("etudiant_id", "annee_academique").agg(F.count(F.lit(1)).alias("n"))
    ever = per_year.groupBy("etudiant_id").agg(F.sum("n").alias("n"))
    sums = union_parts([per_year.withColumn("toutes_annees", F.lit(False)), ever.withColumn("toutes_annees", F.lit(True))])
    known = students.select(F.col("id").alias("etudiant_id"), "departement_id", "niveau")
    few = (
        sums.join(known, "etudiant_id")
        .groupBy("departement_id", "niveau", "annee_academique", "toutes_annees")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("m"))
    )
    year = ["annee_academique", "toutes_annees"]
    sets = [[*year, *more] for more in (["departement_id", "niveau"], ["departement_id"], ["niveau"], [])]
    cube = few.groupingSets(sets, "departement_id", "niveau", *year).agg(
        F.grouping("departement_id").cast("boolean").alias("tous_departements"),
        F.grouping("niveau").cast("boolean").alias("tous_niveaux"),
        F.sum("n").alias("nb_inscriptions"),
        F.sum("m").alias("nb_etudiants"),
    )
    return cube.select(
        "departement_id", "niveau", "annee_academique", "tous_departements", "tous_niveaux", "toutes_annees",
        "nb_inscriptions", "nb_etudiants",
    )


def dropout_curve(enrolments: DataFrame, students: DataFrame) -> DataFrame:
    """The chance of still studying after each year, per department: the Kaplan-Meier estimate.

    A student stays from the first to the last academic year enrolled. Whoever is enrolled in the newest year has not left:
    they count among those who could leave for as long as they were seen, and never as leavers.
    """
    year = first_year(F.col("annee_academique"))
    seen = enrolments.where(F.col("etudiant_id").isNotNull()).withColumn("__year", year).where("__year IS NOT NULL")
    newest = seen.agg(F.max("__year")).first()[0]
    stays = seen.groupBy(F.col("etudiant_id").alias("id")).agg(
        (F.max("__year") - F.min("__year") + 1).alias("annees"), (F.max("__year") < F.lit(newest)).alias("left")
    )
    counts = (
        stays.join(students.select("id", "departement_id"), "id")
        .groupBy("departement_id", F.col("annees").cast("bigint").alias("annees"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("left").alias("nb_partis"))
    )
    department = Window.partitionBy("departement_id").orderBy("annees")
    later = department.rowsBetween(0, Window.unboundedFollowing)
    return (
        counts.withColumn("nb_suivis", F.sum("n").over(later))
        .withColumn("__kept", 1 - F.col("nb_partis") / F.col("nb_suivis"))
        .withColumn("taux_maintien", F.product("__kept").over(department))
        .select("departement_id", "annees", "nb_suivis", "nb_partis", "taux_maintien")
    )


def course_influence(enrolments: DataFrame, damping: float = 0.85, precision: float = 1e-8) -> DataFrame:
    """Courses ranked by where students go next: PageRank over the steps from each course of a year to each course of the
    same student's following year.

    All scores add up to 1. A course that leads nowhere passes its score on to all courses alike. Rounds end when the
    scores together move by less than `precision`.
    """
    shared_root(enrolments.sparkSession)  # makes sure a checkpoint directory is set
    taken = enrolments.where("etudiant_id IS NOT NULL AND cours_id IS NOT NULL").select(
        "etudiant_id", "cours_id", first_year(F.col("annee_academique")).alias("year")
    )
    before = taken.select("etudiant_id", (F.col("year") + 1).alias("year"), F.col("cours_id").alias("a"))
    steps = (
        before.join(taken.withColumnRenamed("cours_id", "b"), ["etudiant_id", "year"])
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("a")))
        .select("a", "b", "share")
        .checkpoint()
    )
    leads = steps.select(F.col("a").alias("cours_id")).distinct().withColumn("leads", F.lit(True))
    courses = taken.select("cours_id").distinct().join(leads, "cours_id", "left").fillna(False, ["leads"]).checkpoint()
    count = max(1, courses.count())
    ranks, moved = courses.withColumn("score", F.lit(1.0 / count)), 1.0
    while moved > precision:
        passed = ranks.select("cours_id", "score").join(steps, F.col("cours_id") == F.col("a")).groupBy(F.col("b").alias("cours_id"))
        passed = passed.agg(F.sum(F.col("score") * F.col("share")).alias("passed"))
        stuck = ranks.where("NOT leads").agg(F.sum("score")).first()[0] or 0.0
        score = (1 - damping + damping * stuck) / count + damping * F.coalesce("passed", F.lit(0.0))
        # Both sides hold one row per course: merged, they don't pass through the driver as a broadcast would.
        both = ranks.withColumnRenamed("score", "was").join(passed.hint("merge"), "cours_id", "left")
        both = both.select("cours_id", "leads", "was", score.alias("score")).checkpoint()
        moved = both.agg(F.sum(F.abs(F.col("score") - F.col("was")))).first()[0] or 0.0
        ranks = both.drop("was")
    return ranks.select("cours_id", "score")


def absence_shifts(absences: DataFrame, evidence: float = 16.0) -> DataFrame:
    """Weeks from which a course's absences ran at another level than before: (`cours_code`, `semaine`, `moyenne_avant`,
    `moyenne_apres`), the means per week of the stretches on both sides.

    Each course's weeks, quiet ones included, are cut where two constant levels explain the counts best (by running sums).
    The cut stands if twice the log-likelihood gained is `evidence` at least; both sides are then cut in the same way.
    """
    shared_root(absences.sparkSession)  # makes sure a checkpoint directory is set
    counts = (
        absences.where("date IS NOT NULL AND cours_code IS NOT NULL")
        .groupBy(F.upper(F.trim("cours_code")).alias("cours_code"), F.date_trunc("week", "date").cast("date").alias("semaine"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    span = counts.groupBy("cours_code").agg(F.min("semaine").alias("a"), F.max("semaine").alias("b"))
    weeks = span.select("cours_code", F.explode(F.expr("sequence(a, b, INTERVAL 7 DAYS)")).alias("semaine"))
    series = weeks.join(counts, ["cours_code", "semaine"], "left").fillna(0, ["n"]).withColumn("start", F.lit(None).cast("date"))
    stretch = Window.partitionBy("cours_code", "start")
    so_far = stretch.orderBy("semaine").rowsBetween(Window.unboundedPreceding, -1)

    def fit(total, size):
        return F.when(total > 0, total * F.ln(total / size)).otherwise(0.0)

    done, open_ = [], series.checkpoint()
    while not open_.isEmpty():
        sums = open_.select(
            "*",
            F.sum("n").over(so_far).alias("x"),
            F.count("n").over(so_far).alias("k"),
            F.sum("n").over(stretch).alias("total"),
            F.count("n").over(stretch).alias("size"),
        )
        gain = 2 * (
            fit(F.col("x"), F.col("k")) + fit(F.col("total") - F.col("x"), F.col("size") - F.col("k")) - fit(F.col("total"), F.col("size"))
        )
        best = F.max(F.when(F.col("k") > 0, F.struct(gain.alias("gain"), F.col("semaine").alias("cut")))).over(stretch)
        cut = sums.withColumn("best", best).withColumn("cut", F.when(F.col("best.gain") >= evidence, F.col("best.cut"))).checkpoint()
        done.append(cut.where("cut IS NULL").select("cours_code", "start", "n"))
        later = F.when(F.col("semaine") >= F.col("cut"), F.col("cut")).otherwise(F.col("start"))
        open_ = cut.where("cut IS NOT NULL").select("cours_code", "semaine", "n", later.alias("start"))
    levels = union_parts([*done, open_.select("cours_code", "start", "n")]).groupBy("cours_code", "start").agg(F.avg("n").alias("level"))
    before = F.lag("level").over(Window.partitionBy("cours_code").orderBy(F.asc_nulls_first("start")))
    shifts = levels.withColumn("moyenne_avant", before).where("start IS NOT NULL")
    return shifts.select("cours_code", F.col("start").alias("semaine"), "moyenne_avant", F.col("level").alias("moyenne_apres"))


ENROLMENT_CUBE_SQL = with_ctes(
    """SELECT s.departement_id, s.niveau, e.annee_academique, grouping(s.departement_id) = 1 AS tous_departements,
  grouping(s.niveau) = 1 AS tous_niveaux, grouping(e.annee_academique) = 1 AS toutes_annees,
  CAST(count(*) AS BIGINT) AS nb_inscriptions, CAST(count(DISTINCT s.id) AS BIGINT) AS nb_etudiants
FROM e JOIN s ON s.id = e.etudiant_id GROUP BY CUBE (s.departement_id, s.niveau, e.annee_academique)""",
    {"e": S.CLEAN_ENROLMENTS_SQL, "s": S.CLEAN_STUDENTS_SQL},
)

DROPOUT_CURVE_SQL = with_ctes(
    """SELECT departement_id, annees, CAST(nb_suivis AS BIGINT) AS nb_suivis, nb_partis,
  product(1 - nb_partis / nb_suivis) OVER (PARTITION BY departement_id ORDER BY annees) AS taux_maintien
FROM (SELECT departement_id, annees, CAST(count(*) FILTER (WHERE gone) AS BIGINT) AS nb_partis,
    sum(count(*)) OVER (PARTITION BY departement_id ORDER BY annees DESC) AS nb_suivis
  FROM (SELECT s.departement_id, CAST(max(y) - min(y) + 1 AS BIGINT) AS annees, max(y) < (SELECT max(y) FROM e) AS gone
    FROM e JOIN s ON s.id = e.etudiant_id GROUP BY s.id, s.departement_id) GROUP BY 1, 2)""",
    {
        "c": S.CLEAN_ENROLMENTS_SQL,
        "e": r"""SELECT *, CAST(substr(annee_academique, 1, 4) AS INT) AS y FROM c
WHERE regexp_full_match(annee_academique, '\d{4}-\d{4}') AND CAST(substr(annee_academique, 6) AS INT) = y + 1""",
        "s": S.CLEAN_STUDENTS_SQL,
    },
)
