"""Aggregates for very large tables: approximate quantiles, distinct counts and heavy hitters.

All three merge per-partition summaries, so they shuffle one small summary per group and map task, not
rows: a quantile sketch (`percentile_approx`), a Theta sketch (exact below its nominal size, then within
about 1 % for 2^14 entries), and bounded frequent-item counters followed by an exact recount of the few
candidates they name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_lake.functions.numeric import round_half_up_units
from campus_lake.plans.marts import silver_ctes
from campus_lake.plans.sqlparts import with_ctes

# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Theta sketch size, as log2 of nominal entries: exact below 16,384 distinct values.
THETA_LG_ENTRIES = 14
# Heavy hitters: every value with at least this share of rows is reported.
HEAVY_SHARE = 0.002


def approx_grade_quantiles(grades: DataFrame) -> DataFrame:
    """Approximate quartiles and median of final grades per course, with the exact grade count."""
    return (
        grades.groupBy("cours_id")
        .agg(
            F.count(F.lit(1)).alias("nb_notes"),
            F.percentile_approx("note_finale", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("__q"),
        )
        .select(
            "cours_id",
            "nb_notes",
            F.col("__q")[0].alias("q1"),
            F.col("__q")[1].alias("mediane"),
            F.col("__q")[2].alias("q3"),
        )
    )


def approx_distinct_enrolled(enrolments: DataFrame) -> DataFrame:
    """Estimated distinct students per course and year, never above the exact enrolment count."""
    return (
        enrolments.groupBy("cours_id", "annee_academique")
        .agg(
            F.count(F.lit(1)).alias("nb_inscriptions"),
            F.theta_sketch_agg("etudiant_id", THETA_LG_ENTRIES).alias("__sketch"),
        )
        .select(
            "cours_id",
            "annee_academique",
            "nb_inscriptions",
            F.least(F.theta_sketch_estimate("__sketch").cast("bigint"), F.col("nb_inscriptions")).alias(
                "nb_etudiants_approx"
            ),
        )
    )


def frequent_absentees(absences: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Registration numbers holding at least `share` of all absences, with their counts and share.

    Two passes, neither shuffling a row per distinct number. First Spark's frequent-items aggregate keeps at
    most 1/support counters per task and merges them: its result holds every number with at least `support`
    of the rows (and perhaps a few others), and never more than 1/support numbers. That bounded list is
    broadcast to count exactly the rows of its numbers, and the share threshold is applied to the exact
    counts, which meet any error bound.
    """
    support = share / 2
    n = absences.select(F.count(F.lit(1))).scalar()
    named = absences.where(F.col("etudiant_matricule").isNotNull())
    # At most 1/support numbers, whatever the size of the table: a broadcast of proven size.
    candidates = named.freqItems(["etudiant_matricule"], support).select(
        F.explode("etudiant_matricule_freqItems").alias("etudiant_matricule")
    )
    counts = (
        named.join(F.broadcast(candidates), "etudiant_matricule", "left_semi")
        .groupBy("etudiant_matricule")
        .agg(F.count(F.lit(1)).alias("nb_absences_estime"))
    )
    return counts.where(F.col("nb_absences_estime") >= F.lit(share) * n).select(
        "etudiant_matricule",
        "nb_absences_estime",
        round_half_up_units(F.col("nb_absences_estime") * 100, n, 2, 0).alias("part_pct"),
    )


# The result this implementation returns: exact counts of every number holding at least 0.2 % of the clean
# absences, with the share rounded half up to 2 decimals.
APPROX_FREQUENT_ABSENTEES_SQL = with_ctes(
    """SELECT a.etudiant_matricule, CAST(count(*) AS BIGINT) AS nb_absences_estime,
  CAST((20000 * count(*) + t.n) // (2 * t.n) AS DOUBLE) / 100 AS part_pct
FROM clean_absences a, (SELECT count(*) AS n FROM clean_absences) t
WHERE a.etudiant_matricule IS NOT NULL
GROUP BY a.etudiant_matricule, t.n
HAVING count(*) >= 0.002 * t.n""",
    silver_ctes("clean_absences"),
)
