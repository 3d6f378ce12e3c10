"""Grades expected before they are given."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_lake import policy


def _tendency(grades: DataFrame, by: str, name: str) -> DataFrame:
    """How far each student or course (`by`) lies from what `rest` expects, shrunk towards zero.

    The shrinkage follows from the data: how much groups differ beyond what the spread inside them explains. Where they
    don't, every tendency is zero. One row per group is kept, and a single row of sums reaches the driver.
    """
    groups = grades.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg("rest").alias("mean"), F.var_pop("rest").alias("spread")
    )
    t = groups.agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * F.col("spread")).alias("within"),
        F.sum(F.col("n") * F.col("mean")).alias("total"),
        F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("between"),
    ).first()
    signal = noise = 0.0
    if t["groups"] > 1 and t["n"] > t["groups"]:
        noise = t["within"] / (t["n"] - t["groups"])
        between = (t["between"] - t["total"] ** 2 / t["n"]) / (t["groups"] - 1)
        signal = max(0.0, (between - noise) * (t["groups"] - 1) / (t["n"] - t["squares"] / t["n"]))
    share = F.col("n") * signal / (F.col("n") * signal + noise) if signal else F.lit(0.0)
    return groups.select(by, (F.col("mean") * share).alias(name))


def predict_final_grades(
    grades: DataFrame, enrolments: DataFrame, year: str = policy.DEFAULT_SCHOLARSHIP_YEAR
) -> DataFrame:
    """Expected final grade of every student and course of `year`, from clean grades of earlier years only.

    A prediction is the mean earlier grade plus the student's tendency and the course's. Students and courses without
    earlier grades count as average. Without any earlier grade there are no rows.
    """
    pair = ["etudiant_id", "cours_id"]
    earlier = grades.where(F.col("annee_academique") < year).select(*pair, "note_finale")
    mean = earlier.agg(F.avg("note_finale")).first()[0]
    asked = enrolments.select(*pair, "annee_academique").union(grades.select(*pair, "annee_academique"))
    asked = asked.where((F.col("annee_academique") == year) & F.col("etudiant_id").isNotNull() & F.col("cours_id").isNotNull())
    if mean is None:
        asked, mean = asked.where(F.lit(False)), 0.0
    rest = earlier.withColumn("rest", F.col("note_finale") - mean)
    students = _tendency(rest, "etudiant_id", "__student")
    rest = rest.join(students, "etudiant_id", "left").withColumn("rest", F.col("rest") - F.coalesce("__student", F.lit(0.0)))
    courses = _tendency(rest, "cours_id", "__course")
    expected = F.lit(mean) + F.coalesce("__student", F.lit(0.0)) + F.coalesce("__course", F.lit(0.0))
    return (
        asked.select(*pair)
        .distinct()
        .join(students, "etudiant_id", "left")
        .join(courses, "cours_id", "left")
        .select(*pair, F.greatest(F.lit(policy.GRADE_MIN), F.least(F.lit(policy.GRADE_MAX), expected)).alias("note_prevue"))
        .withColumn("a_risque", F.col("note_prevue") < policy.PASS_MARK)
    )
