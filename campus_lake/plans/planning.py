"""Planning: exam slots, rooms for all sessions, and courses often taken together."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_lake import policy
from campus_lake.functions.text import normalize_upper
from campus_lake.operators.colouring import greedy_colours
from campus_lake.operators.itemsets import closed_sets
from campus_lake.plans.analytics import timed_sessions
from campus_lake.plans.followup import students_per_code

# Every task holds the list of rooms, which a campus can't have more of.
MOST_ROOMS = 20_000


def courses_taken(enrolments: DataFrame, year: str) -> DataFrame:
    """(`etudiant_id`, `cours_id`), each pair once, of the students and courses known in one academic year."""
    taken = enrolments.where((F.col("annee_academique") == year) & F.col("etudiant_id").isNotNull() & F.col("cours_id").isNotNull())
    return taken.select("etudiant_id", "cours_id").distinct()


def exam_slots(enrolments: DataFrame, year: str = policy.DEFAULT_SCHOLARSHIP_YEAR) -> DataFrame:
    """An exam slot for every course, so that no student has two exams at once and none could be earlier.

    Courses that share a student clash; pairs come from each student's own few courses. Slots are the colours of a greedy
    colouring, so a course's slot is at most the number of courses it clashes with plus one.
    """
    taken = courses_taken(enrolments, year)
    sizes = taken.groupBy("cours_id").agg(F.count(F.lit(1)).alias("nb_etudiants"))
    first, second = (taken.select("etudiant_id", F.col("cours_id").alias(c)) for c in "ab")
    clashes = first.join(second, "etudiant_id").where("a <> b").select("a", "b").distinct()
    slots = greedy_colours(sizes.select(F.col("cours_id").alias("node")), clashes.checkpoint())
    return slots.join(sizes, F.col("node") == F.col("cours_id")).select(
        "cours_id", F.col("colour").alias("creneau"), "nb_etudiants", F.col("degree").alias("nb_conflits")
    )


def course_bundles(enrolments: DataFrame, year: str = policy.DEFAULT_SCHOLARSHIP_YEAR, min_students: int = 3) -> DataFrame:
    """Groups of three or more courses that at least `min_students` students all take, and to which no course can be added
    without losing one of them."""
    sets = closed_sets(courses_taken(enrolments, year), "etudiant_id", "cours_id", min_students)
    size = F.size("items").cast("long")
    return sets.where(size >= 3).select(F.col("items").alias("cours"), size.alias("nb_cours"), F.col("support").alias("nb_etudiants"))


def _place_day(names: list[str], seats: np.ndarray) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that gives the sessions of one day their rooms; `seats` ascend."""
    number = {name: i for i, name in enumerate(names)}

    def place(day: pd.DataFrame) -> pd.DataFrame:
        taken = np.zeros((len(names), 24 * 60), np.int32)
        sessions = [(number.get(r, -1), a, b, n) for r, a, b, n in zip(day["salle_actuelle"], day["__start"], day["__end"], day["nb_attendus"])]
        for r, a, b, _ in sessions:
            if r >= 0:
                taken[r, a:b] += 1
        rooms = [r if r >= 0 and seats[r] >= n and taken[r, a:b].max() == 1 else -1 for r, a, b, n in sessions]
        taken[:] = 0
        for r, (_, a, b, _) in zip(rooms, sessions):
            if r >= 0:
                taken[r, a:b] = 1
        # The largest sessions choose first, each the smallest free room that fits.
        for i in sorted((i for i, r in enumerate(rooms) if r < 0), key=lambda i: -sessions[i][3]):
            _, a, b, n = sessions[i]
            first = int(np.searchsorted(seats, n))
            free = np.flatnonzero(~taken[first:, a:b].any(1))
            if len(free):
                rooms[i] = first + int(free[0])
                taken[rooms[i], a:b] = 1
        return pd.DataFrame({"id": day["id"], "salle": [names[r] if r >= 0 else None for r in rooms]})

    return place


def assign_rooms(
    timetable: DataFrame, rooms: DataFrame, courses: DataFrame, enrolments: DataFrame, year: str = policy.DEFAULT_SCHOLARSHIP_YEAR
) -> DataFrame:
    """A room for every session with enough seats that no other session uses at the time.

    Sessions keep their room where it fits and nobody else has it then; the others move. A session stays without a room
    only if all that fit are taken, or if it lacks a week, a day or readable times. Each day of the timetable is planned by
    one task.
    """
    known = rooms.groupBy(normalize_upper("nom").alias("nom")).agg(F.max_by(F.struct("capacite", "disponible"), "id").alias("r"))
    usable = known.where("r.capacite IS NOT NULL AND coalesce(r.disponible, true)").select("nom", "r.capacite").orderBy("capacite", "nom")
    listed = usable.limit(MOST_ROOMS + 1).collect()
    if len(listed) > MOST_ROOMS:
        raise ValueError(f"more than {MOST_ROOMS} rooms")
    place = _place_day([r["nom"] for r in listed], np.array([r["capacite"] for r in listed], np.int64))
    sessions = (
        timetable.withColumns({"salle_actuelle": normalize_upper("salle"), "__code": normalize_upper("cours_code")})
        .join(students_per_code(courses, enrolments, year), "__code", "left")
        .withColumn("nb_attendus", F.coalesce("__students", F.lit(0)))
        .select("id", "semaine", "jour", "heure_debut", "heure_fin", "nb_attendus", "salle_actuelle")
    )
    placed = timed_sessions(sessions).groupBy("semaine", "jour").applyInPandas(place, "id long, salle string")
    return sessions.join(placed, "id", "left").select(*sessions.columns, "salle")
