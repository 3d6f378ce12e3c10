"""Exam slots and course bundles, on enrolments made up for the test and on the test tables."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from campus_lake.jobs import analyses as J
from campus_lake.operators import colouring
from campus_lake.plans import planning
from campus_lake.plans.silver import CLEAN_ENROLMENTS_SQL
from tests.compare import duck
from tests.conftest import scale_dir

SCHEMA = "etudiant_id bigint, cours_id bigint, annee_academique string"


def check_slots(rows, taken):
    courses = defaultdict(set)
    for student, course in taken:
        courses[course].add(student)
    clashes = defaultdict(set)
    of_student = defaultdict(set)
    for student, course in taken:
        of_student[student].add(course)
    for mine in of_student.values():
        for a, b in combinations(mine, 2):
            clashes[a].add(b)
            clashes[b].add(a)
    slot = {r["cours_id"]: r["creneau"] for r in rows}
    assert slot.keys() == courses.keys() and len(rows) == len(slot)
    for r in rows:
        near = {slot[c] for c in clashes[r["cours_id"]]}
        assert r["creneau"] not in near and near >= set(range(1, r["creneau"]))
        assert (r["nb_etudiants"], r["nb_conflits"]) == (len(courses[r["cours_id"]]), len(clashes[r["cours_id"]]))


@pytest.mark.parametrize("block", [500_000, 40])
def test_slots(spark, monkeypatch, block):
    # Small blocks make courses wait for each other over several rounds.
    monkeypatch.setattr(colouring, "BLOCK_LINKS", block)
    rng = random.Random(5)
    taken = {(s, c) for s in range(60) for c in [1, *rng.sample(range(-1, 40), rng.randint(0, 5))]} | {(100, 77)}
    rows = [(s, c, "2024-2025") for s, c in taken] + [(1, 1, "2024-2025"), (None, 5, "2024-2025"), (1, None, "2024-2025"), (1, 88, "2023-2024")]
    check_slots(planning.exam_slots(spark.createDataFrame(rows, SCHEMA)).collect(), taken)


def test_slots_of_the_test_tables(spark):
    d = scale_dir("odd")
    taken = duck(d).execute(
        f"SELECT DISTINCT etudiant_id, cours_id FROM ({CLEAN_ENROLMENTS_SQL}) WHERE annee_academique = '2024-2025' AND etudiant_id + cours_id IS NOT NULL"
    ).fetchall()
    check_slots(J.exam_slots(spark, d).collect(), taken)


def closed_by_enumeration(baskets, least, smallest):
    """Every set that enough baskets share and that no larger set shares as often."""
    support = defaultdict(int)
    for b in baskets:
        for n in range(1, len(b) + 1):
            for c in combinations(sorted(b), n):
                support[c] += 1
    items = set().union(*baskets)
    return {
        c: n
        for c, n in support.items()
        if n >= least and len(c) >= smallest and not any(support.get(tuple(sorted({*c, i})), 0) == n for i in items - set(c))
    }


@pytest.mark.parametrize("seed,shared,least", [(1, [], 3), (2, [7], 2), (3, [0, 9], 1)])
def test_bundles_equal_full_enumeration(spark, seed, shared, least):
    rng = random.Random(seed)
    baskets = [{*shared, *rng.sample(range(10), rng.randint(1, 6))} for _ in range(40)] + [{2, 3, 4, 5, 6, 8, *shared}] * 3
    rows = [(s, c, "2024-2025") for s, b in enumerate(baskets) for c in b] + [(None, 1, "2024-2025"), (0, 50, "2020-2021")]
    got = planning.course_bundles(spark.createDataFrame(rows, SCHEMA), min_students=least).collect()
    assert {tuple(r["cours"]): r["nb_etudiants"] for r in got} == closed_by_enumeration(baskets, least, 3)
    assert all(r["nb_cours"] == len(r["cours"]) for r in got)
    assert len(got) == len({tuple(r["cours"]) for r in got})


def check_rooms(rows, rooms):
    def minutes(t):
        return int(t[:2]) * 60 + int(t[3:])

    timed = [r for r in rows if r["semaine"] is not None and r["jour"] is not None and all(t and len(t) == 5 and t[2] == ":" for t in (r["heure_debut"], r["heure_fin"]))]
    timed = [r for r in timed if minutes(r["heure_debut"]) < minutes(r["heure_fin"])]
    assert all(r["salle"] is None for r in rows if r not in timed)
    days = defaultdict(list)
    for r in timed:
        days[r["semaine"], r["jour"]].append(r)
    for day in days.values():
        for r in day:
            over = [o for o in day if o["id"] != r["id"] and minutes(o["heure_debut"]) < minutes(r["heure_fin"]) and minutes(r["heure_debut"]) < minutes(o["heure_fin"])]
            taken = {o["salle"] for o in over}
            fitting = {n for n, seats in rooms.items() if seats >= r["nb_attendus"]}
            assert r["salle"] in fitting - taken if r["salle"] else fitting <= taken
            if r["salle_actuelle"] in fitting - {o["salle_actuelle"] for o in over}:
                assert r["salle"] == r["salle_actuelle"]


def test_rooms_of_the_test_tables(spark):
    d = scale_dir("odd")
    found = duck(d).execute(
        """SELECT upper(trim(nom)), arg_max_null(capacite, id), arg_max_null(disponible, id) FROM salles
        WHERE extracted_at = (SELECT max(extracted_at) FROM salles) GROUP BY 1"""
    ).fetchall()
    rooms = {n: seats for n, seats, open_ in found if seats is not None and open_ is not False}
    rows = J.assign_rooms(spark, d).collect()
    assert len(rows) == len({r["id"] for r in rows}) > 0
    check_rooms(rows, rooms)


def test_crowded_day(spark):
    rng = random.Random(3)
    rows = []
    for i in range(120):
        a = rng.randint(8, 17)
        rows.append((i, rng.choice("ABC"), rng.choice(["r1", "R2 ", "r3", None, "x"]), 1, "Lundi", f"{a:02}:00", f"{a + rng.randint(0, 2):02}:30"))
    rows += [(200, "A", "r1", None, "Lundi", "08:00", "09:00"), (201, "A", "r1", 1, "Lundi", "8h00", "09:00")]
    timetable = spark.createDataFrame(rows, "id long, cours_code string, salle string, semaine long, jour string, heure_debut string, heure_fin string")
    rooms = spark.createDataFrame([(1, "R1", 1, True), (2, "r2", 3, None), (3, "R3", 9, True), (4, "R4", 99, False), (5, "R5", None, True)], "id long, nom string, capacite long, disponible boolean")
    courses = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "id long, code string")
    enrolments = spark.createDataFrame([(s, c, "2024-2025") for c, n in ((1, 1), (2, 3), (3, 12)) for s in range(n)], SCHEMA)
    got = planning.assign_rooms(timetable, rooms, courses, enrolments).collect()
    assert len(got) == len(rows)
    check_rooms(got, {"R1": 1, "R2": 3, "R3": 9})
