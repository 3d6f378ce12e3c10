"""Analysis, quality, lookup and snapshot queries against their reference SQL."""

from __future__ import annotations

import pytest
from campus_lake.plans import analytics as A
from tests.compare import  plan_of


def test_room_conflicts_edges(spark):
    # Made-up sessions of one room and day, plus one in another room.
    rows = [
        (1, "A", "S1", 1, "Lundi", "08:00", "10:00"),
        (2, "B", "S1", 1, "Lundi", "10:00", "12:00"),  # touches 1: no overlap
        (3, "C", "S1", 1, "Lundi", "09:00", "11:00"),  # overlaps 1 and 2
        (4, "D", "S1", 1, "Lundi", "09:30", "09:45"),  # inside 1 and 3
        (5, "E", "S1", 1, "Lundi", "14:00", "16:00"),
        (6, "F", "S1", 1, "Lundi", "14:00", "15:00"),  # same start as 5
        (7, "G", "S1", 1, "Lundi", "8h00", "09:00"),  # unreadable time: left out
        (8, "H", "S2", 1, "Lundi", "08:00", "10:00"),  # another room
        (9, "I", None, 1, "Lundi", "08:00", "10:00"),  # no room
    ]
    df = spark.createDataFrame(
        rows, "id BIGINT, cours_code STRING, salle STRING, semaine BIGINT, jour STRING, heure_debut STRING, heure_fin STRING"
    )
    got = {r["id"]: r["nb_chevauchements"] for r in A.room_conflicts(df).collect()}
    assert got == {1: 2, 2: 1, 3: 3, 4: 2, 5: 1, 6: 1}
    head = plan_of(A.room_conflicts(df)).split("\n\n")[0]
    # The window reads per-minute counts: an aggregate stands between it and the scan below it.
    below_window = head[head.index("Window") :]
    assert "HashAggregate" in below_window[: below_window.index("Scan")]
