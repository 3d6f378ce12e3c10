"""Lookups over the current state of the REST datasets: timetable, absences and scholarships.

Each takes the rows of the newest snapshot and gives one row per record. Parameters become literal filters ahead of
the deduplication, so they reach the Parquet scan as pushed filters. An empty string or
None means "no filter" for text parameters; `justified=False` is a real filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from campus_lake import policy
from campus_lake.operators.relational import where_equal
from campus_lake.plans.sqlparts import current_state_sql


def _upper(v: str | None) -> str | None:
    return v.upper() if v else v


def find_timetable(newest: DataFrame, week: int = policy.DEFAULT_WEEK, department: str | None = None) -> DataFrame:
    """Sessions of one teaching week, optionally of one department (the argument is upper-cased, stored
    values are not)."""
    return where_equal(newest, semaine=int(week), departement=_upper(department)).drop("extracted_at").dropDuplicates(["id"])


def find_absences(newest: DataFrame, student: str | None = None, justified: bool | None = None) -> DataFrame:
    """Absences of one student (argument upper-cased, exact match) and/or of one justification state."""
    out = where_equal(newest, etudiant_matricule=_upper(student))
    if justified is not None:
        out = where_equal(out, justifiee=bool(justified))
    return out.drop("extracted_at").dropDuplicates(["id"])


def find_scholarships(newest: DataFrame, year: str | None = None, status: str | None = None) -> DataFrame:
    """Scholarships of one academic year and/or status, matched exactly."""
    return where_equal(newest, annee_academique=year, statut=status).drop("extracted_at").dropDuplicates(["id"])


FIND_TIMETABLE_SQL = f"""SELECT * EXCLUDE (extracted_at) FROM {current_state_sql('emplois_du_temps')} t WHERE semaine = 1"""
FIND_ABSENCES_SQL = f"""SELECT * EXCLUDE (extracted_at) FROM {current_state_sql('absences')} t"""
FIND_SCHOLARSHIPS_SQL = f"""SELECT * EXCLUDE (extracted_at) FROM {current_state_sql('bourses')} t"""
