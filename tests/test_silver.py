"""Silver cleaning rules against their reference SQL, over every raw snapshot."""

from __future__ import annotations

import pytest

from campus_lake.plans import silver
from campus_lake.sources.raw import RawTables
from tests.compare import assert_same, duck
from tests.conftest import scale_dir

CASES = [
    ("etudiants", silver.clean_students, silver.CLEAN_STUDENTS_SQL),
    ("cours", silver.clean_courses, silver.CLEAN_COURSES_SQL),
    ("notes", silver.clean_grades, silver.CLEAN_GRADES_SQL),
    ("inscriptions", silver.clean_enrolments, silver.CLEAN_ENROLMENTS_SQL),
    ("departements", silver.clean_departments, silver.CLEAN_DEPARTMENTS_SQL),
    ("feedbacks_cours", silver.clean_feedback, silver.CLEAN_FEEDBACK_SQL),
    ("absences", silver.clean_absences, silver.CLEAN_ABSENCES_SQL),
    ("bourses", silver.clean_scholarships, silver.CLEAN_SCHOLARSHIPS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_clean_table_matches_reference(spark, scale, table, fn, sql):
    d = scale_dir(scale)
    raw = RawTables(spark, d)
    assert_same(fn(raw[table]), duck(d), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_reference(spark, scale):
    d = scale_dir(scale)
    raw = RawTables(spark, d)
    got = silver.quarantine({t: raw[t] for t in silver.QUARANTINE_TABLES})
    assert_same(got, duck(d), silver.SILVER_QUARANTINE_SQL)
