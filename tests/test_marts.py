"""Data marts against their reference SQL."""

from __future__ import annotations

import pytest

from campus_lake.plans import marts as M
from campus_lake.plans import silver as S
from campus_lake.sources.raw import RawTables
from tests.compare import assert_same, duck
from tests.conftest import scale_dir


def _silver(spark, d):
    raw = RawTables(spark, d)
    return {
        "students": S.clean_students(raw["etudiants"]),
        "departments": S.clean_departments(raw["departements"]),
        "grades": S.clean_grades(raw["notes"]),
        "absences": S.clean_absences(raw["absences"]),
        "courses": S.clean_courses(raw["cours"]),
        "enrolments": S.clean_enrolments(raw["inscriptions"]),
        "feedback": S.clean_feedback(raw["feedbacks_cours"]),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_marts_match_reference(spark, scale):
    d = scale_dir(scale)
    s = _silver(spark, d)
    con = duck(d)
    gs = M.student_grade_stats(s["grades"])
    ab = M.student_absence_stats(s["absences"])
    assert_same(M.student_profile(s["students"], s["departments"], gs, ab), con, M.STUDENT_PROFILE_SQL)
    assert_same(M.course_performance(s["courses"], s["enrolments"], s["grades"]), con, M.COURSE_PERFORMANCE_SQL)
    assert_same(M.department_stats(s["departments"], s["students"], s["courses"]), con, M.DEPARTMENT_STATS_SQL)
    assert_same(M.student_risk(s["students"], gs, ab), con, M.STUDENT_RISK_SQL, ordered=True)
    assert_same(M.course_satisfaction(s["feedback"]), con, M.COURSE_SATISFACTION_SQL)
