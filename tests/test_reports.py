"""Report tables against their reference SQL, and the empty-mart behaviour."""

from __future__ import annotations

import pytest

from campus_lake.plans import marts as M
from campus_lake.plans import reports as R
from campus_lake.plans import silver as S
from campus_lake.sources.raw import RawTables
from pyspark.sql.types import StructType
from tests.compare import assert_same, duck, rows_of_spark
from tests.conftest import scale_dir


def _marts(spark, d):
    raw = RawTables(spark, d)
    st = S.clean_students(raw["etudiants"])
    gr = S.clean_grades(raw["notes"])
    ab = S.clean_absences(raw["absences"])
    co = S.clean_courses(raw["cours"])
    de = S.clean_departments(raw["departements"])
    gs, ast = M.student_grade_stats(gr), M.student_absence_stats(ab)
    return {
        "dm_etudiants_complet": M.student_profile(st, de, gs, ast),
        "dm_performance_cours": M.course_performance(co, S.clean_enrolments(raw["inscriptions"]), gr),
        "dm_stats_departement": M.department_stats(de, st, co),
        "dm_etudiants_risque": M.student_risk(st, gs, ast),
        "dm_satisfaction_cours": M.course_satisfaction(S.clean_feedback(raw["feedbacks_cours"])),
    }


SQL = {
    "department_report": R.DEPARTMENT_REPORT_SQL,
    "average_distribution": R.AVERAGE_DISTRIBUTION_SQL,
    "average_by_level": R.AVERAGE_BY_LEVEL_SQL,
    "risk_distribution": R.RISK_DISTRIBUTION_SQL,
    "risk_watchlist": R.RISK_WATCHLIST_SQL,
    "course_ranking": R.COURSE_RANKING_SQL,
    "pass_rate_report": R.PASS_RATE_REPORT_SQL,
    "satisfaction_report": R.SATISFACTION_REPORT_SQL,
    "kpi_summary": R.KPI_SUMMARY_SQL,
}
ORDERED = {"risk_watchlist", "course_ranking", "average_distribution"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_reference(spark, scale):
    d = scale_dir(scale)
    con = duck(d)
    reports = R.all_reports(spark, _marts(spark, d))
    for name, sql in SQL.items():
        assert_same(reports[name], con, sql, ordered=name in ORDERED)


def test_empty_marts_give_zero_kpis_and_empty_reports(spark):
    empty = {n: spark.createDataFrame([], StructType.fromDDL(ddl)) for n, ddl in R.MART_DDL.items()}
    reports = R.all_reports(spark, empty)
    assert rows_of_spark(reports["kpi_summary"]) == [(0, 0, 0, 0.0, 0, 0.0)]
    for name, df in reports.items():
        if name != "kpi_summary":
            assert df.count() == 0, name


def test_histogram_of_equal_values_is_widened(spark):
    m1 = spark.createDataFrame([(3.0,), (3.0,), (None,)], "moyenne_generale double")
    rows = R.average_distribution(m1).collect()
    assert [r.nb_etudiants for r in rows] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]
    assert rows[0].borne_inf == 2.5 and rows[-1].borne_sup == 3.5
