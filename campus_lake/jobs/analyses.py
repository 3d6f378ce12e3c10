"""Analysis, quality, lookup and snapshot jobs over the raw tables: each returns its result DataFrame."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from campus_lake import policy
from campus_lake.jobs.context import RunContext
from campus_lake.operators.dedupe import dedupe, snapshot_order
from campus_lake.operators.history import snapshot_diff as diff_snapshots
from campus_lake.operators.history import version_history
from campus_lake.operators.snapshots import current_state, latest_snapshot as newest_snapshot, newest_rows, run_times
from campus_lake.plans import analytics as A
from campus_lake.plans import followup as U
from campus_lake.plans import forecast
from campus_lake.plans import lookups as L
from campus_lake.plans import marts as M
from campus_lake.plans import insights, people, planning
from campus_lake.plans import quality as Q
from campus_lake.plans import silver as S
from campus_lake.plans import snapshots as SN
from campus_lake.schemas import ALL_TABLES, RAW_TABLES, identity_column
from campus_lake.sources.raw import RawTables


def _raw(spark: SparkSession, raw_root: str) -> RawTables:
    return RawTables(spark, raw_root)


def _current_applications(raw: RawTables) -> DataFrame:
    c = raw["candidatures"]
    return dedupe(c, ["_id"], snapshot_order("_id"))


def student_year_averages(spark: SparkSession, raw_root: str) -> DataFrame:
    """Grades sat, passed, mean and pass rate per student and academic year."""
    return A.student_year_averages(S.clean_grades(_raw(spark, raw_root)["notes"]))


def course_year_performance(spark: SparkSession, raw_root: str) -> DataFrame:
    """Course performance per academic year."""
    raw = _raw(spark, raw_root)
    return A.course_year_performance(S.clean_enrolments(raw["inscriptions"]), S.clean_grades(raw["notes"]))


def risk_by_department(spark: SparkSession, raw_root: str) -> DataFrame:
    """Active students per department and risk level."""
    raw = _raw(spark, raw_root)
    gs = M.student_grade_stats(S.clean_grades(raw["notes"]))
    ab = M.student_absence_stats(S.clean_absences(raw["absences"]))
    return A.risk_by_department(M.student_risk(S.clean_students(raw["etudiants"]), gs, ab, ordered=False))


def mention_distribution(spark: SparkSession, raw_root: str) -> DataFrame:
    """Computed honours bands per course and year with their shares."""
    return A.mention_distribution(S.clean_grades(_raw(spark, raw_root)["notes"]))


def absence_trend_by_month(spark: SparkSession, raw_root: str) -> DataFrame:
    """Monthly absences per course by justification state."""
    return A.absence_trend_by_month(S.clean_absences(_raw(spark, raw_root)["absences"]))


def scholarship_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Scholarship counts and amounts per year, type and status (all years)."""
    return A.scholarship_summary(S.clean_scholarships(_raw(spark, raw_root)["bourses"], year=None))


def enrolment_without_grades(spark: SparkSession, raw_root: str) -> DataFrame:
    """Graded and ungraded enrolments per course and year."""
    raw = _raw(spark, raw_root)
    return A.enrolment_without_grades(S.clean_enrolments(raw["inscriptions"]), S.clean_grades(raw["notes"]))


def teacher_course_load(spark: SparkSession, raw_root: str) -> DataFrame:
    """Courses, hours and enrolments per current teacher."""
    raw = _raw(spark, raw_root)
    return A.teacher_course_load(
        current_state(raw["enseignants"]), S.clean_courses(raw["cours"]), S.clean_enrolments(raw["inscriptions"])
    )


def timetable_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Sessions, courses and hours per department, week and weekday of the current timetable."""
    return A.timetable_summary(current_state(_raw(spark, raw_root)["emplois_du_temps"]))


def room_conflicts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Sessions of the current timetable that overlap another session in the same room, week and day."""
    return A.room_conflicts(current_state(_raw(spark, raw_root)["emplois_du_temps"]))


def absence_rate_by_course(spark: SparkSession, raw_root: str) -> DataFrame:
    """Absences per enrolled student and unjustified share, per clean course code and academic year."""
    raw = _raw(spark, raw_root)
    return A.absence_rate_by_course(
        S.clean_courses(raw["cours"]), S.clean_enrolments(raw["inscriptions"]), S.clean_absences(raw["absences"])
    )


def scholarship_candidates(
    spark: SparkSession, raw_root: str, year: str = policy.DEFAULT_SCHOLARSHIP_YEAR
) -> DataFrame:
    """Active potential scholarship holders with no scholarship of the academic year."""
    raw = _raw(spark, raw_root)
    return A.scholarship_candidates(S.clean_students(raw["etudiants"]), S.clean_scholarships(raw["bourses"], year))


def application_funnel(spark: SparkSession, raw_root: str) -> DataFrame:
    """Applications per programme and status with mean scores."""
    return A.application_funnel(_current_applications(_raw(spark, raw_root)))


def flatten_applications(spark: SparkSession, raw_root: str) -> DataFrame:
    """One flat row per application."""
    return A.flatten_applications(_current_applications(_raw(spark, raw_root)))


def feedback_criteria_means(spark: SparkSession, raw_root: str) -> DataFrame:
    """Mean of each feedback criterion per course code."""
    return A.feedback_criteria_means(S.clean_feedback(_raw(spark, raw_root)["feedbacks_cours"]))


def feedback_theme_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Normalised feedback themes per course code."""
    return A.feedback_theme_counts(S.clean_feedback(_raw(spark, raw_root)["feedbacks_cours"]))


def department_enrolments(spark: SparkSession, raw_root: str) -> DataFrame:
    """Enrolments, students, courses and credits per department and year."""
    ctx = RunContext.create(spark, raw_root)
    # The enrolments are read more than once, so they are cleaned into the lake first.
    ctx.lake.write_table(S.clean_enrolments(ctx.raw["inscriptions"]), "silver", "inscriptions", ctx.at)
    return A.department_enrolments(ctx.lake.read_table("silver", "inscriptions"), S.clean_courses(ctx.raw["cours"]))


def audit_constraints(spark: SparkSession, raw_root: str) -> DataFrame:
    """Violations of the source schema's constraints in each table's current state."""
    raw = _raw(spark, raw_root)
    return Q.audit_constraints({t: current_state(raw[t]) for t in Q.AUDITED_TABLES})


def find_orphans(spark: SparkSession, raw_root: str) -> DataFrame:
    """Current rows with a dangling foreign key."""
    raw = _raw(spark, raw_root)
    tables = {t for c, _, p in Q.FOREIGN_KEYS for t in (c, p)}
    return Q.find_orphans({t: current_state(raw[t]) for t in tables})


def mention_mismatch(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clean grades whose stored honours label disagrees with the computed one."""
    return Q.mention_mismatch(S.clean_grades(_raw(spark, raw_root)["notes"]))


def unmatched_matricules(spark: SparkSession, raw_root: str) -> DataFrame:
    """Registration numbers of absences, scholarships and feedback unknown to the clean students."""
    raw = _raw(spark, raw_root)
    return Q.unmatched_matricules(
        S.clean_students(raw["etudiants"]),
        S.clean_absences(raw["absences"]),
        S.clean_scholarships(raw["bourses"], year=None),
        S.clean_feedback(raw["feedbacks_cours"]),
    )


def repeated_rows_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows landed more than once inside one snapshot, per raw table and snapshot."""
    raw = _raw(spark, raw_root)
    return Q.repeated_rows({t: raw[t] for t in RAW_TABLES})


def late_absences(spark: SparkSession, raw_root: str) -> DataFrame:
    """Absences first landed after the run that followed their date."""
    return Q.late_absences(_raw(spark, raw_root)["absences"])


def find_timetable(
    spark: SparkSession, raw_root: str, week: int = policy.DEFAULT_WEEK, department: str | None = None
) -> DataFrame:
    """Sessions of one teaching week of the current timetable."""
    return L.find_timetable(newest_rows(_raw(spark, raw_root)["emplois_du_temps"]), week, department)


def find_absences(
    spark: SparkSession, raw_root: str, student: str | None = None, justified: bool | None = None
) -> DataFrame:
    """Current absences by student and justification state."""
    return L.find_absences(newest_rows(_raw(spark, raw_root)["absences"]), student, justified)


def find_scholarships(
    spark: SparkSession, raw_root: str, year: str | None = None, status: str | None = None
) -> DataFrame:
    """Current scholarships by year and status."""
    return L.find_scholarships(newest_rows(_raw(spark, raw_root)["bourses"]), year, status)


def snapshot_manifest(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every snapshot of every raw table with its row count and per-source totals."""
    raw = _raw(spark, raw_root)
    return SN.snapshot_manifest({t: raw[t] for t in RAW_TABLES})


def latest_snapshot(
    spark: SparkSession, raw_root: str, table: str = "etudiants", as_of: datetime | None = None
) -> DataFrame:
    """Rows of a raw table's newest snapshot at or before `as_of`."""
    return newest_snapshot(_raw(spark, raw_root)[table], as_of)


def snapshot_diff(
    spark: SparkSession,
    raw_root: str,
    table: str = "etudiants",
    old: datetime | None = None,
    new: datetime | None = None,
) -> DataFrame:
    """Identifiers inserted, deleted or updated between two snapshots (default: the two newest)."""
    df = _raw(spark, raw_root)[table]
    if old is None or new is None:
        runs = run_times(df)
        if len(runs) < 2 and (old is None and new is None):
            raise ValueError(f"{table} has fewer than two snapshots")
        new = new or runs[-1]
        old = old or [r for r in runs if r < new][-1]
    return diff_snapshots(df, old, new, identity_column(table))


def student_history(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row per version of each student with its validity interval."""
    return version_history(_raw(spark, raw_root)["etudiants"], "id")


def identity_clusters(spark: SparkSession, raw_root: str) -> DataFrame:
    """Student identities: ids and registration numbers linked across every snapshot."""
    from campus_lake.plans.identity import identity_clusters as clusters

    return clusters(_raw(spark, raw_root)["etudiants"])


def approx_grade_quantiles(spark: SparkSession, raw_root: str) -> DataFrame:
    """Approximate grade quartiles and median per course."""
    from campus_lake.plans.sketches import approx_grade_quantiles as quantiles

    return quantiles(S.clean_grades(_raw(spark, raw_root)["notes"]))


def approx_distinct_enrolled(spark: SparkSession, raw_root: str) -> DataFrame:
    """Estimated distinct students per course and academic year."""
    from campus_lake.plans.sketches import approx_distinct_enrolled as distinct_enrolled

    return distinct_enrolled(S.clean_enrolments(_raw(spark, raw_root)["inscriptions"]))


def approx_frequent_absentees(spark: SparkSession, raw_root: str) -> DataFrame:
    """Registration numbers holding a large share of all absences."""
    from campus_lake.plans.sketches import frequent_absentees

    return frequent_absentees(S.clean_absences(_raw(spark, raw_root)["absences"]))


def student_progression(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each student's mean grade per academic year and its change from the year before."""
    return U.student_progression(S.clean_grades(_raw(spark, raw_root)["notes"]))


def student_retention(spark: SparkSession, raw_root: str) -> DataFrame:
    """Students of each entry cohort still enrolled in later years, and those who left."""
    return U.student_retention(S.clean_enrolments(_raw(spark, raw_root)["inscriptions"]))


def dropped_records(spark: SparkSession, raw_root: str) -> DataFrame:
    """Records deleted at the source, for every raw table."""
    raw = _raw(spark, raw_root)
    return U.dropped_records({t: raw[t] for t in ALL_TABLES})


def teacher_double_booking(spark: SparkSession, raw_root: str) -> DataFrame:
    """Sessions of the current timetable whose teacher has another session at the same time."""
    return U.teacher_double_booking(current_state(_raw(spark, raw_root)["emplois_du_temps"]))


def course_clashes(spark: SparkSession, raw_root: str, year: str = policy.DEFAULT_SCHOLARSHIP_YEAR) -> DataFrame:
    """Pairs of courses with sessions at the same time that share students."""
    raw = _raw(spark, raw_root)
    timetable = current_state(raw["emplois_du_temps"])
    return U.course_clashes(timetable, S.clean_courses(raw["cours"]), S.clean_enrolments(raw["inscriptions"]), year)


def predict_final_grades(spark: SparkSession, raw_root: str, year: str = policy.DEFAULT_SCHOLARSHIP_YEAR) -> DataFrame:
    """Expected final grade of every student and course of an academic year, to warn of likely failures."""
    ctx = RunContext.create(spark, raw_root)
    # The learning steps read the grades several times: they are cleaned once.
    columns = ["etudiant_id", "cours_id", "annee_academique", "note_finale"]
    ctx.lake.write_table(S.clean_grades(ctx.raw["notes"]).select(*columns), "gold_work", "final_grades")
    grades = ctx.lake.read_table("gold_work", "final_grades")
    return forecast.predict_final_grades(grades, S.clean_enrolments(ctx.raw["inscriptions"]), year)


def column_profile(spark: SparkSession, raw_root: str) -> DataFrame:
    """NULL share, its drift and distinct values of every column of every raw table, per snapshot."""
    raw = _raw(spark, raw_root)
    return SN.column_profile({t: raw[t] for t in ALL_TABLES})


def event_attendance(spark: SparkSession, raw_root: str) -> DataFrame:
    """Expected and registered participants per event type and month."""
    return U.event_attendance(_raw(spark, raw_root)["evenements"])


def room_occupancy(spark: SparkSession, raw_root: str, year: str = policy.DEFAULT_SCHOLARSHIP_YEAR) -> DataFrame:
    """Use of each room per teaching week against its seats."""
    raw = _raw(spark, raw_root)
    return U.room_occupancy(
        current_state(raw["emplois_du_temps"]),
        current_state(raw["salles"]),
        S.clean_courses(raw["cours"]),
        S.clean_enrolments(raw["inscriptions"]),
        year,
    )


def exam_slots(spark: SparkSession, raw_root: str, year: str = policy.DEFAULT_SCHOLARSHIP_YEAR) -> DataFrame:
    """An exam slot for every course, so that no student has two exams at once."""
    return planning.exam_slots(S.clean_enrolments(_raw(spark, raw_root)["inscriptions"]), year)


def absence_context(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each absence with the student's record as it was on that day."""
    raw = _raw(spark, raw_root)
    history = version_history(raw["etudiants"], "id")
    return people.absence_context(S.clean_absences(raw["absences"]), history, run_times(raw["etudiants"]))


def student_transcripts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every student's transcript with credits earned and the credit-weighted mean."""
    raw = _raw(spark, raw_root)
    return people.student_transcripts(S.clean_students(raw["etudiants"]), S.clean_grades(raw["notes"]), S.clean_courses(raw["cours"]))


def course_bundles(
    spark: SparkSession, raw_root: str, year: str = policy.DEFAULT_SCHOLARSHIP_YEAR, min_students: int = 3
) -> DataFrame:
    """Groups of three or more courses that students often take together."""
    return planning.course_bundles(S.clean_enrolments(_raw(spark, raw_root)["inscriptions"]), year, min_students)


def anonymous_students(spark: SparkSession, raw_root: str, k: int = 5) -> DataFrame:
    """Student records in which each shares department, year of study and birth range with at least k - 1 others."""
    return people.anonymous_students(S.clean_students(_raw(spark, raw_root)["etudiants"]), k)


def enrolment_cube(spark: SparkSession, raw_root: str) -> DataFrame:
    """Enrolments by department, level and academic year, with all subtotals."""
    raw = _raw(spark, raw_root)
    return insights.enrolment_cube(S.clean_enrolments(raw["inscriptions"]), S.clean_students(raw["etudiants"]))


def dropout_curve(spark: SparkSession, raw_root: str) -> DataFrame:
    """The chance of still studying after each year, per department."""
    raw = _raw(spark, raw_root)
    return insights.dropout_curve(S.clean_enrolments(raw["inscriptions"]), S.clean_students(raw["etudiants"]))


def course_influence(spark: SparkSession, raw_root: str) -> DataFrame:
    """Courses ranked by where their students go next."""
    return insights.course_influence(S.clean_enrolments(_raw(spark, raw_root)["inscriptions"]))


def absence_shifts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Weeks in which a course's absence level changed."""
    return insights.absence_shifts(S.clean_absences(_raw(spark, raw_root)["absences"]))


def assign_rooms(spark: SparkSession, raw_root: str, year: str = policy.DEFAULT_SCHOLARSHIP_YEAR) -> DataFrame:
    """A room with enough seats for every session of the current timetable, moving sessions only where needed."""
    raw = _raw(spark, raw_root)
    return planning.assign_rooms(
        current_state(raw["emplois_du_temps"]),
        current_state(raw["salles"]),
        S.clean_courses(raw["cours"]),
        S.clean_enrolments(raw["inscriptions"]),
        year,
    )
