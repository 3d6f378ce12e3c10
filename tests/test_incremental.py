"""Incremental jobs end where a full rebuild ends, whatever the order of arrival, and replays change nothing."""

from __future__ import annotations

import os
import shutil
import time
from collections import Counter

from pyspark.sql import functions as F

from campus_lake.jobs.context import RunContext
from campus_lake.jobs.gold import gold_refresh
from campus_lake.jobs.ingestion import source_state
from campus_lake.jobs.silver import clean_students, silver_refresh
from campus_lake.operators.snapshots import run_times
from campus_lake.plans import marts as M
from campus_lake.plans import silver as S
from campus_lake.sources.bronze import Bronze
from campus_lake.sources.lake import Lake
from campus_lake.sources.raw import RawTables
from campus_lake.streaming import jobs as J
from tests.compare import rows_of_spark
from tests.conftest import scale_dir


def _same(a, b):
    cols = b.columns
    assert Counter(rows_of_spark(a.select(*cols))) == Counter(rows_of_spark(b))


def test_upserts_equal_full_rebuild_and_rerun_is_noop(spark, scratch_dir):
    d = scale_dir("odd")
    raw = RawTables(spark, d)
    _same(J.upsert_students(spark, d, lake_root=scratch_dir), S.clean_students(raw["etudiants"]))
    _same(J.upsert_grades(spark, d, lake_root=scratch_dir), S.clean_grades(raw["notes"]))
    lake = Lake(spark, scratch_dir)
    before = len(lake.runs("state", "notes"))
    _same(J.upsert_grades(spark, d, lake_root=scratch_dir), S.clean_grades(raw["notes"]))
    assert len(lake.runs("state", "notes")) == before == len(run_times(raw["notes"]))


def test_upsert_in_reverse_order_and_partial_sets(spark, scratch_dir):
    d = scale_dir("odd")
    raw = RawTables(spark, d)
    notes = raw["notes"]
    runs = run_times(notes)
    ctx = RunContext.create(spark, d, scratch_dir)
    lake = Lake(spark, scratch_dir)
    merged = []
    for at in reversed(runs):
        J.upsert_snapshot(ctx, "notes", at)
        merged.append(at)
        expected = S.clean_grades(notes.where(F.col("extracted_at").isin(*merged)))
        _same(lake.read_table("silver", "notes"), expected)


def test_streams_equal_full_rebuild_and_restart(spark, scratch_dir):
    d = scale_dir("odd")
    raw = RawTables(spark, d)
    _same(J.stream_absences_silver(spark, d, lake_root=scratch_dir, snapshots_per_batch=1), S.clean_absences(raw["absences"]))
    _same(J.stream_grades_silver(spark, d, lake_root=scratch_dir, snapshots_per_batch=1), S.clean_grades(raw["notes"]))
    _same(
        J.stream_course_satisfaction(spark, d, lake_root=scratch_dir, snapshots_per_batch=1),
        M.course_satisfaction(S.clean_feedback(raw["feedbacks_cours"])),
    )
    st = S.clean_students(raw["etudiants"])
    expected = M.student_risk(
        st, M.student_grade_stats(S.clean_grades(raw["notes"])), M.student_absence_stats(S.clean_absences(raw["absences"]))
    )
    _same(J.stream_student_risk(spark, d, lake_root=scratch_dir, snapshots_per_batch=1), expected)
    # A restart finds nothing new to read and leaves the result as it was.
    lake = Lake(spark, scratch_dir)
    v = len(lake.runs("state", "absences"))
    _same(J.stream_absences_silver(spark, d, lake_root=scratch_dir, snapshots_per_batch=1), S.clean_absences(raw["absences"]))
    assert len(lake.runs("state", "absences")) == v


def test_stream_accepts_older_snapshot_after_newer(spark, scratch_dir):
    d = scale_dir("odd")
    raw = RawTables(spark, d)
    ctx = RunContext.create(spark, d, scratch_dir)
    runs = run_times(raw["absences"])
    bronze = Bronze(ctx.lake)
    for at in reversed(runs):
        bronze.land(source_state(raw["absences"], at), "api_rest", "absences", at)
    _same(J.stream_absences_silver(spark, d, lake_root=scratch_dir, snapshots_per_batch=1), S.clean_absences(raw["absences"]))


def test_upsert_ignores_a_run_that_never_ended(spark, scratch_dir):
    d = scale_dir("odd")
    notes = RawTables(spark, d)["notes"]
    lake = Lake(spark, scratch_dir)
    notes.where(F.col("extracted_at") == F.lit(run_times(notes)[-1])).write.parquet(f"{lake.path('state', 'notes')}/20250101T000000000000")
    os.remove(f"{lake.path('state', 'notes')}/20250101T000000000000/_SUCCESS")
    assert not lake.exists("state", "notes")
    _same(J.upsert_grades(spark, d, lake_root=scratch_dir), S.clean_grades(notes))
    assert len(lake.runs("state", "notes")) == len(run_times(notes))


def test_marts_build_on_upserted_silver(spark, scratch_dir):
    d = scale_dir("odd")
    silver_refresh(spark, d, lake_root=scratch_dir)
    lake = Lake(spark, scratch_dir)
    # An empty grade table takes the place of the refreshed one until the upsert publishes its own.
    lake.write_table(lake.read_table("silver", "notes").limit(0), "silver", "notes")
    J.upsert_grades(spark, d, lake_root=scratch_dir)
    counts = rows_of_spark(gold_refresh(spark, None, lake_root=scratch_dir, from_silver=True))
    assert sorted(counts) == sorted(rows_of_spark(gold_refresh(spark, d, lake_root=f"{scratch_dir}/other")))


def test_continuous_mart_streams(spark, scratch_dir):
    d = scale_dir("odd")
    raw = RawTables(spark, d)
    ctx = RunContext.create(spark, d, scratch_dir)
    for table in ("notes", "absences", "feedbacks_cours"):
        J.land_all_runs(ctx, table)
    clean_students(spark, d, lake_root=scratch_dir)
    for query in [*J.start_risk_streams(spark, scratch_dir, None), J.start_satisfaction_stream(spark, scratch_dir, None)]:
        query.awaitTermination()
    risk = M.student_risk(
        S.clean_students(raw["etudiants"]),
        M.student_grade_stats(S.clean_grades(raw["notes"])),
        M.student_absence_stats(S.clean_absences(raw["absences"])),
    )
    _same(ctx.lake.read_table("gold", J.RISK_MART), risk)
    _same(ctx.lake.read_table("gold", J.SATISFACTION_MART), M.course_satisfaction(S.clean_feedback(raw["feedbacks_cours"])))


def test_stream_risk_rescores_when_only_students_change(spark, scratch_dir):
    d = scale_dir("odd")
    raw = RawTables(spark, d)
    runs = run_times(raw["etudiants"])
    # A raw folder whose student table stops at the previous run; grades and absences are the full tables.
    older = os.path.join(scratch_dir, "older_students")
    os.makedirs(older)
    raw["etudiants"].where(F.col("extracted_at") < F.lit(runs[-1])).write.parquet(os.path.join(older, "etudiants.parquet"))
    for t in ("notes", "absences"):
        os.symlink(os.path.join(d, f"{t}.parquet"), os.path.join(older, f"{t}.parquet"))
    lake = os.path.join(scratch_dir, "lake")
    J.stream_student_risk(spark, older, lake_root=lake)
    # Same lake, now with the whole student table: no grade or absence is new, yet the scores follow the students.
    expected = M.student_risk(
        S.clean_students(raw["etudiants"]),
        M.student_grade_stats(S.clean_grades(raw["notes"])),
        M.student_absence_stats(S.clean_absences(raw["absences"])),
    )
    _same(J.stream_student_risk(spark, d, lake_root=lake), expected)


def test_continuous_silver_stream_picks_up_later_snapshots(spark, scratch_dir):
    d = scale_dir("odd")
    absences = RawTables(spark, d)["absences"]
    runs = run_times(absences)
    bronze = Bronze(Lake(spark, scratch_dir))
    for at in runs[:-1]:
        bronze.land(source_state(absences, at), "api_rest", "absences", at)
    query = J.start_silver_stream(spark, scratch_dir, "absences", every="1 second")
    try:
        query.processAllAvailable()
        older = absences.where(F.col("extracted_at") < F.lit(runs[-1]))
        _same(Lake(spark, scratch_dir).read_table("silver", "absences"), S.clean_absences(older))
        # A snapshot landed while the query runs is merged by a later trigger.
        bronze.land(source_state(absences, runs[-1]), "api_rest", "absences", runs[-1])
        query.processAllAvailable()
        _same(Lake(spark, scratch_dir).read_table("silver", "absences"), S.clean_absences(absences))
    finally:
        query.stop()


def test_continuous_stream_restart_repeats_nothing(spark, scratch_dir):
    d = scale_dir("odd")
    absences = RawTables(spark, d)["absences"]
    bronze = Bronze(Lake(spark, scratch_dir))
    for at in run_times(absences):
        bronze.land(source_state(absences, at), "api_rest", "absences", at)
    query = J.start_silver_stream(spark, scratch_dir, "absences", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    lake = Lake(spark, scratch_dir)
    version = len(lake.runs("state", "absences"))
    # Started again from its checkpoint with nothing new landed: no batch, no new version.
    again = J.start_silver_stream(spark, scratch_dir, "absences", every="1 second")
    try:
        again.processAllAvailable()
    finally:
        again.stop()
    assert len(lake.runs("state", "absences")) == version
    _same(Lake(spark, scratch_dir).read_table("silver", "absences"), S.clean_absences(absences))


def _stream_absences(spark, lake):
    J.start_silver_stream(spark, lake, "absences", every=None).awaitTermination()
    return Lake(spark, lake).read_table("silver", "absences")


def test_stream_misses_no_snapshot_with_new_checkpoint_or_old_files(spark, scratch_dir):
    absences = RawTables(spark, scale_dir("odd"))["absences"]
    runs = run_times(absences)
    first = os.path.join(scratch_dir, "first")
    bronze = Bronze(Lake(spark, first))
    for at in runs[:-1]:
        bronze.land(source_state(absences, at), "api_rest", "absences", at)
    _stream_absences(spark, first)
    # The same lake and merged state elsewhere, without the stream's checkpoint.
    second = os.path.join(scratch_dir, "second")
    shutil.copytree(first, second, ignore=shutil.ignore_patterns("_checkpoints"))
    for lake in (first, second):
        Bronze(Lake(spark, lake)).land(source_state(absences, runs[-1]), "api_rest", "absences", runs[-1])
        month_ago = time.time() - 30 * 86400
        for folder, _, names in os.walk(os.path.join(lake, "bronze")):
            for name in names:
                if f"{runs[-1]:%Y%m%d_%H%M%S}" in os.path.join(folder, name):
                    os.utime(os.path.join(folder, name), (month_ago, month_ago))
        _same(_stream_absences(spark, lake), S.clean_absences(absences))
