"""Refresh and landing jobs report the row counts their reference SQL states, and reruns change nothing."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from campus_lake.jobs import gold, ingestion, reports, silver
from campus_lake.jobs.context import RunContext
from campus_lake.jobs.silver import SILVER_ORDER
from campus_lake.operators.snapshots import newest_run
from campus_lake.plans import marts as M
from campus_lake.plans import reports as R
from campus_lake.plans import silver as S
from campus_lake.plans import snapshots as SN
from campus_lake.schemas import RAW_TABLES, raw_schema
from campus_lake.sources.bronze import Bronze, snapshot_name
from campus_lake.sources.lake import Lake
from campus_lake.sources.raw import RawTables
from campus_lake.streaming.jobs import land_all_runs
from tests.compare import assert_same, duck, plan_of, rows_of_spark
from tests.conftest import scale_dir


def test_layer_refreshes_match_reference(spark, scratch_dir):
    d = scale_dir("odd")
    con = duck(d)
    assert_same(silver.silver_refresh(spark, d, lake_root=scratch_dir), con, S.SILVER_REFRESH_SQL)
    assert_same(gold.gold_refresh(spark, d, lake_root=scratch_dir), con, M.GOLD_REFRESH_SQL)
    assert_same(reports.report_refresh(spark, d, lake_root=scratch_dir), con, R.REPORT_REFRESH_SQL)


def test_report_refresh_builds_missing_marts(spark, scratch_dir):
    d = scale_dir("odd")
    assert_same(reports.report_refresh(spark, d, lake_root=scratch_dir), duck(d), R.REPORT_REFRESH_SQL)


def test_end_to_end_refresh_matches_reference_and_reruns_the_same(spark, scratch_dir):
    d = scale_dir("odd")
    con = duck(d)
    first = reports.end_to_end_refresh(spark, d, lake_root=scratch_dir)
    assert_same(first, con, R.END_TO_END_REFRESH_SQL)
    again = reports.end_to_end_refresh(spark, d, lake_root=scratch_dir)
    assert sorted(rows_of_spark(again)) == sorted(rows_of_spark(first))


def test_landing_matches_reference_and_is_idempotent(spark, scratch_dir):
    d = scale_dir("odd")
    con = duck(d)
    assert_same(ingestion.land_relational_snapshot(spark, d, lake_root=scratch_dir), con, SN.LAND_RELATIONAL_SNAPSHOT_SQL)
    assert_same(ingestion.land_document_snapshot(spark, d, lake_root=scratch_dir), con, SN.LAND_DOCUMENT_SNAPSHOT_SQL)
    assert_same(ingestion.land_rest_snapshot(spark, d, lake_root=scratch_dir), con, SN.LAND_REST_SNAPSHOT_SQL)
    # Everything is already landed: the whole run returns the same manifest rows and writes nothing new.
    assert_same(ingestion.ingestion_run(spark, d, lake_root=scratch_dir), con, SN.INGESTION_RUN_SQL)


def test_ingestion_resumes_a_snapshot_left_without_manifest(spark, scratch_dir):
    d = scale_dir("odd")
    raw = RawTables(spark, d)["etudiants"]
    at = newest_run(raw)
    bronze = Bronze(Lake(spark, scratch_dir))
    sid = snapshot_name(at)
    # A stopped run wrote part of the snapshot but not its manifest row.
    raw.limit(3).drop("extracted_at").write.json(bronze.snapshot_path("postgresql", "etudiants", sid))
    manifest = {r["dataset"]: r["row_count"] for r in ingestion.ingestion_run(spark, d, lake_root=scratch_dir).collect()}
    current = raw.where(raw["extracted_at"] == at).drop("extracted_at")
    assert manifest["etudiants"] == current.count()
    back = ingestion.read_back(spark, scratch_dir, "etudiants", sid)
    assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(current))


def test_empty_raw_tables_give_empty_typed_tables(spark, scratch_dir):
    raw_root = f"{scratch_dir}/empty_raw"
    for t in RAW_TABLES:
        spark.createDataFrame([], raw_schema(t)).write.parquet(f"{raw_root}/{t}.parquet")
    lake = f"{scratch_dir}/lake"
    out = reports.end_to_end_refresh(spark, raw_root, lake_root=lake).collect()
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in out}
    # Every table is written and empty, except the one-row KPI summary of empty marts.
    assert all(n == 0 for (layer, name), n in counts.items() if name != "kpi_summary")
    assert counts[("report", "kpi_summary")] == 1
    students = Lake(spark, lake).read_table("silver", "etudiants")
    assert students.count() == 0 and "niveau" in students.columns
    assert dict(students.dtypes)["date_naissance"] == "date"


def test_refresh_from_landed_snapshots_equals_the_raw_tables(spark, scratch_dir):
    d = scale_dir("odd")
    ctx = RunContext.create(spark, d, scratch_dir)
    for table in SILVER_ORDER:
        land_all_runs(ctx, table)
    bronze = Bronze(ctx.lake)
    # A half-landed snapshot: rows without a manifest row.
    ctx.raw["notes"].limit(5).selectExpr("id + 1000000 AS id", "etudiant_id", "cours_id", "15.0 AS note_finale").write.json(
        bronze.snapshot_path("postgresql", "notes", "20300101_000000")
    )
    landed = reports.end_to_end_refresh(spark, None, lake_root=scratch_dir)
    assert_same(landed, duck(d), R.END_TO_END_REFRESH_SQL)
    assert Counter(rows_of_spark(ctx.lake.read_table("silver", "notes"))) == Counter(rows_of_spark(S.clean_grades(ctx.raw["notes"])))


def test_damaged_landed_record_fails_the_read(spark, scratch_dir):
    bronze = Bronze(Lake(spark, scratch_dir))
    at = dt.datetime(2025, 1, 1)
    bronze.land(spark.range(2), "postgresql", "notes", at)
    with open(f"{bronze.snapshot_path('postgresql', 'notes', snapshot_name(at))}/part-damaged.json", "w") as f:
        f.write('{"id": 3, "etudiant')  # a line cut short, made up for the test
    with pytest.raises(Exception):
        bronze.read_snapshots("postgresql", "notes", raw_schema("notes")).collect()


def test_report_refresh_rebuilds_marts_of_other_raw_tables(spark, scratch_dir):
    gold.gold_refresh(spark, scale_dir("sf0.001"), lake_root=scratch_dir)
    d = scale_dir("odd")
    assert_same(reports.report_refresh(spark, d, lake_root=scratch_dir), duck(d), R.REPORT_REFRESH_SQL)


class MadeRuns:
    """Three runs of made-up courses: one ends after each of the first two runs, one changes its code, one lands twice."""

    def __init__(self, spark):
        runs = {1: [(1, "A"), (2, "B"), (3, "C"), (5, "E")], 2: [(1, "A"), (2, "D"), (5, "E")], 3: [(1, "A"), (1, "A"), (2, "F"), (4, "C")]}
        rows = [(i, code, f"{code}{run}", dt.datetime(2025, run, 1)) for run, courses in runs.items() for i, code in courses]
        made = spark.createDataFrame(rows, "id BIGINT, code STRING, intitule STRING, extracted_at TIMESTAMP_NTZ")
        self.rows = made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in raw_schema("cours").fields])

    def __getitem__(self, table):
        return self.rows

    def newest(self, table):
        return newest_run(self.rows)


def test_current_rows_are_those_of_each_records_newest_run(spark, scratch_dir):
    ctx = RunContext(spark, MadeRuns(spark), Lake(spark, scratch_dir), dt.datetime(2025, 4, 1))
    current = silver.current_rows(ctx, "cours")
    titles = [(1, "A3"), (1, "A3"), (2, "F3"), (3, "C1"), (4, "C3"), (5, "E2")]
    assert sorted(rows_of_spark(current.select("id", "intitule"))) == titles
    clean = S.clean_courses(current, current=True)
    assert sorted(rows_of_spark(clean)) == sorted(rows_of_spark(S.clean_courses(ctx.raw["cours"])))


def test_refresh_shuffles_each_current_row_once(spark, scratch_dir):
    d = scale_dir("sf0.01")
    land_all_runs(RunContext.create(spark, d, scratch_dir), "notes")
    for ctx in (RunContext.create(spark, d, f"{scratch_dir}/raw"), RunContext.create(spark, None, scratch_dir)):
        plan = plan_of(S.clean_grades(silver.current_rows(ctx, "notes"), current=True))
        assert plan.count("hashpartitioning(") == 1
