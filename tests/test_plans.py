"""Physical plans: rules stay inside the JVM, filters reach the scan, snapshot reads prune, hot keys shrink
before the shuffle."""

from __future__ import annotations

from datetime import datetime

import pytest

from pyspark.sql import functions as F

from campus_lake.jobs import analyses
from campus_lake.jobs.context import RunContext
from campus_lake.jobs.gold import MART_INPUTS, marts_from_raw
from campus_lake.operators.dedupe import dedupe
from campus_lake.operators.snapshots import snapshot_at
from campus_lake.plans import marts as M
from campus_lake.plans import reports as R
from campus_lake.plans import silver as S
from campus_lake.schemas import record_schema
from campus_lake.sources.bronze import Bronze
from campus_lake.sources.lake import Lake
from campus_lake.sources.raw import RawTables
from tests.compare import plan_of
from tests.conftest import scale_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def test_silver_marts_and_reports_evaluate_no_python(spark, scratch_dir):
    d = scale_dir("sf0.001")
    ctx = RunContext.create(spark, d, scratch_dir)
    raw = RawTables(spark, d)
    silver = {t: fn(raw[src]) for t, (src, fn) in S.SILVER_TABLES.items() if t != "bourses"}
    silver["bourses"] = S.clean_scholarships(raw["bourses"])
    marts = marts_from_raw(ctx, list(MART_INPUTS))
    frames = {**silver, **marts, **R.all_reports(spark, marts)}
    for name, df in frames.items():
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize(
    "query,kwargs,pushed",
    [
        (analyses.find_timetable, {"week": 3, "department": "info"}, ["semaine", "departement"]),
        (analyses.find_absences, {"student": "e0001", "justified": False}, ["etudiant_matricule", "justifiee"]),
        (analyses.find_scholarships, {"year": "2024-2025", "status": "active"}, ["annee_academique", "statut"]),
    ],
)
def test_lookup_filters_reach_the_scan(spark, query, kwargs, pushed):
    plan = plan_of(query(spark, scale_dir("sf0.001"), **kwargs))
    scans = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    for col in pushed:
        assert any(col in line for line in scans), (col, scans)


def test_one_snapshot_of_a_raw_table_is_read_by_filter_at_the_scan(spark):
    raw = RawTables(spark, scale_dir("sf0.001"))["notes"]
    plan = plan_of(snapshot_at(raw, datetime(2025, 5, 5, 2, 0, 14)))
    assert any(line.startswith("PushedFilters") and "extracted_at" in line for line in plan.splitlines())


def test_bronze_snapshot_filter_prunes_partitions(spark, scratch_dir):
    bronze = Bronze(Lake(spark, scratch_dir))
    rows = RawTables(spark, scale_dir("sf0.001"))["absences"]
    for at in [datetime(2024, 11, 4, 2, 0, 0), datetime(2025, 2, 3, 2, 0, 0)]:
        bronze.land(rows.drop("extracted_at").limit(5), "api_rest", "absences", at)
    snaps = bronze.read_snapshots("api_rest", "absences", record_schema("absences"))
    # The snapshot folder name is the partition value, so a filter on it lists one folder only.
    base = F.col("extracted_at") == F.lit(datetime(2025, 2, 3, 2, 0, 0)).cast("timestamp_ntz")
    plan = plan_of(snaps.where(base))
    assert any(line.startswith("PartitionFilters") and "extracted_at" in line for line in plan.splitlines())
    assert snaps.where(base).count() == 5


def test_dedupe_cuts_each_key_before_the_shuffle(spark):
    df = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 1)], "k INT, v INT")
    plan = plan_of(dedupe(df, ["k"]))
    head = plan.split("\n\n")[0]
    # The partial limit sits below the exchange: each map task sends one row per key.
    assert head.index("Exchange") < head.rindex("WindowGroupLimit")
    assert sorted(tuple(r) for r in dedupe(df, ["k"]).collect()) == [(1, 49), (2, 1)]


def test_column_pruning_reaches_the_scan(spark):
    raw = RawTables(spark, scale_dir("sf0.001"))["absences"]
    plan = plan_of(raw.select("cours_code", "justifiee").where("justifiee"))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schema and all("motif" not in line and "heure" not in line for line in schema)


def test_both_silver_dedupe_shuffles_are_cut_map_side(spark):
    raw = RawTables(spark, scale_dir("sf0.001"))["notes"]
    head = plan_of(S.clean_grades(raw)).split("\n\n")[0]
    # Snapshot rule and business-key dedupe: each exchange has a partial window limit beneath it.
    assert head.count("Exchange") == 2
    assert head.count("WindowGroupLimit") == 4


def test_marts_read_only_the_columns_they_need(spark):
    raw = RawTables(spark, scale_dir("sf0.001"))
    plan = plan_of(
        M.department_stats(
            S.clean_departments(raw["departements"]), S.clean_students(raw["etudiants"]), S.clean_courses(raw["cours"])
        )
    )
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    students = next(line for line in schemas if "matricule" in line)
    # Names and birth dates play no part in department statistics, so the scan skips them.
    assert "prenom" not in students and "date_naissance" not in students and "created_at" not in students
