"""Bronze landing: exact round trips, idempotent re-runs, the manifest, encoding and schema inference."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import json
import os
from collections import Counter

from campus_lake.jobs import ingestion as I
from campus_lake.operators.snapshots import run_times, snapshot_at
from campus_lake.schemas import DOCUMENT_TABLES, RELATIONAL_TABLES
from campus_lake.sources.bronze import Bronze
from campus_lake.sources.encode import encode_records
from campus_lake.sources.lake import Lake
from campus_lake.sources.raw import RawTables
from tests.compare import rows_of_spark
from tests.conftest import scale_dir


def test_relational_and_document_round_trip(spark, scratch_dir):
    d = scale_dir("odd")
    raw = RawTables(spark, d)
    m1 = I.land_relational_snapshot(spark, d, run=2, lake_root=scratch_dir)
    m2 = I.land_document_snapshot(spark, d, run=2, lake_root=scratch_dir)
    got = {r.dataset: r for r in m1.union(m2).collect()}
    assert set(got) == set(RELATIONAL_TABLES + DOCUMENT_TABLES)
    for t in RELATIONAL_TABLES + DOCUMENT_TABLES:
        at = run_times(raw[t])[1]
        state = snapshot_at(raw[t], at).drop("extracted_at")
        back = I.read_back(spark, scratch_dir, t, got[t].snapshot_id)
        assert got[t].row_count == state.count()
        assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(state)), t


def test_landed_files_are_smaller_than_their_records(spark, scratch_dir):
    d = scale_dir("sf0.01")
    I.land_relational_snapshot(spark, d, lake_root=scratch_dir)
    files = glob.glob(f"{scratch_dir}/bronze/postgresql/notes/*/part-*")
    records = sum(len(gzip.open(f).read()) if f.endswith(".gz") else os.path.getsize(f) for f in files)
    assert 0 < 4 * sum(map(os.path.getsize, files)) < records


def test_rerun_lands_nothing_new(spark, scratch_dir):
    d = scale_dir("odd")
    first = sorted(rows_of_spark(I.ingestion_run(spark, d, lake_root=scratch_dir)))
    bronze = Bronze(Lake(spark, scratch_dir))
    before = rows_of_spark(bronze.manifest())
    second = sorted(rows_of_spark(I.ingestion_run(spark, d, lake_root=scratch_dir)))
    assert first == second
    assert sorted(before) == sorted(rows_of_spark(bronze.manifest()))
    datasets = {r[1] for r in first}
    assert {"absences", "absences_non_justifiees", "bourses_2024_2025", "emplois_du_temps"} <= datasets


def test_rest_requests_filter_at_read(spark, scratch_dir):
    d = scale_dir("odd")
    rows = {r.dataset: r.row_count for r in I.land_rest_snapshot(spark, d, lake_root=scratch_dir).collect()}
    ab = RawTables(spark, d)["absences"]
    cur = snapshot_at(ab, run_times(ab)[-1])
    assert rows["absences"] == cur.count()
    assert rows["absences_non_justifiees"] == cur.where("justifiee = false").count()


def test_encode_records_keeps_nulls_and_formats(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5, 120000), dt.date(2020, 1, 5), None)],
        "id bigint, t timestamp_ntz, t2 timestamp_ntz, d date, n string",
    )
    r = encode_records(df).collect()[0]
    assert r.id == "1"
    assert json.loads(r.record) == {
        "id": 1,
        "t": "2024-01-02T03:04:05",
        "t2": "2024-01-02T03:04:05.12",
        "d": "2020-01-05",
        "n": None,
    }


def test_infer_record_schema_of_documents(spark):
    out = I.infer_record_schema(spark, scale_dir("odd"), "feedbacks_cours").collect()
    rows = {r.field: (r.data_type, r.position) for r in out}
    assert rows["_id"] == ("STRING", 1)
    assert rows["note_globale"][0] == "DOUBLE"
    assert rows["created_at"][0] == "STRING"
    assert rows["points_positifs"][0] == "ARRAY<STRING>"
    assert rows["notes"][0].startswith("STRUCT<clarte_explications: BIGINT")
    assert sorted(p for _, p in rows.values()) == list(range(1, len(rows) + 1))
