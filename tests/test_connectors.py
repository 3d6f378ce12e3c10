"""Live source readers, checked offline: document exports through files, REST through recorded responses.

No database or web server is started. JDBC reads are checked through the options they build; the REST
source reads `file://` URLs that hold recorded response bodies, named like the requests they answer.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from campus_lake.jobs.ingestion import land_rest_endpoints
from campus_lake.operators.snapshots import newest_run
from campus_lake.schemas import record_schema
from campus_lake.sources.bronze import Bronze, read_envelopes
from campus_lake.sources.connectors import jdbc_options, rest_url, scan_documents, scan_rest, unnest_payload
from campus_lake.sources.lake import Lake
from campus_lake.sources.raw import RawTables
from tests.compare import rows_of_spark
from tests.conftest import scale_dir


def test_jdbc_options_split_into_ranges_only_with_bounds():
    one = jdbc_options("jdbc:postgresql://db/u", "notes")
    assert one["dbtable"] == "notes" and "partitionColumn" not in one
    many = jdbc_options("jdbc:postgresql://db/u", "notes", "id", (1, 1000), 8, properties={"user": "etl"})
    assert (many["partitionColumn"], many["lowerBound"], many["upperBound"], many["numPartitions"]) == (
        "id",
        "1",
        "1000",
        "8",
    )
    assert many["user"] == "etl"
    # Equal bounds (a one-row table) need no split.
    assert "partitionColumn" not in jdbc_options("jdbc:x", "t", "id", (5, 5), 8)


def test_document_export_round_trip(spark, scratch_dir):
    docs = RawTables(spark, scale_dir("odd"))["feedbacks_cours"].drop("extracted_at")
    path = os.path.join(scratch_dir, "feedbacks_export")
    docs.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    back = scan_documents(spark, path, record_schema("feedbacks_cours"))
    assert back.columns == docs.columns
    assert Counter(rows_of_spark(back)) == Counter(rows_of_spark(docs))


def test_documents_of_uneven_shape_share_one_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "uneven")
    os.makedirs(path)
    # Made-up documents: one without its nested ratings and lists, one with a field the schema lacks.
    lines = [
        {"_id": "a" * 24, "cours_code": "INF101", "note_globale": 4.5},
        {"_id": "b" * 24, "cours_code": "MAT201", "notes": {"difficulte": 3}, "extra": 1},
    ]
    with open(os.path.join(path, "part-0.json"), "w") as f:
        f.write("\n".join(json.dumps(d) for d in lines) + "\n")
    rows = {r["_id"]: r for r in scan_documents(spark, path, record_schema("feedbacks_cours")).collect()}
    assert rows["a" * 24]["notes"] is None and rows["a" * 24]["note_globale"] == 4.5
    assert rows["b" * 24]["notes"]["difficulte"] == 3 and rows["b" * 24]["notes"]["clarte_explications"] is None


def test_malformed_document_fails_the_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "broken")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.json"), "w") as f:
        f.write('{"_id": "c", "cours_code": "X"}\n{"_id": "d", "cours_code": \n')
    with pytest.raises(Exception):
        scan_documents(spark, path, record_schema("feedbacks_cours")).collect()


def test_rest_url_encodes_parameters():
    assert rest_url("http://api:8000/", "/absences", {"justifiee": False}) == "http://api:8000/absences?justifiee=false"
    assert rest_url("http://api:8000", "/bourses", {}) == "http://api:8000/bourses"


def _record(path: str, body: dict) -> None:
    with open(path, "w", encoding="utf-8") as f:
        json.dump(body, f, ensure_ascii=False, default=str)


def test_rest_endpoints_land_as_snapshots(spark, scratch_dir):
    raw = RawTables(spark, scale_dir("odd"))
    api = os.path.join(scratch_dir, "api")
    os.makedirs(api)
    expected = {}
    # Recorded responses, built from the newest run of the test tables; bodies are shaped like the service's.
    for dataset, table, field, query, cond in [
        ("emplois_du_temps", "emplois_du_temps", "emplois_du_temps", "?semaine=1", F.col("semaine") == 1),
        ("emplois_du_temps_inf", "emplois_du_temps", "emplois_du_temps", "?semaine=1&departement=INF",
         (F.col("semaine") == 1) & (F.col("departement") == "INF")),
        ("absences", "absences", "absences", "", None),
        ("absences_non_justifiees", "absences", "absences", "?justifiee=false", F.col("justifiee") == F.lit(False)),
        ("bourses_2024_2025", "bourses", "bourses", "?annee_academique=2024-2025",
         F.col("annee_academique") == "2024-2025"),
    ]:
        df = raw[table]
        cur = df.where(F.col("extracted_at") == F.lit(newest_run(df))).drop("extracted_at")
        if cond is not None:
            cur = cur.where(cond)
        records = [json.loads(j) for j in cur.toJSON().collect()]
        name = {"emplois_du_temps": "emplois-du-temps"}.get(table, table)
        _record(os.path.join(api, name + query), {"total": len(records), field: records, "extracted_at": "x"})
        expected[dataset] = cur
    _record(os.path.join(api, "statistiques"), {"annee_academique": "2024-2025", "etudiants": {"total": 3}})

    at = datetime(2025, 6, 1, 8, 0, 0)
    lake = os.path.join(scratch_dir, "lake")
    manifest = land_rest_endpoints(spark, "file://" + api, lake, at=at)
    counts = {r["dataset"]: r["row_count"] for r in manifest.collect()}
    assert counts["statistiques_globales"] == 1
    for dataset, cur in expected.items():
        assert counts[dataset] == cur.count()
        table = {"emplois_du_temps_inf": "emplois_du_temps", "absences_non_justifiees": "absences", "bourses_2024_2025": "bourses"}.get(dataset, dataset)
        landed = Bronze(Lake(spark, lake)).read_snapshot("api_rest", dataset, "20250601_080000", record_schema(table))
        assert Counter(rows_of_spark(landed)) == Counter(rows_of_spark(cur.select(*landed.columns)))
    # Landing the same run again changes nothing.
    again = land_rest_endpoints(spark, "file://" + api, lake, at=at)
    assert sorted(rows_of_spark(again)) == sorted(rows_of_spark(manifest))


def test_missing_endpoint_fails_the_read(spark, scratch_dir):
    with pytest.raises(Exception):
        scan_rest(spark, [("absences", "file://" + os.path.join(scratch_dir, "nothing-here"))]).collect()


def test_unnest_payload_ignores_bodies_without_the_list(spark):
    responses = spark.createDataFrame(
        [("a", "u", 200, '{"absences": [{"id": 1, "cours_code": "X"}]}'), ("b", "u", 200, '{"total": 0}')],
        "request STRING, url STRING, http_status INT, body STRING",
    )
    rows = unnest_payload(responses, "absences", record_schema("absences")).collect()
    assert [(r["request"], r["id"], r["cours_code"]) for r in rows] == [("a", 1, "X")]


def test_one_file_envelopes_unnest_to_records(spark, scratch_dir):
    path = os.path.join(scratch_dir, "envelopes")
    os.makedirs(path)
    # Made-up envelopes in the indented one-object-per-file layout: a table extract and a REST response.
    table = {
        "source": "postgresql",
        "table": "departements",
        "extracted_at": "20250505_020014",
        "row_count": 2,
        "records": [{"id": 1, "nom": "Informatique", "code": "INFO"}, {"id": 2, "nom": "Maths", "code": None}],
    }
    with open(os.path.join(path, "20250505_020014.json"), "w") as f:
        json.dump(table, f, indent=2)
    rows = read_envelopes(spark, path, record_schema("departements")).orderBy("id").collect()
    assert [(r["id"], r["code"]) for r in rows] == [(1, "INFO"), (2, None)]
    assert rows[0]["extracted_at"] == datetime(2025, 5, 5, 2, 0, 14)

    rest = os.path.join(scratch_dir, "rest_envelopes")
    os.makedirs(rest)
    body = {"source": "api_rest", "extracted_at": "20250505_020208", "http_status": 200,
            "data": {"total": 1, "absences": [{"id": 7, "cours_code": "TCU0000001", "justifiee": False}]}}
    with open(os.path.join(rest, "20250505_020208.json"), "w") as f:
        json.dump(body, f, indent=2)
    got = read_envelopes(spark, rest, record_schema("absences"), "data.absences").collect()
    assert [(r["id"], r["cours_code"], r["justifiee"]) for r in got] == [(7, "TCU0000001", False)]
