"""Ingestion jobs: land source extracts as bronze snapshots and inspect landed records.

A source's state at run r is what it held at its r-th extraction. Here the sources are the raw tables,
whose rows carry the extraction time; live readers (`sources.connectors`) feed the same landing code, as
`land_rest_endpoints` does for the REST service.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_lake import policy
from campus_lake.jobs.context import RunContext
from campus_lake.operators.relational import union_parts
from campus_lake.operators.snapshots import run_times, snapshot_at
from campus_lake.schemas import DOCUMENT_TABLES, RELATIONAL_TABLES, SOURCE_OF, record_schema
from campus_lake.sources.bronze import Bronze
from campus_lake.sources.encode import encode_records as encode_rows
from campus_lake.sources.encode import schema_rows
from campus_lake.sources.lake import Lake, remove_folder, run_concurrently, run_time

MANIFEST_COLUMNS = ["source", "dataset", "snapshot_id", "row_count"]


def run_time_of(df: DataFrame, run: int | None) -> datetime | None:
    """Time of the run-th extraction (1-based; None means the newest), or None when there is no such run."""
    runs = run_times(df)
    if not runs:
        return None
    if run is None:
        return runs[-1]
    return runs[run - 1] if 1 <= run <= len(runs) else None


def source_state(df: DataFrame, at: datetime) -> DataFrame:
    """The records a source held at one extraction (repeats kept), without the extraction time."""
    return snapshot_at(df, at).drop("extracted_at")


LandTask = Callable[[], DataFrame | None]


def _table_tasks(ctx: RunContext, tables: list[str], run: int | None) -> list[LandTask]:
    """One landing task per table: its state at the run, landed under the table's own name."""
    bronze = Bronze(ctx.lake)

    def task(t: str) -> LandTask:
        def land() -> DataFrame | None:
            raw = ctx.raw[t]
            at = run_time_of(raw, run)
            if at is None:
                return None
            return bronze.land(source_state(raw, at), SOURCE_OF[t], t, at).select(*MANIFEST_COLUMNS)

        return land

    return [task(t) for t in tables]


def _land(spark: SparkSession, tasks: list[LandTask]) -> DataFrame:
    """Run landing tasks concurrently (datasets are independent) and return their manifest rows."""
    rows = [r for r in run_concurrently(tasks) if r is not None]
    if not rows:
        return spark.createDataFrame([], "source STRING, dataset STRING, snapshot_id STRING, row_count BIGINT")
    return union_parts(rows)


def land_relational_snapshot(
    spark: SparkSession, raw_root: str, run: int | None = None, lake_root: str | None = None
) -> DataFrame:
    """Land the six relational tables' state at one run; returns one manifest row per table landed."""
    ctx = RunContext.create(spark, raw_root, lake_root)
    return _land(spark, _table_tasks(ctx, RELATIONAL_TABLES, run))


def land_document_snapshot(
    spark: SparkSession, raw_root: str, run: int | None = None, lake_root: str | None = None
) -> DataFrame:
    """Land the document collections' state at one run, nested fields included."""
    ctx = RunContext.create(spark, raw_root, lake_root)
    return _land(spark, _table_tasks(ctx, DOCUMENT_TABLES, run))


def rest_requests(week: int, year: str) -> list[tuple[str, str, F.Column | None]]:
    """The REST extracts of one run: (dataset, raw table, filter of the request)."""
    return [
        ("emplois_du_temps", "emplois_du_temps", F.col("semaine") == F.lit(int(week))),
        ("absences", "absences", None),
        ("absences_non_justifiees", "absences", F.col("justifiee") == F.lit(False)),
        (f"bourses_{year.replace('-', '_')}", "bourses", F.col("annee_academique") == F.lit(year)),
    ]


def _rest_tasks(ctx: RunContext, run: int | None, week: int, year: str) -> list[LandTask]:
    bronze = Bronze(ctx.lake)

    def task(dataset: str, table: str, cond: F.Column | None) -> LandTask:
        def land() -> DataFrame | None:
            raw = ctx.raw[table]
            at = run_time_of(raw, run)
            if at is None:
                return None
            state = snapshot_at(raw, at)
            if cond is not None:
                state = state.where(cond)
            return bronze.land(state.drop("extracted_at"), "api_rest", dataset, at).select(*MANIFEST_COLUMNS)

        return land

    return [task(*r) for r in rest_requests(week, year)]


def land_rest_snapshot(
    spark: SparkSession,
    raw_root: str,
    run: int | None = None,
    week: int = policy.DEFAULT_WEEK,
    year: str = policy.DEFAULT_SCHOLARSHIP_YEAR,
    lake_root: str | None = None,
) -> DataFrame:
    """Land the four REST extracts of one run. Each request carries its own filter, applied as the data
    is read, never to a frame already read by another request."""
    ctx = RunContext.create(spark, raw_root, lake_root)
    return _land(spark, _rest_tasks(ctx, run, week, year))


# REST requests of one run: (dataset, path, parameters, list field of the body, record table).
# A field of None lands the whole body as one record (the service's summary object).
def rest_endpoints(
    week: int, year: str, department: str = policy.DEFAULT_DEPARTMENT
) -> list[tuple[str, str, dict, str | None, str | None]]:
    return [
        ("emplois_du_temps", "/emplois-du-temps", {"semaine": week}, "emplois_du_temps", "emplois_du_temps"),
        (
            f"emplois_du_temps_{department.lower()}",
            "/emplois-du-temps",
            {"semaine": week, "departement": department},
            "emplois_du_temps",
            "emplois_du_temps",
        ),
        ("absences", "/absences", {}, "absences", "absences"),
        ("absences_non_justifiees", "/absences", {"justifiee": False}, "absences", "absences"),
        (f"bourses_{year.replace('-', '_')}", "/bourses", {"annee_academique": year}, "bourses", "bourses"),
        ("statistiques_globales", "/statistiques", {}, None, None),
    ]


def land_rest_endpoints(
    spark: SparkSession,
    base_url: str,
    lake_root: str,
    at: datetime | None = None,
    week: int = policy.DEFAULT_WEEK,
    year: str = policy.DEFAULT_SCHOLARSHIP_YEAR,
) -> DataFrame:
    """Fetch every REST extract of one run from a live service and land each as a bronze snapshot.

    All requests are fetched once, in parallel, and the responses are written to the lake before any is
    parsed, so each dataset is cut from files rather than by calling the service again.
    """
    from campus_lake.sources.connectors import rest_url, scan_rest, unnest_payload

    at = at or run_time()
    lake = Lake(spark, lake_root)
    endpoints = rest_endpoints(week, year)
    responses_path = f"{lake.root}/work/rest_responses/{uuid.uuid4().hex}"
    scan_rest(spark, [(d, rest_url(base_url, path, params)) for d, path, params, _, _ in endpoints]).write.parquet(
        responses_path
    )
    responses = spark.read.parquet(responses_path)
    bronze = Bronze(lake)
    rows = []
    for dataset, _, _, field, table in endpoints:
        mine = responses.where(F.col("request") == F.lit(dataset))
        if field is None:
            records = mine.select(F.col("body").alias("payload"))
        else:
            records = unnest_payload(mine, field, record_schema(table)).drop("request")
        rows.append(bronze.land(records, "api_rest", dataset, at).select(*MANIFEST_COLUMNS))
    remove_folder(spark, responses_path)
    return union_parts(rows)


def land_source(
    spark: SparkSession,
    lake_root: str,
    source: str,
    datasets: Mapping[str, Callable[[], DataFrame]],
    at: datetime | None = None,
) -> DataFrame:
    """Land datasets of a live source as snapshots of one time, whatever their names; returns their manifest rows.

    Each value reads one dataset when its turn comes, for instance
    `{"salles": lambda: scan_jdbc(spark, url, "salles")}` or `{"evenements": lambda: scan_documents(spark, path, schema)}`.
    """
    lake = Lake(spark, lake_root)
    bronze, at = Bronze(lake), at or run_time()

    def task(name: str, read: Callable[[], DataFrame]) -> LandTask:
        return lambda: bronze.land(read(), source, name, at).select(*MANIFEST_COLUMNS)

    return _land(spark, [task(*d) for d in datasets.items()])


def ingestion_run(spark: SparkSession, raw_root: str, run: int | None = None, lake_root: str | None = None):
    """Land every source dataset of one run, concurrently; returns the manifest rows. Re-running lands
    nothing new, and a run stopped part-way lands only the datasets still missing."""
    ctx = RunContext.create(spark, raw_root, lake_root)
    tasks = (
        _table_tasks(ctx, RELATIONAL_TABLES, run)
        + _table_tasks(ctx, DOCUMENT_TABLES, run)
        + _rest_tasks(ctx, run, policy.DEFAULT_WEEK, policy.DEFAULT_SCHOLARSHIP_YEAR)
    )
    return _land(spark, tasks)


def encode_records(spark: SparkSession, raw_root: str, table: str = "etudiants") -> DataFrame:
    """Each row of a raw table as the JSON record text written to the bronze layer."""
    ctx = RunContext.create(spark, raw_root)
    return encode_rows(ctx.raw[table])


def infer_record_schema(spark: SparkSession, raw_root: str, table: str = "etudiants") -> DataFrame:
    """Record schema inferred from a table's JSON records, one row per top-level field.

    The records are written as JSON Lines to the lake and read back without a schema: the inference is
    Spark's own JSON inference, run on the executors over every record.
    """
    ctx = RunContext.create(spark, raw_root)
    path = f"{ctx.lake.root}/work/inferred/{uuid.uuid4().hex}"
    encode_rows(ctx.raw[table]).select("record").write.text(path)
    schema = spark.read.json(path).schema
    remove_folder(spark, path)
    return spark.createDataFrame(schema_rows(schema), "field STRING, data_type STRING, position BIGINT")


def read_back(spark: SparkSession, lake_root: str, table: str, snapshot_id: str) -> DataFrame:
    """A landed snapshot read with the table's declared record schema."""
    return Bronze(Lake(spark, lake_root)).read_snapshot(SOURCE_OF[table], table, snapshot_id, record_schema(table))
