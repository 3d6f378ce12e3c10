"""Incremental jobs: snapshot-by-snapshot upserts and Structured Streaming over landed snapshots.

The streaming jobs read the manifest of the bronze layer as a file stream: each new manifest row names a complete
snapshot, which is merged into keyed state with `foreachBatch`. Merging rows twice changes nothing, so a batch
replayed after a restart, or a new checkpoint beside old state, does no harm. The results are published as the
lake's own silver tables and marts, so every reader of the lake sees whichever job ran last. `availableNow`
processes everything landed so far and stops; a deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campus_lake.jobs.context import RunContext
from campus_lake.operators.snapshots import run_times, snapshot_at
from campus_lake.plans import marts as M
from campus_lake.plans import people
from campus_lake.plans import silver as S
from campus_lake.schemas import SOURCE_OF, raw_schema
from campus_lake.sources.bronze import MANIFEST_DDL, Bronze, snapshot_name
from campus_lake.sources.lake import Lake, file_exists, make_folder, run_time, write_small_file
from campus_lake.streaming.merge import STATE, merge_rows, merged_rows

RISK_MART, SATISFACTION_MART = "dm_etudiants_risque", "dm_satisfaction_cours"
ALERTS = "alertes_absences"


# --- what is published after a merge -----------------------------------------------------------------------


def publish_silver(lake: Lake, table: str) -> None:
    """Write a silver table from the merged state of its raw table."""
    _, clean = S.SILVER_TABLES[table]
    lake.write_table(clean(merged_rows(lake, table)), "silver", table, run_time())


def publish_satisfaction(lake: Lake) -> None:
    """Write the course satisfaction mart from the merged feedback."""
    mart = M.course_satisfaction(S.clean_feedback(merged_rows(lake, "feedbacks_cours")))
    lake.write_table(mart, "gold", SATISFACTION_MART, run_time())


def publish_risk(lake: Lake, students: DataFrame | None = None) -> None:
    """Write the risk mart from the merged grades and absences and the clean students (default: the lake's)."""
    risk = M.student_risk(
        lake.read_table("silver", "etudiants") if students is None else students,
        M.student_grade_stats(S.clean_grades(merged_rows(lake, "notes"))),
        M.student_absence_stats(S.clean_absences(merged_rows(lake, "absences"))),
        ordered=False,
    )
    lake.write_table(risk, "gold", RISK_MART, run_time())


def publish_alerts(lake: Lake, days: int = 30, threshold: int = 3) -> None:
    """Write the absence alerts from the merged absences: new ones come, and those that no longer hold go."""
    alerts = people.absence_alerts(S.clean_absences(merged_rows(lake, "absences")), days, threshold)
    lake.write_table(alerts, "gold", ALERTS, run_time())


# --- snapshot-by-snapshot upserts ------------------------------------------------------------------------


def upsert_snapshot(ctx: RunContext, table: str, at) -> bool:
    """Merge one raw snapshot of `table` and publish its silver table, unless it was merged before."""
    mark = f"{ctx.lake.path(STATE, table)}/_merged/{snapshot_name(at)}"
    if file_exists(ctx.spark, mark):
        return False
    merge_rows(ctx.lake, table, snapshot_at(ctx.raw[table], at))
    publish_silver(ctx.lake, table)
    write_small_file(ctx.spark, mark, "")
    return True


def _upsert_all(spark: SparkSession, raw_root: str, table: str, lake_root: str | None) -> DataFrame:
    ctx = RunContext.create(spark, raw_root, lake_root)
    merged = [upsert_snapshot(ctx, table, at) for at in run_times(ctx.raw[table])]
    if not any(merged):
        publish_silver(ctx.lake, table)
    return ctx.lake.read_table("silver", table)


def upsert_students(spark: SparkSession, raw_root: str, lake_root: str | None = None) -> DataFrame:
    """Silver students maintained by merging each raw snapshot in turn (skipping merged ones)."""
    return _upsert_all(spark, raw_root, "etudiants", lake_root)


def upsert_grades(spark: SparkSession, raw_root: str, lake_root: str | None = None) -> DataFrame:
    """Silver grades maintained by merging each raw snapshot in turn (skipping merged ones)."""
    return _upsert_all(spark, raw_root, "notes", lake_root)


# --- streams of landed snapshots ---------------------------------------------------------------------------


def land_all_runs(ctx: RunContext, table: str) -> None:
    """Land every run of a raw table to bronze (runs already landed are skipped)."""
    Bronze(ctx.lake).land_runs(ctx.raw[table], SOURCE_OF[table], table)


def start_stream(
    lake: Lake,
    name: str,
    table: str,
    publish: Callable[[], None] | None,
    snapshots_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start merging a table's landed snapshots into its state, publishing after each batch; returns the running query.

    With `every` (for instance "5 minutes") the query keeps running and merges each snapshot landed later;
    without it, it merges everything landed so far and stops (`availableNow`). A batch merges into the whole state,
    so by default it takes every new snapshot; `snapshots_per_batch` bounds a catch-up.
    """
    bronze, source = Bronze(lake), SOURCE_OF[table]
    manifest = bronze.manifest_folder(source, table)
    make_folder(lake.spark, manifest)
    # Restored or copied snapshots keep old file times; they count however old they are.
    reader = lake.spark.readStream.schema(MANIFEST_DDL).option("maxFileAge", "36500d")
    if snapshots_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", snapshots_per_batch)

    def each_batch(batch: DataFrame, _: int) -> None:
        # One manifest row per snapshot, so these ids are few.
        ids = [r.snapshot_id for r in batch.select("snapshot_id").distinct().collect()]
        if ids:
            merge_rows(lake, table, bronze.read_snapshots(source, table, raw_schema(table), ids))
            if publish is not None:
                publish()

    writer = (
        reader.json(manifest)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{lake.root}/_checkpoints/{name}")
    )
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def start_silver_stream(
    spark: SparkSession, lake_root: str, table: str, every: str | None = "5 minutes", snapshots_per_batch: int | None = None
) -> StreamingQuery:
    """Keep one silver table current, continuously, from the snapshots landed in a lake's bronze layer.

    `table` is a raw table with a silver rule (etudiants, cours, notes, inscriptions, departements,
    feedbacks_cours, absences). Each snapshot landed later is merged within `every`. Stop it with `.stop()`.
    """
    lake = Lake(spark, lake_root)
    return start_stream(
        lake, f"silver_{table}", table, lambda: publish_silver(lake, table), snapshots_per_batch, every
    )


def start_satisfaction_stream(spark: SparkSession, lake_root: str, every: str | None = "5 minutes") -> StreamingQuery:
    """Keep the course satisfaction mart current from the feedback snapshots landed in a lake."""
    lake = Lake(spark, lake_root)
    return start_stream(
        lake, "mart_satisfaction", "feedbacks_cours", lambda: publish_satisfaction(lake), every=every
    )


def start_alert_stream(
    spark: SparkSession, lake_root: str, days: int = 30, threshold: int = 3, every: str | None = "5 minutes"
) -> StreamingQuery:
    """Keep the absence alerts current from the absence snapshots landed in a lake."""
    lake = Lake(spark, lake_root)
    return start_stream(lake, "absence_alerts", "absences", lambda: publish_alerts(lake, days, threshold), every=every)


def start_risk_streams(spark: SparkSession, lake_root: str, every: str | None = "5 minutes") -> list[StreamingQuery]:
    """Keep the risk mart current from the grade and absence snapshots landed in a lake, against its silver students."""
    lake = Lake(spark, lake_root)
    return [
        start_stream(lake, f"mart_risk_{table}", table, lambda: publish_risk(lake), every=every)
        for table in ("notes", "absences")
    ]


def _stream_silver(spark, raw_root, table, lake_root, snapshots_per_batch) -> DataFrame:
    ctx = RunContext.create(spark, raw_root, lake_root)
    land_all_runs(ctx, table)
    start_silver_stream(spark, ctx.lake.root, table, None, snapshots_per_batch).awaitTermination()
    # What other jobs wrote to the silver table since the last merge gives way to the merged rows.
    publish_silver(ctx.lake, table)
    return ctx.lake.read_table("silver", table)


def stream_absences_silver(
    spark: SparkSession, raw_root: str, lake_root: str | None = None, snapshots_per_batch: int | None = None
) -> DataFrame:
    """Silver absences kept current from the stream of landed absence snapshots."""
    return _stream_silver(spark, raw_root, "absences", lake_root, snapshots_per_batch)


def stream_grades_silver(
    spark: SparkSession, raw_root: str, lake_root: str | None = None, snapshots_per_batch: int | None = None
) -> DataFrame:
    """Silver grades kept current from the stream of landed grade snapshots."""
    return _stream_silver(spark, raw_root, "notes", lake_root, snapshots_per_batch)


def stream_course_satisfaction(
    spark: SparkSession, raw_root: str, lake_root: str | None = None, snapshots_per_batch: int | None = None
) -> DataFrame:
    """Course satisfaction mart kept current from the stream of landed feedback snapshots."""
    ctx = RunContext.create(spark, raw_root, lake_root)
    land_all_runs(ctx, "feedbacks_cours")
    start_stream(ctx.lake, "satisfaction", "feedbacks_cours", None, snapshots_per_batch).awaitTermination()
    publish_satisfaction(ctx.lake)
    return ctx.lake.read_table("gold", SATISFACTION_MART)


def stream_student_risk(
    spark: SparkSession, raw_root: str, lake_root: str | None = None, snapshots_per_batch: int | None = None
) -> DataFrame:
    """Risk scores of active students kept current from grade and absence snapshot streams.

    Both streams are merged up to the newest snapshot, then the scores are computed once, against the whole student
    table: new students or statuses count even when no grade or absence arrived.
    """
    ctx = RunContext.create(spark, raw_root, lake_root)
    for table in ("notes", "absences"):
        land_all_runs(ctx, table)
        start_stream(ctx.lake, f"risk_{table}", table, None, snapshots_per_batch).awaitTermination()
    publish_risk(ctx.lake, S.clean_students(ctx.raw["etudiants"]))
    return ctx.lake.read_table("gold", RISK_MART).orderBy(F.col("score_risque").desc(), F.col("matricule").asc())


def stream_absence_alerts(
    spark: SparkSession, raw_root: str, lake_root: str | None = None, days: int = 30, threshold: int = 3
) -> DataFrame:
    """Students with `threshold` unjustified absences within `days` days, from the stream of landed absence snapshots."""
    ctx = RunContext.create(spark, raw_root, lake_root)
    land_all_runs(ctx, "absences")
    start_alert_stream(spark, ctx.lake.root, days, threshold, None).awaitTermination()
    # Alerts published earlier may have used another period or threshold.
    publish_alerts(ctx.lake, days, threshold)
    return ctx.lake.read_table("gold", ALERTS)
