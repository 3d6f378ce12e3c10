"""Silver jobs: clean raw snapshots into silver tables in the lake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_lake import policy
from campus_lake.jobs.context import RunContext
from campus_lake.operators.snapshots import SNAPSHOT, ended_ids, last_rows, snapshot_at
from campus_lake.plans import silver as S
from campus_lake.schemas import identity_column
from campus_lake.sources.lake import Lake

# Order in which a refresh builds the silver tables.
SILVER_ORDER = ["etudiants", "cours", "notes", "inscriptions", "departements", "feedbacks_cours", "absences", "bourses"]


def build_silver_table(ctx: RunContext, table: str) -> int:
    """Clean one raw table and replace its silver table; returns the rows written."""
    raw_table, fn = S.SILVER_TABLES[table]
    df = fn(ctx.raw[raw_table])
    return ctx.lake.write_table(df, "silver", table, ctx.at)


def _one(spark, raw_root, table, lake_root=None, at=None) -> DataFrame:
    ctx = RunContext.create(spark, raw_root, lake_root, at)
    build_silver_table(ctx, table)
    return ctx.lake.read_table("silver", table)


def clean_students(spark: SparkSession, raw_root: str, lake_root: str | None = None, at: datetime | None = None):
    """Silver students, written to the lake and read back."""
    return _one(spark, raw_root, "etudiants", lake_root, at)


def clean_courses(spark: SparkSession, raw_root: str, lake_root: str | None = None, at: datetime | None = None):
    """Silver courses, written to the lake and read back."""
    return _one(spark, raw_root, "cours", lake_root, at)


def clean_grades(spark: SparkSession, raw_root: str, lake_root: str | None = None, at: datetime | None = None):
    """Silver grades, written to the lake and read back."""
    return _one(spark, raw_root, "notes", lake_root, at)


def clean_enrolments(spark: SparkSession, raw_root: str, lake_root: str | None = None, at: datetime | None = None):
    """Silver enrolments, written to the lake and read back."""
    return _one(spark, raw_root, "inscriptions", lake_root, at)


def clean_departments(spark: SparkSession, raw_root: str, lake_root: str | None = None, at: datetime | None = None):
    """Silver departments, written to the lake and read back."""
    return _one(spark, raw_root, "departements", lake_root, at)


def clean_feedback(spark: SparkSession, raw_root: str, lake_root: str | None = None, at: datetime | None = None):
    """Silver course feedback, written to the lake and read back."""
    return _one(spark, raw_root, "feedbacks_cours", lake_root, at)


def clean_absences(spark: SparkSession, raw_root: str, lake_root: str | None = None, at: datetime | None = None):
    """Silver absences, written to the lake and read back."""
    return _one(spark, raw_root, "absences", lake_root, at)


def clean_scholarships(
    spark: SparkSession,
    raw_root: str,
    year: str = policy.DEFAULT_SCHOLARSHIP_YEAR,
    lake_root: str | None = None,
    at: datetime | None = None,
):
    """Silver scholarships of one academic year, written to the lake and read back."""
    ctx = RunContext.create(spark, raw_root, lake_root, at)
    ctx.lake.write_table(S.clean_scholarships(ctx.raw["bourses"], year), "silver", "bourses", ctx.at)
    return ctx.lake.read_table("silver", "bourses")


def silver_quarantine(spark: SparkSession, raw_root: str, lake_root: str | None = None, at: datetime | None = None):
    """Records rejected by silver validation with their first failing rule, written to a quarantine table."""
    ctx = RunContext.create(spark, raw_root, lake_root, at)
    q = S.quarantine({t: ctx.raw[t] for t in S.QUARANTINE_TABLES})
    ctx.lake.write_table(q, "quarantine", "silver_rejects", ctx.at)
    return ctx.lake.read_table("quarantine", "silver_rejects")


def ended_rows(lake: Lake, table: str, rows: DataFrame, last: datetime) -> DataFrame:
    """The rows of records that the newest run `last` no longer holds, from the last run that does.

    Their ids are written first. So Spark knows how few they are, and sends them to the rows instead of shuffling both.
    """
    id_col = identity_column(table)
    lake.write_table(ended_ids(rows, id_col, last), "ended", table)
    older = rows.where(~F.col(SNAPSHOT).eqNullSafe(F.lit(last).cast("timestamp_ntz")))
    return last_rows(older, id_col, lake.read_table("ended", table))


def current_rows(ctx: RunContext, table: str) -> DataFrame:
    """The rows of each record's newest run. Most are the newest snapshot as it is, so only ids are shuffled to find them."""
    rows, last = ctx.raw[table], ctx.raw.newest(table)
    return rows if last is None else snapshot_at(rows, last).unionByName(ended_rows(ctx.lake, table, rows, last))


def refresh_silver(ctx: RunContext, tables: list[str] | None = None) -> list[tuple[str, int]]:
    """Rebuild silver tables (independent of each other, so written concurrently); any failure fails the run."""

    def builder(table: str):
        raw_table, fn = S.SILVER_TABLES[table]
        if table == "bourses":  # The newest run counts among the rows of one academic year.
            return lambda: fn(ctx.raw[raw_table])
        return lambda: fn(current_rows(ctx, raw_table), current=True)

    return ctx.lake.write_tables({t: builder(t) for t in (tables or SILVER_ORDER)}, "silver", ctx.at)


def silver_refresh(spark: SparkSession, raw_root: str | None, lake_root: str | None = None, at: datetime | None = None):
    """Rebuild all eight silver tables from every raw snapshot; one row per table with its row count. Without `raw_root`,
    the snapshots are those landed in the lake."""
    ctx = RunContext.create(spark, raw_root, lake_root, at)
    counts = refresh_silver(ctx)
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")
