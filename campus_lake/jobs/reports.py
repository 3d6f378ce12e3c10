"""Report jobs: report tables from the marts, and the whole refresh from raw tables to reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from campus_lake.jobs.context import RunContext
from campus_lake.jobs.gold import MART_INPUTS, marts_are_current, marts_from_raw, raw_inputs, refresh_gold
from campus_lake.jobs.silver import refresh_silver
from campus_lake.plans import reports as R
from campus_lake.plans.silver import clean_students
from campus_lake.sources.raw import RawTables


def marts_from_lake(ctx: RunContext) -> dict[str, DataFrame]:
    """Marts as written by the last gold refresh; a missing mart reads as empty."""
    return {
        name: ctx.lake.read_or_empty("gold", name, StructType.fromDDL(ddl)) for name, ddl in R.MART_DDL.items()
    }


def refresh_reports(ctx: RunContext) -> list[tuple[str, int]]:
    """Compute and replace every report table from the marts in the lake."""
    return ctx.lake.write_tables(R.report_builders(ctx.spark, marts_from_lake(ctx)), "report", ctx.at)


def report_refresh(spark: SparkSession, raw_root: str, lake_root: str | None = None, at: datetime | None = None):
    """Every report table from the marts in the lake; one row per report with its row count.

    Marts that are missing, or were built from other data than the raw tables now hold, are built first. `refresh_reports` alone reads whatever marts exist and counts a missing one as empty.
    """
    ctx = RunContext.create(spark, raw_root, lake_root, at)
    if not marts_are_current(ctx):
        refresh_gold(ctx, inputs=raw_inputs(ctx))
    return spark.createDataFrame(refresh_reports(ctx), "report STRING, row_count BIGINT")


def end_to_end_refresh(spark: SparkSession, raw_root: str | None, lake_root: str | None = None, at: datetime | None = None):
    """Silver, then marts, then reports over the whole raw tables; one row per table written, by layer.

    Each layer starts only when the previous one has fully succeeded; any failure stops the run.
    """
    ctx = RunContext.create(spark, raw_root, lake_root, at)
    inputs = raw_inputs(ctx)
    rows = [("silver", t, n) for t, n in refresh_silver(ctx)]
    rows += [("gold", t, n) for t, n in refresh_gold(ctx, silver_ready=True, inputs=inputs)]
    rows += [("report", t, n) for t, n in refresh_reports(ctx)]
    return spark.createDataFrame(rows, "layer STRING, table_name STRING, row_count BIGINT")


def _marts_of(spark: SparkSession, raw_root: str, *names: str) -> tuple[RunContext, dict[str, DataFrame]]:
    ctx = RunContext.create(spark, raw_root)
    return ctx, marts_from_raw(ctx, list(names) or list(MART_INPUTS))


def department_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Department overview report from the raw tables."""
    _, m = _marts_of(spark, raw_root, "dm_stats_departement")
    return R.department_report(m["dm_stats_departement"])


def average_distribution(spark: SparkSession, raw_root: str) -> DataFrame:
    """Ten-bin histogram of students' stored general averages."""
    return R.average_distribution(clean_students(RawTables(spark, raw_root)["etudiants"]))


def average_by_level(spark: SparkSession, raw_root: str) -> DataFrame:
    """Mean stored general average per study level."""
    return R.average_by_level(clean_students(RawTables(spark, raw_root)["etudiants"]))


def risk_distribution(spark: SparkSession, raw_root: str) -> DataFrame:
    """Active students per risk level with their share."""
    _, m = _marts_of(spark, raw_root, "dm_etudiants_risque")
    return R.risk_distribution(m["dm_etudiants_risque"])


def risk_watchlist(spark: SparkSession, raw_root: str, k: int = 8) -> DataFrame:
    """The k highest-scoring students at Critique or Élevé risk."""
    _, m = _marts_of(spark, raw_root, "dm_etudiants_risque")
    return R.risk_watchlist(m["dm_etudiants_risque"], k)


def course_ranking(spark: SparkSession, raw_root: str) -> DataFrame:
    """Courses with a class mean, weakest first."""
    _, m = _marts_of(spark, raw_root, "dm_performance_cours")
    return R.course_ranking(m["dm_performance_cours"])


def pass_rate_report(spark: SparkSession, raw_root: str, keep_ungraded: bool = False) -> DataFrame:
    """Pass rate per course as text."""
    _, m = _marts_of(spark, raw_root, "dm_performance_cours")
    return R.pass_rate_report(m["dm_performance_cours"], keep_ungraded)


def satisfaction_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Satisfaction per course against the 80 percent target."""
    _, m = _marts_of(spark, raw_root, "dm_satisfaction_cours")
    return R.satisfaction_report(m["dm_satisfaction_cours"])


def kpi_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row of headline figures."""
    _, m = _marts_of(spark, raw_root)
    return R.kpi_summary(
        spark,
        m["dm_etudiants_complet"],
        m["dm_performance_cours"],
        m["dm_stats_departement"],
        m["dm_etudiants_risque"],
        m["dm_satisfaction_cours"],
    )
