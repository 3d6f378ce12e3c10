"""Gold jobs: build the data marts and write them to the lake."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_lake.jobs.context import RunContext
from campus_lake.jobs.silver import refresh_silver
from campus_lake.plans import marts as M
from campus_lake.plans import silver as S

# Silver tables each mart reads.
MART_INPUTS = {
    "dm_etudiants_complet": ["etudiants", "departements", "notes", "absences"],
    "dm_performance_cours": ["cours", "inscriptions", "notes"],
    "dm_stats_departement": ["departements", "etudiants", "cours"],
    "dm_etudiants_risque": ["etudiants", "notes", "absences"],
    "dm_satisfaction_cours": ["feedbacks_cours"],
}
GOLD_INPUTS = ["etudiants", "departements", "notes", "absences", "cours", "inscriptions", "feedbacks_cours"]
# Marts that read the per-student grade and absence statistics.
STUDENT_STAT_MARTS = {"dm_etudiants_complet", "dm_etudiants_risque"}


def inputs_of(names: list[str]) -> list[str]:
    """Silver tables needed by the given marts, in refresh order."""
    need = {t for n in names for t in MART_INPUTS[n]}
    return [t for t in GOLD_INPUTS if t in need]


def _silver_from_raw(ctx: RunContext, tables: list[str] = GOLD_INPUTS) -> dict[str, DataFrame]:
    return {t: S.SILVER_TABLES[t][1](ctx.raw[S.SILVER_TABLES[t][0]]) for t in tables}


def _silver_from_lake(ctx: RunContext, tables: list[str] = GOLD_INPUTS) -> dict[str, DataFrame]:
    return {t: ctx.lake.read_table("silver", t) for t in tables}


def build_marts(
    ctx: RunContext, silver: dict[str, DataFrame], share_stats: bool, names: list[str] | None = None
) -> dict[str, DataFrame]:
    """The named marts (all five by default) from silver tables; only the plans they need are declared.

    With `share_stats`, per-student statistics are written once to the lake and both student marts read
    them, instead of aggregating grades and absences twice."""
    names = list(MART_INPUTS) if names is None else names
    gs = ab = None
    if STUDENT_STAT_MARTS.intersection(names):
        gs = M.student_grade_stats(silver["notes"])
        ab = M.student_absence_stats(silver["absences"])
        if share_stats:
            ctx.lake.write_tables({"student_grade_stats": gs, "student_absence_stats": ab}, "gold_work")
            gs = ctx.lake.read_table("gold_work", "student_grade_stats")
            ab = ctx.lake.read_table("gold_work", "student_absence_stats")
    builders = {
        "dm_etudiants_complet": lambda: M.student_profile(silver["etudiants"], silver["departements"], gs, ab),
        "dm_performance_cours": lambda: M.course_performance(silver["cours"], silver["inscriptions"], silver["notes"]),
        "dm_stats_departement": lambda: M.department_stats(silver["departements"], silver["etudiants"], silver["cours"]),
        "dm_etudiants_risque": lambda: M.student_risk(silver["etudiants"], gs, ab, ordered=False),
        "dm_satisfaction_cours": lambda: M.course_satisfaction(silver["feedbacks_cours"]),
    }
    return {n: builders[n]() for n in names}


def marts_from_raw(ctx: RunContext, names: list[str]) -> dict[str, DataFrame]:
    """The named marts straight from the raw tables, declaring only the silver plans they read."""
    return build_marts(ctx, _silver_from_raw(ctx, inputs_of(names)), share_stats=False, names=names)


def raw_inputs(ctx: RunContext) -> str:
    """Digest of the raw tables that the marts are built from."""
    return ctx.raw.digest([S.SILVER_TABLES[t][0] for t in GOLD_INPUTS])


def marts_are_current(ctx: RunContext) -> bool:
    """Whether every mart in the lake was built from the raw tables as they are now."""
    now = raw_inputs(ctx)
    return all(ctx.lake.inputs_of("gold", name) == now for name in MART_INPUTS)


def refresh_gold(ctx: RunContext, silver_ready: bool = False, inputs: str | None = None) -> list[tuple[str, int]]:
    """Rebuild silver inputs (unless already in the lake), then write every mart; the first failure stops.
    `inputs` tells later runs which raw tables the marts came from."""
    if not silver_ready:
        refresh_silver(ctx, GOLD_INPUTS)
    marts = build_marts(ctx, _silver_from_lake(ctx), share_stats=True)
    return ctx.lake.write_tables(marts, "gold", ctx.at, inputs=inputs)


def gold_refresh(
    spark: SparkSession,
    raw_root: str | None,
    lake_root: str | None = None,
    at: datetime | None = None,
    from_silver: bool = False,
) -> DataFrame:
    """Rebuild the five marts from the raw tables (without `raw_root`: the snapshots landed in the lake) through their
    silver rules; one row per mart with its count. With `from_silver`, the lake's silver tables are used as they are."""
    ctx = RunContext.create(spark, raw_root, lake_root, at)
    counts = refresh_gold(ctx, from_silver, None if from_silver else raw_inputs(ctx))
    return spark.createDataFrame(counts, "mart STRING, row_count BIGINT")


def _mart(spark, raw_root, name, lake_root=None, at=None) -> DataFrame:
    ctx = RunContext.create(spark, raw_root, lake_root, at)
    ctx.lake.write_table(marts_from_raw(ctx, [name])[name], "gold", name, ctx.at)
    return ctx.lake.read_table("gold", name)


def student_profile(spark: SparkSession, raw_root: str, lake_root: str | None = None, at: datetime | None = None):
    """Student 360 mart (dm_etudiants_complet), written to the lake and read back."""
    return _mart(spark, raw_root, "dm_etudiants_complet", lake_root, at)


def course_performance(spark: SparkSession, raw_root: str, lake_root: str | None = None, at: datetime | None = None):
    """Course performance mart (dm_performance_cours), written to the lake and read back."""
    return _mart(spark, raw_root, "dm_performance_cours", lake_root, at)


def department_stats(spark: SparkSession, raw_root: str, lake_root: str | None = None, at: datetime | None = None):
    """Department mart (dm_stats_departement), written to the lake and read back."""
    return _mart(spark, raw_root, "dm_stats_departement", lake_root, at)


def student_risk(spark: SparkSession, raw_root: str, lake_root: str | None = None, at: datetime | None = None):
    """At-risk students mart (dm_etudiants_risque), written to the lake, read back by descending score."""
    df = _mart(spark, raw_root, "dm_etudiants_risque", lake_root, at)
    return df.orderBy(F.col("score_risque").desc(), F.col("matricule").asc())


def course_satisfaction(spark: SparkSession, raw_root: str, lake_root: str | None = None, at: datetime | None = None):
    """Course satisfaction mart (dm_satisfaction_cours), written to the lake and read back."""
    return _mart(spark, raw_root, "dm_satisfaction_cours", lake_root, at)
