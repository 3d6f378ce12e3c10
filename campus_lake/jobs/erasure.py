"""Erase people whom the source has deleted: a new lake without any row about them, or anything built from such rows."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_lake.functions.text import normalize_lower
from campus_lake.jobs.context import RunContext
from campus_lake.jobs.gold import refresh_gold
from campus_lake.jobs.silver import refresh_silver
from campus_lake.operators.snapshots import newest_rows, run_times, snapshot_at
from campus_lake.schemas import SOURCE_OF
from campus_lake.sources.bronze import Bronze
from campus_lake.sources.lake import Lake, remove_folder, run_concurrently

# How the rows of a table name a student: by id, registration number or email.
PERSONAL = {
    "etudiants": ("id", "id"),
    "inscriptions": ("id", "etudiant_id"),
    "notes": ("id", "etudiant_id"),
    "absences": ("matricule", "etudiant_matricule"),
    "bourses": ("matricule", "etudiant_matricule"),
    "feedbacks_cours": ("matricule", "etudiant_matricule"),
    "candidatures": ("email", "candidat.email"),
}
OTHER = ("departements", "cours")


def erased_keys(students: DataFrame) -> dict[str, DataFrame]:
    """Ids that an earlier snapshot of the students holds and the newest does not, and the registration numbers and emails
    that no other student has ever had. Numbers and emails compare without case and surrounding spaces."""
    stays = newest_rows(students).select("id").distinct().withColumn("stays", F.lit(True))
    marked = students.join(stays, "id", "left").fillna(False, ["stays"])

    def only_erased(key: Column) -> DataFrame:
        keys = marked.select(key.alias("key"), "stays").where("key IS NOT NULL AND CAST(key AS string) <> ''")
        return keys.groupBy("key").agg(F.max("stays").alias("stays")).where("NOT stays").select("key")

    return {"id": only_erased(F.col("id")), "matricule": only_erased(normalize_lower("matricule")), "email": only_erased(normalize_lower("email"))}


def written_keys(lake: Lake, students: DataFrame) -> dict[str, DataFrame]:
    """The erased keys, written to a lake first: so they are known to be few, and are sent to the rows of the other tables
    instead of shuffling these."""
    keys = erased_keys(students)
    lake.write_tables(keys, "erased_keys")
    return {kind: lake.read_table("erased_keys", kind) for kind in keys}


def rows_left(rows: DataFrame, table: str, keys: dict[str, DataFrame]) -> DataFrame:
    """The rows of a personal table that name no erased student."""
    kind, column = PERSONAL[table]
    key = F.col(column) if kind == "id" else normalize_lower(column)
    return rows.withColumn("__key", key).join(keys[kind], F.col("__key") == F.col("key"), "left_anti").drop("__key")


def erase_students(
    spark: SparkSession, raw_root: str | None, lake_root: str | None = None, new_root: str | None = None
) -> DataFrame:
    """Write a new lake from the raw tables, or from the snapshots landed in the lake, without the rows about students
    deleted at the source: every snapshot anew, with its manifest row, then silver and marts from these. Returns the rows
    of each personal table before, erased and left.

    No file of the new lake ever held an erased row. The tables of the old lake and the raw tables are not touched: remove them once the new
    one is in use. A run that stopped is completed by the next one, which lands only what is missing.
    """
    ctx = RunContext.create(spark, raw_root, lake_root)
    new_root = new_root or f"{ctx.lake.root}/erased/{ctx.raw.digest([*PERSONAL, *OTHER])[:16]}"
    new = RunContext.create(spark, None, new_root, ctx.at)
    bronze = Bronze(new.lake)
    # The keys name erased students, so they are kept outside the new lake, and only for this run.
    kept = Lake(spark, f"{ctx.lake.root}/work/{uuid.uuid4().hex}")
    counts = []

    def erase(table: str) -> None:
        rows = ctx.raw[table]
        left = rows_left(rows, table, keys) if table in PERSONAL else rows
        landed = [bronze.land(snapshot_at(left, at).drop("extracted_at"), SOURCE_OF[table], table, at).first()["row_count"] for at in run_times(rows)]
        if table in PERSONAL:
            before, after = rows.count(), sum(landed)
            counts.append((table, before, before - after, after))

    try:
        keys = written_keys(kept, ctx.raw["etudiants"])
        run_concurrently([partial(erase, t) for t in [*PERSONAL, *OTHER]])
    finally:
        remove_folder(spark, kept.root)
    refresh_silver(new)
    refresh_gold(new, silver_ready=True)
    return spark.createDataFrame(sorted(counts), "table_name string, nb_lignes bigint, nb_effacees bigint, nb_restantes bigint")


def _counts_sql(table: str) -> str:
    kind, column = PERSONAL[table]
    key = column if kind == "id" else f"lower(trim({column}))"
    return f"""SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS nb_lignes, CAST(count(k) AS BIGINT) AS nb_effacees,
  CAST(count(*) - count(k) AS BIGINT) AS nb_restantes FROM {table} LEFT JOIN g_{kind} ON k = {key}"""


_GONE = """SELECT {0} AS k FROM s WHERE {0} IS NOT NULL AND CAST({0} AS VARCHAR) <> '' GROUP BY 1 HAVING bool_and(gone)"""

ERASE_STUDENTS_SQL = f"""WITH s AS (SELECT *, id NOT IN (SELECT id FROM etudiants
  WHERE extracted_at = (SELECT max(extracted_at) FROM etudiants)) AS gone FROM etudiants),
g_id AS ({_GONE.format('id')}), g_matricule AS ({_GONE.format('lower(trim(matricule))')}), g_email AS ({_GONE.format('lower(trim(email))')})
""" + "\nUNION ALL\n".join(map(_counts_sql, PERSONAL))
