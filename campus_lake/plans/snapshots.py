"""Inventory, column profile and change history of the raw snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from campus_lake.functions.dates import snapshot_id
from campus_lake.functions.numeric import pct
from campus_lake.operators.snapshots import SNAPSHOT
from campus_lake.schemas import RAW_TABLES, SOURCE_OF


def snapshot_manifest(raw_by_table: dict[str, DataFrame]) -> DataFrame:
    """Source, dataset, time and row count of every snapshot, with per-source snapshot and row totals."""
    parts = [
        df.groupBy("extracted_at").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(SOURCE_OF[t]).alias("source"), F.lit(t).alias("dataset"), "extracted_at", "row_count"
        )
        for t, df in raw_by_table.items()
    ]
    per_snapshot = reduce(DataFrame.unionByName, parts)
    # One row per snapshot: the window sees only the small inventory, never raw rows.
    by_source = Window.partitionBy("source")
    return per_snapshot.select(
        "source",
        "dataset",
        "extracted_at",
        snapshot_id("extracted_at").alias("snapshot_id"),
        "row_count",
        F.count(F.lit(1)).over(by_source).alias("source_snapshots"),
        F.sum("row_count").over(by_source).alias("source_rows"),
    )


# Distinct-count sketch size, as log2 of its registers: about 1 % standard error.
PROFILE_LG_REGISTERS = 14


def column_profile(raw_by_table: dict[str, DataFrame]) -> DataFrame:
    """NULL share of every column in every snapshot, its change since the table's previous snapshot, and an estimate of
    the distinct values. Each table is read once, and only sketches and counts are shuffled."""

    def profile(name: str, df: DataFrame) -> DataFrame:
        def content(field) -> Column:
            """A hash that tells values apart, NULL for NULL; nested values count by their text, field names included."""
            c = F.col(field.name)
            if isinstance(field.dataType, (StructType, ArrayType)):
                c = F.to_json(c, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
            return F.when(F.col(field.name).isNotNull(), F.xxhash64(c))

        fields = [f for f in df.schema.fields if f.name != SNAPSHOT]
        counted = df.groupBy(SNAPSHOT).agg(
            F.count(F.lit(1)).alias("nb_lignes"),
            *[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)],
            *[F.hll_sketch_agg(content(f), PROFILE_LG_REGISTERS).alias(f"d{i}") for i, f in enumerate(fields)],
        )
        columns = [
            F.struct(
                F.lit(f.name).alias("colonne"),
                F.col(f"n{i}").alias("nb_nuls"),
                F.hll_sketch_estimate(f"d{i}").alias("nb_distinctes_approx"),
            )
            for i, f in enumerate(fields)
        ]
        return counted.select(F.lit(name).alias("table_name"), SNAPSHOT, "nb_lignes", F.inline(F.array(*columns)))

    rows = reduce(DataFrame.unionByName, [profile(*t) for t in raw_by_table.items()])
    in_order = Window.partitionBy("table_name", "colonne").orderBy(SNAPSHOT)
    share = rows.withColumn("taux_nuls_pct", pct("nb_nuls", "nb_lignes", 2))
    return share.select(
        "table_name",
        SNAPSHOT,
        "colonne",
        "nb_lignes",
        "nb_nuls",
        "taux_nuls_pct",
        F.round(F.col("taux_nuls_pct") - F.lag("taux_nuls_pct").over(in_order), 2).alias("derive_nuls"),
        "nb_distinctes_approx",
    )


def _manifest_sql() -> str:
    rows = "\nUNION ALL\n".join(
        f"SELECT '{SOURCE_OF[t]}' AS source, '{t}' AS dataset, extracted_at, CAST(count(*) AS BIGINT) AS row_count "
        f"FROM {t} GROUP BY extracted_at"
        for t in RAW_TABLES
    )
    return f"""SELECT source, dataset, extracted_at, strftime(extracted_at, '%Y%m%d_%H%M%S') AS snapshot_id, row_count,
  CAST(count(*) OVER (PARTITION BY source) AS BIGINT) AS source_snapshots,
  CAST(sum(row_count) OVER (PARTITION BY source) AS BIGINT) AS source_rows
FROM ({rows}) s"""


SNAPSHOT_MANIFEST_SQL = _manifest_sql()

LATEST_SNAPSHOT_SQL = "SELECT * FROM etudiants WHERE extracted_at = (SELECT max(extracted_at) FROM etudiants)"

SNAPSHOT_DIFF_SQL = """WITH runs AS (SELECT DISTINCT extracted_at FROM etudiants ORDER BY 1 DESC LIMIT 2),
o AS (SELECT DISTINCT * EXCLUDE (extracted_at) FROM etudiants WHERE extracted_at = (SELECT min(extracted_at) FROM runs)),
n AS (SELECT DISTINCT * EXCLUDE (extracted_at) FROM etudiants WHERE extracted_at = (SELECT max(extracted_at) FROM runs))
SELECT CAST(coalesce(o.id, n.id) AS VARCHAR) AS record_id,
  CASE WHEN o.id IS NULL THEN 'inserted' WHEN n.id IS NULL THEN 'deleted' ELSE 'updated' END AS change
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o IS DISTINCT FROM n"""

STUDENT_HISTORY_SQL = """WITH runs AS (SELECT extracted_at AS run, row_number() OVER (ORDER BY extracted_at) AS idx
    FROM (SELECT DISTINCT extracted_at FROM etudiants)),
r AS (SELECT DISTINCT e.*, runs.idx FROM etudiants e JOIN runs ON e.extracted_at = runs.run),
s AS (SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
    OR (lag(matricule) OVER w, lag(nom) OVER w, lag(prenom) OVER w, lag(date_naissance) OVER w, lag(email) OVER w,
        lag(departement_id) OVER w, lag(annee_etude) OVER w, lag(statut) OVER w, lag(moyenne_generale) OVER w,
        lag(created_at) OVER w) IS DISTINCT FROM
       (matricule, nom, prenom, date_naissance, email, departement_id, annee_etude, statut, moyenne_generale, created_at)
    THEN 1 ELSE 0 END AS start
  FROM r WINDOW w AS (PARTITION BY id ORDER BY idx)),
v AS (SELECT *, sum(start) OVER (PARTITION BY id ORDER BY idx) AS version FROM s),
g AS (SELECT id, arg_min(matricule, idx) AS matricule, arg_min(nom, idx) AS nom, arg_min(prenom, idx) AS prenom,
  arg_min(date_naissance, idx) AS date_naissance, arg_min(email, idx) AS email,
  arg_min(departement_id, idx) AS departement_id, arg_min(annee_etude, idx) AS annee_etude,
  arg_min(statut, idx) AS statut, arg_min(moyenne_generale, idx) AS moyenne_generale,
  arg_min(created_at, idx) AS created_at, min(extracted_at) AS valid_from, max(idx) AS last_idx
FROM v GROUP BY id, version)
SELECT g.* EXCLUDE (last_idx), runs.run AS valid_to, runs.run IS NULL AS est_courant
FROM g LEFT JOIN runs ON runs.idx = g.last_idx + 1"""


def _landed_sql(source: str, dataset: str, table: str, cond: str = "TRUE") -> str:
    """Manifest row of one dataset landed from a table's newest run (repeated rows included)."""
    return (
        f"SELECT '{source}' AS source, '{dataset}' AS dataset, strftime(max(extracted_at), '%Y%m%d_%H%M%S') "
        f"AS snapshot_id, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS row_count FROM {table} "
        f"WHERE extracted_at = (SELECT max(extracted_at) FROM {table})"
    )


# Manifest rows of landing each source's newest run (REST requests with week 1 and year 2024-2025).
LAND_RELATIONAL_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    _landed_sql("postgresql", t, t) for t in ["departements", "etudiants", "enseignants", "cours", "inscriptions", "notes"]
)
LAND_DOCUMENT_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    _landed_sql("mongodb", t, t) for t in ["feedbacks_cours", "candidatures"]
)
LAND_REST_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    [
        _landed_sql("api_rest", "emplois_du_temps", "emplois_du_temps", "semaine = 1"),
        _landed_sql("api_rest", "absences", "absences"),
        _landed_sql("api_rest", "absences_non_justifiees", "absences", "justifiee = false"),
        _landed_sql("api_rest", "bourses_2024_2025", "bourses", "annee_academique = '2024-2025'"),
    ]
)
INGESTION_RUN_SQL = "\nUNION ALL\n".join(
    [LAND_RELATIONAL_SNAPSHOT_SQL, LAND_DOCUMENT_SNAPSHOT_SQL, LAND_REST_SNAPSHOT_SQL]
)
