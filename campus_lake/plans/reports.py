"""Report tables computed from the marts: the data behind each dashboard figure and headline figure.

Every report is a DataFrame over the marts. Whole-table figures (histogram range, totals, KPIs) are scalar
sub-queries, so nothing but single values crosses stages, and no mart is ever gathered on one machine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campus_lake import policy
from campus_lake.functions.labels import fill_label
from campus_lake.functions.numeric import mean_parts, round_half_up_units, zero_if_null
from campus_lake.operators.relational import histogram, top_k, value_shares
from campus_lake.plans import marts as M
from campus_lake.plans import silver as S
from campus_lake.plans.sqlparts import mean_sql, with_ctes

# Schemas of the marts, used when a mart is missing and reads as empty.
MART_DDL = {
    "dm_etudiants_complet": (
        "id BIGINT, matricule STRING, nom_complet STRING, email STRING, annee_etude BIGINT, niveau STRING, "
        "statut STRING, moyenne_generale DOUBLE, departement_nom STRING, departement_code STRING, "
        "moyenne_notes_calculee DOUBLE, nb_cours_passes BIGINT, nb_cours_admis BIGINT, "
        "taux_reussite_pct DOUBLE, nb_absences BIGINT, nb_absences_injustifiees BIGINT"
    ),
    "dm_performance_cours": (
        "id BIGINT, code STRING, intitule STRING, credits BIGINT, heures_total BIGINT, semestre STRING, "
        "departement_id BIGINT, nb_inscrits BIGINT, moyenne_classe DOUBLE, ecart_type DOUBLE, "
        "note_min DOUBLE, note_max DOUBLE, taux_reussite_pct DOUBLE"
    ),
    "dm_stats_departement": (
        "id BIGINT, nom STRING, code STRING, responsable STRING, budget DOUBLE, nb_etudiants BIGINT, "
        "nb_actifs BIGINT, moyenne_departement DOUBLE, nb_boursiers_potentiels BIGINT, nb_cours BIGINT"
    ),
    "dm_etudiants_risque": (
        "matricule STRING, nom_complet STRING, niveau STRING, departement_id BIGINT, moyenne DOUBLE, "
        "nb_absences BIGINT, absences_injustifiees BIGINT, score_risque BIGINT, niveau_risque STRING"
    ),
    "dm_satisfaction_cours": (
        "cours_code STRING, cours_intitule STRING, annee_academique STRING, nb_repondants BIGINT, "
        "note_globale_moy DOUBLE, nb_recommandations BIGINT, nb_satisfaits BIGINT, "
        "taux_recommandation_pct DOUBLE, taux_satisfaction_pct DOUBLE"
    ),
}


def department_report(m3: DataFrame) -> DataFrame:
    """Department overview: counts, mean average and budget (NULL shown as 0), budget in millions."""
    budget = zero_if_null(F.col("budget").cast("double"))
    return m3.select(
        "nom",
        "code",
        "nb_etudiants",
        "nb_actifs",
        zero_if_null(F.col("moyenne_departement").cast("double")).cast("double").alias("moyenne_departement"),
        "nb_cours",
        budget.cast("double").alias("budget"),
        (budget / F.lit(1_000_000.0)).alias("budget_millions"),
        "id",
    )


def average_distribution(m1: DataFrame, bins: int = policy.HISTOGRAM_BINS) -> DataFrame:
    """Histogram of stored general averages in `bins` equal-width bins, with the overall mean.

    lo and hi are the smallest and largest values, widened by 0.5 each way when equal. The last bin is
    closed. Empty bins are kept; with no values there are no rows. The range, count and mean are scalar
    sub-queries of one aggregate, so the report is a single lazy plan.
    """
    vals = m1.select(F.col("moyenne_generale").alias("x")).where(F.col("x").isNotNull())
    stats = vals.agg(F.min("x").alias("lo0"), F.max("x").alias("hi0"), *mean_parts("x", "m"))
    same = F.col("lo0") == F.col("hi0")
    lo = stats.select(F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0"))).scalar()
    hi = stats.select(F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0"))).scalar()
    n = stats.select("m__n").scalar()
    mean = stats.select(round_half_up_units(F.col("m__units"), F.col("m__n"), 1, 2)).scalar()
    return (
        histogram(vals, "x", bins, lo, hi, "nb_etudiants")
        .where(n > 0)
        .withColumn("moyenne_globale", mean)
        .orderBy("bin")
    )


def average_by_level(m1: DataFrame) -> DataFrame:
    """Mean stored general average and student count per study level, ordered by level label."""
    return (
        m1.groupBy("niveau")
        .agg(F.count(F.lit(1)).alias("nb_etudiants"), *mean_parts("moyenne_generale", "m"))
        .select("niveau", "nb_etudiants", round_half_up_units(F.col("m__units"), F.col("m__n"), 2, 2).alias("moyenne"))
        .orderBy("niveau")
    )


def risk_distribution(m4: DataFrame) -> DataFrame:
    """Students per risk level with a whole-number share (halves to even), largest count first."""
    shares = value_shares(m4, "niveau_risque", "nb_etudiants", "__share")
    return shares.select("niveau_risque", "nb_etudiants", F.bround("__share", 0).alias("pct"))


def risk_watchlist(m4: DataFrame, k: int = policy.WATCHLIST_SIZE) -> DataFrame:
    """The k highest-scoring students at Critique or Élevé risk, ranked (ties by registration number)."""
    order = [F.col("score_risque").desc(), F.col("matricule").asc()]
    top = top_k(m4, order, k, where=F.col("niveau_risque").isin(*policy.AT_RISK_LEVELS))
    # The window only ever sees the k rows kept by the limit.
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rang"),
        "matricule",
        "nom_complet",
        "niveau",
        "moyenne",
        "absences_injustifiees",
        "score_risque",
        "niveau_risque",
    )


def course_ranking(m2: DataFrame) -> DataFrame:
    """Courses with a class mean, weakest first, flagged when the mean is below the pass mark."""
    return (
        m2.where(F.col("moyenne_classe").isNotNull())
        .select(
            "id",
            "code",
            "intitule",
            "moyenne_classe",
            "taux_reussite_pct",
            "nb_inscrits",
            (F.col("moyenne_classe") < F.lit(policy.PASS_MARK)).alias("en_difficulte"),
        )
        .orderBy("moyenne_classe", "id")
    )


def pass_rate_report(m2: DataFrame, keep_ungraded: bool = False) -> DataFrame:
    """Pass rate per course as text; graded courses only unless `keep_ungraded` (then 'N/A' when missing)."""
    src = m2 if keep_ungraded else m2.where(F.col("taux_reussite_pct").isNotNull())
    return src.select(
        "id",
        "code",
        "intitule",
        "nb_inscrits",
        fill_label("moyenne_classe").alias("moyenne_txt"),
        fill_label("taux_reussite_pct").alias("taux_txt"),
    )


def satisfaction_report(m5: DataFrame, target: float = policy.SATISFACTION_TARGET_PCT) -> DataFrame:
    """Satisfaction per course (NULL rates as 0) against a target percentage."""
    rec = zero_if_null(F.col("taux_recommandation_pct")).cast("double")
    sat = zero_if_null(F.col("taux_satisfaction_pct")).cast("double")
    return m5.select(
        "cours_code",
        "cours_intitule",
        "annee_academique",
        "nb_repondants",
        "note_globale_moy",
        rec.alias("taux_recommandation_pct"),
        sat.alias("taux_satisfaction_pct"),
        (sat >= F.lit(target)).alias("atteint_objectif_satisfaction"),
        (rec >= F.lit(target)).alias("atteint_objectif_recommandation"),
    )


def kpi_summary(
    spark: SparkSession, m1: DataFrame, m2: DataFrame, m3: DataFrame, m4: DataFrame, m5: DataFrame
) -> DataFrame:
    """One row of headline figures; a figure over an empty mart is 0."""
    avg = m1.agg(*mean_parts("moyenne_generale", "m")).select(
        round_half_up_units(F.col("m__units"), F.col("m__n"), 2, 2)
    )
    sat = m5.agg(*mean_parts("taux_satisfaction_pct", "s", scale=1)).select(
        round_half_up_units(F.col("s__units"), F.col("s__n"), 1, 1)
    )
    at_risk = m4.where(F.col("niveau_risque").isin(*policy.AT_RISK_LEVELS)).select(F.count(F.lit(1)))
    return spark.range(1).select(
        m1.select(F.count(F.lit(1))).scalar().alias("nb_etudiants"),
        m3.select(F.count(F.lit(1))).scalar().alias("nb_departements"),
        m2.select(F.count(F.lit(1))).scalar().alias("nb_cours"),
        F.coalesce(avg.scalar(), F.lit(0.0)).alias("moyenne_generale"),
        at_risk.scalar().alias("nb_a_risque"),
        F.coalesce(sat.scalar(), F.lit(0.0)).alias("satisfaction_moyenne"),
    )


REPORT_NAMES = [
    "department_report",
    "average_distribution",
    "average_by_level",
    "risk_distribution",
    "risk_watchlist",
    "course_ranking",
    "pass_rate_report",
    "satisfaction_report",
    "kpi_summary",
]


def report_builders(spark: SparkSession, marts: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """A function building each report table from the marts keyed by their lake names.

    Some reports read a few aggregate figures while they are built, so building is deferred to the caller.
    """
    m1 = marts["dm_etudiants_complet"]
    m2 = marts["dm_performance_cours"]
    m3 = marts["dm_stats_departement"]
    m4 = marts["dm_etudiants_risque"]
    m5 = marts["dm_satisfaction_cours"]
    return {
        "department_report": lambda: department_report(m3),
        "average_distribution": lambda: average_distribution(m1),
        "average_by_level": lambda: average_by_level(m1),
        "risk_distribution": lambda: risk_distribution(m4),
        "risk_watchlist": lambda: risk_watchlist(m4),
        "course_ranking": lambda: course_ranking(m2),
        "pass_rate_report": lambda: pass_rate_report(m2),
        "satisfaction_report": lambda: satisfaction_report(m5),
        "kpi_summary": lambda: kpi_summary(spark, m1, m2, m3, m4, m5),
    }


def all_reports(spark: SparkSession, marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every report table, from the marts keyed by their lake names."""
    return {name: build() for name, build in report_builders(spark, marts).items()}


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports, built on the marts' reference SQL.


def _mart_ctes(*names: str) -> dict[str, str]:
    sql = {
        "m1": M.STUDENT_PROFILE_SQL,
        "m2": M.COURSE_PERFORMANCE_SQL,
        "m3": M.DEPARTMENT_STATS_SQL,
        "m4": M.STUDENT_RISK_SQL,
        "m5": M.COURSE_SATISFACTION_SQL,
    }
    return {n: sql[n] for n in names}


DEPARTMENT_REPORT_SQL = with_ctes(
    """SELECT nom, code, nb_etudiants, nb_actifs, coalesce(moyenne_departement, 0) AS moyenne_departement,
  nb_cours, CAST(coalesce(budget, 0) AS DOUBLE) AS budget, coalesce(budget, 0) / 1000000.0 AS budget_millions, id
FROM m3""",
    _mart_ctes("m3"),
)

AVERAGE_DISTRIBUTION_SQL = with_ctes(
    """SELECT b.bin, s.lo + (b.bin - 1) * (s.hi - s.lo) / 10.0 AS borne_inf, s.lo + b.bin * (s.hi - s.lo) / 10.0 AS borne_sup,
  CAST(coalesce(c.n, 0) AS BIGINT) AS nb_etudiants, s.moyenne_globale
FROM stats s
CROSS JOIN (SELECT CAST(range AS BIGINT) AS bin FROM range(1, 11)) b
LEFT JOIN (
  SELECT CAST(least(floor(10 * (x - lo) / (hi - lo)) + 1, 10) AS BIGINT) AS bin, count(*) AS n
  FROM (SELECT moyenne_generale AS x FROM m1 WHERE moyenne_generale IS NOT NULL), stats GROUP BY 1
) c ON c.bin = b.bin
WHERE s.n > 0
ORDER BY b.bin""",
    {
        **_mart_ctes("m1"),
        "stats": f"""SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
  CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
  {mean_sql('x', 1, 2)} AS moyenne_globale, count(x) AS n
FROM (SELECT moyenne_generale AS x FROM m1 WHERE moyenne_generale IS NOT NULL)""",
    },
)

AVERAGE_BY_LEVEL_SQL = with_ctes(
    f"""SELECT niveau, CAST(count(*) AS BIGINT) AS nb_etudiants, {mean_sql('moyenne_generale')} AS moyenne
FROM m1 GROUP BY niveau ORDER BY niveau""",
    _mart_ctes("m1"),
)

RISK_DISTRIBUTION_SQL = with_ctes(
    """SELECT niveau_risque, CAST(count(*) AS BIGINT) AS nb_etudiants,
  round_even(CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM m4) * 100, 0) AS pct
FROM m4 GROUP BY niveau_risque ORDER BY nb_etudiants DESC, niveau_risque""",
    _mart_ctes("m4"),
)

RISK_WATCHLIST_SQL = with_ctes(
    """SELECT CAST(row_number() OVER (ORDER BY score_risque DESC, matricule) AS BIGINT) AS rang, matricule,
  nom_complet, niveau, moyenne, absences_injustifiees, score_risque, niveau_risque
FROM m4 WHERE niveau_risque IN ('Critique', 'Élevé')
ORDER BY score_risque DESC, matricule LIMIT 8""",
    _mart_ctes("m4"),
)

COURSE_RANKING_SQL = with_ctes(
    """SELECT id, code, intitule, moyenne_classe, taux_reussite_pct, nb_inscrits, moyenne_classe < 10 AS en_difficulte
FROM m2 WHERE moyenne_classe IS NOT NULL ORDER BY moyenne_classe, id""",
    _mart_ctes("m2"),
)

PASS_RATE_REPORT_SQL = with_ctes(
    """SELECT id, code, intitule, nb_inscrits, coalesce(CAST(moyenne_classe AS VARCHAR), 'N/A') AS moyenne_txt,
  coalesce(CAST(taux_reussite_pct AS VARCHAR), 'N/A') AS taux_txt
FROM m2 WHERE taux_reussite_pct IS NOT NULL""",
    _mart_ctes("m2"),
)

SATISFACTION_REPORT_SQL = with_ctes(
    """SELECT cours_code, cours_intitule, annee_academique, nb_repondants, note_globale_moy,
  coalesce(taux_recommandation_pct, 0) AS taux_recommandation_pct,
  coalesce(taux_satisfaction_pct, 0) AS taux_satisfaction_pct,
  coalesce(taux_satisfaction_pct, 0) >= 80 AS atteint_objectif_satisfaction,
  coalesce(taux_recommandation_pct, 0) >= 80 AS atteint_objectif_recommandation
FROM m5""",
    _mart_ctes("m5"),
)

KPI_SUMMARY_SQL = with_ctes(
    f"""SELECT (SELECT CAST(count(*) AS BIGINT) FROM m1) AS nb_etudiants,
  (SELECT CAST(count(*) AS BIGINT) FROM m3) AS nb_departements,
  (SELECT CAST(count(*) AS BIGINT) FROM m2) AS nb_cours,
  coalesce((SELECT {mean_sql('moyenne_generale')} FROM m1), 0.0) AS moyenne_generale,
  (SELECT CAST(count(*) AS BIGINT) FROM m4 WHERE niveau_risque IN ('Critique', 'Élevé')) AS nb_a_risque,
  coalesce((SELECT {mean_sql('taux_satisfaction_pct', 1, 1)} FROM m5), 0.0) AS satisfaction_moyenne""",
    _mart_ctes("m1", "m2", "m3", "m4", "m5"),
)


# Row count of every report table.
REPORT_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS row_count FROM (\n{sql}\n) q"
    for name, sql in [
        ("department_report", DEPARTMENT_REPORT_SQL),
        ("average_distribution", AVERAGE_DISTRIBUTION_SQL),
        ("average_by_level", AVERAGE_BY_LEVEL_SQL),
        ("risk_distribution", RISK_DISTRIBUTION_SQL),
        ("risk_watchlist", RISK_WATCHLIST_SQL),
        ("course_ranking", COURSE_RANKING_SQL),
        ("pass_rate_report", PASS_RATE_REPORT_SQL),
        ("satisfaction_report", SATISFACTION_REPORT_SQL),
        ("kpi_summary", KPI_SUMMARY_SQL),
    ]
)

# Row count of every table of a whole refresh, by layer.
END_TO_END_REFRESH_SQL = f"""SELECT 'silver' AS layer, table_name, row_count FROM (
{S.SILVER_REFRESH_SQL}
) s
UNION ALL
SELECT 'gold' AS layer, mart AS table_name, row_count FROM (
{M.GOLD_REFRESH_SQL}
) g
UNION ALL
SELECT 'report' AS layer, report AS table_name, row_count FROM (
{REPORT_REFRESH_SQL}
) r"""
