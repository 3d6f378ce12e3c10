"""Silver cleaning rules: raw snapshots in, one typed, validated and normalised row per record out.

Each table follows the same shape:

1. snapshot rule - for each id, only its newest run counts, so a key edited between runs (a renamed
   code, a grade moved to another course) leaves only its newest version;
2. deduplication on the business key with a deterministic survivor (newest run, then highest id; rows
   equal in both are copies, so only those two columns are read for it);
3. validation - a rejected survivor removes its key (it is not replaced by an older valid row);
4. normalisation and derived columns.

Steps 1-2 are `deduplicated_<table>`, step 3's checks are `validation_checks(table)`; `clean_<table>` applies all,
and `quarantine` lists what validation rejects with the first failing rule, from the same definitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campus_lake import policy
from campus_lake.functions.dates import parse_ymd_date
from campus_lake.functions.labels import band, flag_at_least, label_codes
from campus_lake.functions.text import join_words, normalize_lower, normalize_title, normalize_upper
from campus_lake.operators.dedupe import dedupe, snapshot_order
from campus_lake.plans.sqlparts import initcap_sql, newest_per_id_sql

# Business key that identifies a record of each silver table.
BUSINESS_KEYS = {
    "etudiants": ["matricule"],
    "cours": ["code"],
    "notes": ["etudiant_id", "cours_id", "annee_academique"],
    "inscriptions": ["etudiant_id", "cours_id", "annee_academique"],
    "departements": ["code"],
    "feedbacks_cours": ["_id"],
    "absences": ["id"],
    "bourses": ["id"],
}



def validation_checks(table: str) -> list[tuple[str, Column]]:
    """Validation checks in the order they are tried: (rule name, condition that rejects the row)."""
    return _validation().get(table, [])


def _validation() -> dict[str, list[tuple[str, Column]]]:
    return {
    "etudiants": [
        ("email_null", F.col("email").isNull()),
        ("statut_invalid", ~F.coalesce(F.col("statut").isin(*policy.VALID_STUDENT_STATUSES), F.lit(False))),
    ],
    "cours": [("intitule_null", F.col("intitule").isNull())],
    "notes": [
        ("note_finale_null", F.col("note_finale").isNull()),
        (
            "note_finale_out_of_range",
            ~F.col("note_finale").between(policy.GRADE_MIN, policy.GRADE_MAX),
        ),
    ],
    "feedbacks_cours": [
        ("cours_code_null", F.col("cours_code").isNull()),
        ("note_globale_null", F.col("note_globale").isNull()),
        (
            "note_globale_out_of_range",
            ~F.col("note_globale").between(policy.RATING_MIN, policy.RATING_MAX),
        ),
    ],
    }


def deduplicated(raw: DataFrame, table: str, current: bool = False) -> DataFrame:
    """Steps 1-2: newest version of each id, then one survivor per business key.

    Rows of one id and run are verbatim copies, so step 1 keeps a single one of them (`row_number`, not
    `rank`): the partial window limit then cuts even a huge group of copies to one row per map task before
    the shuffle. Step 2 would collapse the copies anyway, so the result is the same. That is why step 1 is left out when
    `raw` is `current`: when it holds the rows of each id's newest run only.
    """
    id_col = "_id" if table == "feedbacks_cours" else "id"
    keys = BUSINESS_KEYS[table]
    order = snapshot_order(id_col)
    if current or keys == [id_col]:
        # One window does both: the newest run comes first in the survivor order.
        return dedupe(raw, keys, order)
    return dedupe(dedupe(raw, [id_col], order), keys, order)


def passes_validation(table: str) -> Column:
    """True when no check of the table rejects the row."""
    checks = validation_checks(table)
    ok = F.lit(True)
    for _, bad in checks:
        ok = ok & ~F.coalesce(bad, F.lit(False))
    return ok


def first_failed_rule(table: str) -> Column:
    """Name of the first check that rejects the row, NULL when it passes."""
    out = None
    for rule, bad in validation_checks(table):
        cond = F.coalesce(bad, F.lit(False))
        out = F.when(cond, F.lit(rule)) if out is None else out.when(cond, F.lit(rule))
    return F.lit(None).cast("string") if out is None else out


def clean_students(raw: DataFrame, current: bool = False) -> DataFrame:
    """Students: one per registration number, valid email and status, normalised names, level and flag."""
    s = deduplicated(raw, "etudiants", current).where(passes_validation("etudiants"))
    prenom = normalize_title("prenom")
    nom = normalize_upper("nom")
    return s.withColumns(
        {
            "email": normalize_lower("email"),
            "nom": nom,
            "prenom": prenom,
        }
    ).withColumns(
        {
            "nom_complet": join_words("prenom", "nom"),
            "est_boursier_potentiel": flag_at_least("moyenne_generale", policy.SCHOLARSHIP_AVERAGE),
            "niveau": label_codes("annee_etude", policy.LEVEL_BY_YEAR, policy.UNKNOWN_LEVEL),
        }
    )


def clean_courses(raw: DataFrame, current: bool = False) -> DataFrame:
    """Courses: one per raw code, titled, with a trimmed upper-case code and total teaching hours."""
    c = deduplicated(raw, "cours", current).where(passes_validation("cours"))
    return c.withColumns(
        {
            "code": normalize_upper("code"),
            "heures_total": F.col("heures_cm") + F.col("heures_td") + F.col("heures_tp"),
        }
    )


def clean_grades(raw: DataFrame, current: bool = False) -> DataFrame:
    """Grades: one valid final grade per student, course and year, with pass flag and honours band."""
    g = deduplicated(raw, "notes", current).where(passes_validation("notes"))
    return g.withColumns(
        {
            "est_admis": flag_at_least("note_finale", policy.PASS_MARK),
            "mention_calculee": band("note_finale", policy.HONOURS_BANDS, policy.HONOURS_FAIL),
        }
    )


def clean_enrolments(raw: DataFrame, current: bool = False) -> DataFrame:
    """Enrolments: one per student, course and year; nothing else changes."""
    return deduplicated(raw, "inscriptions", current)


def clean_departments(raw: DataFrame, current: bool = False) -> DataFrame:
    """Departments: one per raw code, upper-cased without trimming."""
    return deduplicated(raw, "departements", current).withColumn("code", normalize_upper("code", trim=False))


def clean_feedback(raw: DataFrame, current: bool = False) -> DataFrame:
    """Feedback documents: one per document, with a course code, a 0-5 rating and a satisfaction flag."""
    f = deduplicated(raw, "feedbacks_cours", current).where(passes_validation("feedbacks_cours"))
    return f.withColumn("satisfait", flag_at_least("note_globale", policy.SATISFIED_RATING))


def clean_absences(raw: DataFrame, current: bool = False) -> DataFrame:
    """Absences: one per id (newest run wins) with the date parsed; malformed dates become NULL."""
    return deduplicated(raw, "absences", current).withColumn("date", parse_ymd_date("date"))


def clean_scholarships(raw: DataFrame, year: str | None = policy.DEFAULT_SCHOLARSHIP_YEAR) -> DataFrame:
    """Scholarships of one academic year (all years when `year` is None), one per id, with annual amount."""
    b = raw if year is None else raw.where(F.col("annee_academique") == F.lit(year))
    return deduplicated(b, "bourses").withColumn(
        "montant_annuel", F.col("montant_mensuel") * F.col("duree_mois")
    )


# Silver table name -> (raw table, cleaning function).
SILVER_TABLES = {
    "etudiants": ("etudiants", clean_students),
    "cours": ("cours", clean_courses),
    "notes": ("notes", clean_grades),
    "inscriptions": ("inscriptions", clean_enrolments),
    "departements": ("departements", clean_departments),
    "feedbacks_cours": ("feedbacks_cours", clean_feedback),
    "absences": ("absences", clean_absences),
    "bourses": ("bourses", clean_scholarships),
}

QUARANTINE_TABLES = ["etudiants", "cours", "notes", "feedbacks_cours"]


def quarantine(raw_by_table: dict[str, DataFrame]) -> DataFrame:
    """Every deduplicated raw record that validation rejects, with its table and first failing rule."""
    parts = []
    for table in QUARANTINE_TABLES:
        id_col = "_id" if table == "feedbacks_cours" else "id"
        d = deduplicated(raw_by_table[table], table)
        parts.append(
            d.select(
                F.lit(table).alias("table_name"),
                F.col(id_col).cast("string").alias("record_id"),
                first_failed_rule(table).alias("rule"),
            ).where(F.col("rule").isNotNull())
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each cleaning rule returns, over the raw tables as views.

_SURVIVOR = "extracted_at DESC, id DESC"

DEDUPED_STUDENTS_SQL = f"""SELECT * FROM {newest_per_id_sql('etudiants')}
QUALIFY row_number() OVER (PARTITION BY matricule ORDER BY {_SURVIVOR}) = 1"""

CLEAN_STUDENTS_SQL = f"""SELECT id, matricule, upper(trim(nom)) AS nom, {initcap_sql('trim(prenom)')} AS prenom,
  date_naissance, lower(trim(email)) AS email, departement_id, annee_etude, statut, moyenne_generale,
  created_at, extracted_at,
  concat_ws(' ', {initcap_sql('trim(prenom)')}, upper(trim(nom))) AS nom_complet,
  coalesce(moyenne_generale >= 14, false) AS est_boursier_potentiel,
  CASE annee_etude WHEN 1 THEN 'L1' WHEN 2 THEN 'L2' WHEN 3 THEN 'L3' WHEN 4 THEN 'M1' WHEN 5 THEN 'M2'
    ELSE 'Inconnu' END AS niveau
FROM ({DEDUPED_STUDENTS_SQL}) d
WHERE email IS NOT NULL AND statut IN ('actif', 'suspendu', 'diplome')"""

DEDUPED_COURSES_SQL = f"""SELECT * FROM {newest_per_id_sql('cours')}
QUALIFY row_number() OVER (PARTITION BY code ORDER BY {_SURVIVOR}) = 1"""

CLEAN_COURSES_SQL = f"""SELECT id, upper(trim(code)) AS code, intitule, credits, heures_cm, heures_td, heures_tp,
  enseignant_id, departement_id, semestre, created_at, extracted_at,
  heures_cm + heures_td + heures_tp AS heures_total
FROM ({DEDUPED_COURSES_SQL}) d
WHERE intitule IS NOT NULL"""

DEDUPED_GRADES_SQL = f"""SELECT * FROM {newest_per_id_sql('notes')}
QUALIFY row_number() OVER (PARTITION BY etudiant_id, cours_id, annee_academique ORDER BY {_SURVIVOR}) = 1"""

CLEAN_GRADES_SQL = f"""SELECT *, note_finale >= 10 AS est_admis,
  CASE WHEN note_finale >= 16 THEN 'Très Bien' WHEN note_finale >= 14 THEN 'Bien'
       WHEN note_finale >= 12 THEN 'Assez Bien' WHEN note_finale >= 10 THEN 'Passable' ELSE 'Ajourné' END
    AS mention_calculee
FROM ({DEDUPED_GRADES_SQL}) d
WHERE note_finale BETWEEN 0 AND 20"""

CLEAN_ENROLMENTS_SQL = f"""SELECT * FROM {newest_per_id_sql('inscriptions')}
QUALIFY row_number() OVER (PARTITION BY etudiant_id, cours_id, annee_academique ORDER BY {_SURVIVOR}) = 1"""

CLEAN_DEPARTMENTS_SQL = f"""SELECT id, nom, upper(code) AS code, responsable, budget, created_at, extracted_at
FROM {newest_per_id_sql('departements')}
QUALIFY row_number() OVER (PARTITION BY code ORDER BY {_SURVIVOR}) = 1"""

DEDUPED_FEEDBACK_SQL = """SELECT * FROM feedbacks_cours
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY extracted_at DESC) = 1"""

CLEAN_FEEDBACK_SQL = f"""SELECT *, note_globale >= 3.5 AS satisfait
FROM ({DEDUPED_FEEDBACK_SQL}) d
WHERE cours_code IS NOT NULL AND note_globale BETWEEN 0 AND 5"""

CLEAN_ABSENCES_SQL = """SELECT id, etudiant_matricule, cours_code,
  CASE WHEN regexp_full_match(trim(date), '\\d{4}-\\d{1,2}-\\d{1,2}')
       THEN try_strptime(trim(date), '%Y-%m-%d')::DATE END AS date,
  heure, justifiee, motif, extracted_at
FROM absences
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1"""

CLEAN_SCHOLARSHIPS_SQL = """SELECT *, montant_mensuel * duree_mois AS montant_annuel
FROM bourses WHERE annee_academique = '2024-2025'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1"""

ALL_YEARS_SCHOLARSHIPS_SQL = """SELECT *, montant_mensuel * duree_mois AS montant_annuel
FROM bourses
QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1"""

SILVER_QUARANTINE_SQL = f"""SELECT 'etudiants' AS table_name, CAST(id AS VARCHAR) AS record_id,
  CASE WHEN email IS NULL THEN 'email_null' ELSE 'statut_invalid' END AS rule
FROM ({DEDUPED_STUDENTS_SQL}) s
WHERE email IS NULL OR statut IS NULL OR statut NOT IN ('actif', 'suspendu', 'diplome')
UNION ALL
SELECT 'cours', CAST(id AS VARCHAR), 'intitule_null' FROM ({DEDUPED_COURSES_SQL}) c WHERE intitule IS NULL
UNION ALL
SELECT 'notes', CAST(id AS VARCHAR),
  CASE WHEN note_finale IS NULL THEN 'note_finale_null' ELSE 'note_finale_out_of_range' END
FROM ({DEDUPED_GRADES_SQL}) g
WHERE note_finale IS NULL OR NOT (note_finale BETWEEN 0 AND 20)
UNION ALL
SELECT 'feedbacks_cours', _id,
  CASE WHEN cours_code IS NULL THEN 'cours_code_null' WHEN note_globale IS NULL THEN 'note_globale_null'
       ELSE 'note_globale_out_of_range' END
FROM ({DEDUPED_FEEDBACK_SQL}) f
WHERE cours_code IS NULL OR note_globale IS NULL OR NOT (note_globale BETWEEN 0 AND 5)"""


def _count_rows_sql(label_col: str, parts: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label_col}, CAST(count(*) AS BIGINT) AS row_count FROM (\n{sql}\n) q" for name, sql in parts
    )


# Row count of every silver table, in refresh order.
SILVER_REFRESH_SQL = _count_rows_sql(
    "table_name",
    [
        ("etudiants", CLEAN_STUDENTS_SQL),
        ("cours", CLEAN_COURSES_SQL),
        ("notes", CLEAN_GRADES_SQL),
        ("inscriptions", CLEAN_ENROLMENTS_SQL),
        ("departements", CLEAN_DEPARTMENTS_SQL),
        ("feedbacks_cours", CLEAN_FEEDBACK_SQL),
        ("absences", CLEAN_ABSENCES_SQL),
        ("bourses", CLEAN_SCHOLARSHIPS_SQL),
    ],
)
