"""Follow-up over time and across tables: student progress and retention, risk changes, deleted records, room use,
double-booked teachers, clashing courses and event attendance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campus_lake import policy
from campus_lake.functions.numeric import mean_finish, mean_parts, pct
from campus_lake.functions.text import normalize_upper
from campus_lake.operators.dedupe import dedupe, snapshot_order
from campus_lake.operators.relational import union_parts
from campus_lake.operators.snapshots import SNAPSHOT
from campus_lake.plans.analytics import _S, _minutes_sql, overlapping_sessions, timed_sessions
from campus_lake.plans.sqlparts import current_state_sql, mean_sql, pct_sql, with_ctes

ACADEMIC_YEAR = r"^(\d{4})-(\d{4})$"


def first_year(year: Column) -> Column:
    """2023 for the academic year 2023-2024; NULL for any other text."""
    start, end = (F.regexp_extract(year, ACADEMIC_YEAR, n) for n in (1, 2))
    return F.when(year.rlike(ACADEMIC_YEAR) & (end.cast("int") == start.cast("int") + 1), start.cast("int"))


def student_progression(grades: DataFrame) -> DataFrame:
    """Mean final grade per student and academic year, and its change from the year just before. `2023/2024` counts as
    `2023-2024`; unknown students and unreadable years have no year before."""
    year = F.replace(F.col("annee_academique"), F.lit("/"), F.lit("-"))
    means = (
        grades.groupBy("etudiant_id", year.alias("annee_academique"))
        .agg(F.count(F.lit(1)).alias("nb_notes"), *mean_parts("note_finale", "g"))
        .select("etudiant_id", "annee_academique", "nb_notes", mean_finish("g").alias("moyenne"))
        .withColumn("__year", first_year(F.col("annee_academique")))
    )
    year_before = Window.partitionBy("etudiant_id").orderBy("__year").rangeBetween(-1, -1)
    before = F.when(F.col("etudiant_id").isNotNull() & F.col("__year").isNotNull(), F.max("moyenne").over(year_before))
    return means.withColumn("moyenne_precedente", before).select(
        "etudiant_id",
        "annee_academique",
        "nb_notes",
        "moyenne",
        "moyenne_precedente",
        F.round(F.col("moyenne") - F.col("moyenne_precedente"), 2).alias("evolution"),
    )


def student_retention(enrolments: DataFrame) -> DataFrame:
    """Per first academic year of students and each year from then on: how many are enrolled, and how many have left for
    good. One row per cohort and year reaches the last step, whatever the number of students."""
    student = Window.partitionBy("etudiant_id")
    counts = (
        enrolments.where("etudiant_id IS NOT NULL AND annee_academique IS NOT NULL")
        .select("etudiant_id", "annee_academique")
        .distinct()
        .select(
            F.min("annee_academique").over(student).alias("cohorte"),
            (F.max("annee_academique").over(student) == F.col("annee_academique")).alias("__last"),
            "annee_academique",
        )
        .groupBy("cohorte", "annee_academique")
        .agg(F.count(F.lit(1)).alias("nb_inscrits"), F.count_if("__last").alias("__last"))
    )
    # Academic years are few: they travel as one list to the row of each cohort.
    years = counts.agg(F.sort_array(F.collect_set("annee_academique"))).first()[0]
    later = F.filter(F.array(*map(F.lit, years)).cast("array<string>"), lambda y: y >= F.col("cohorte"))
    grid = counts.select("cohorte").distinct().select("cohorte", F.explode(later).alias("annee_academique"))
    in_order = Window.partitionBy("cohorte").orderBy("annee_academique")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        grid.join(counts, ["cohorte", "annee_academique"], "left")
        .fillna(0, ["nb_inscrits", "__last"])
        .select(
            "cohorte",
            "annee_academique",
            F.first("nb_inscrits").over(in_order).alias("nb_cohorte"),
            "nb_inscrits",
            F.coalesce(F.sum("__last").over(earlier), F.lit(0)).alias("nb_partis"),
        )
        .withColumn("taux_retention_pct", pct("nb_inscrits", "nb_cohorte"))
        .withColumn("taux_depart_pct", pct("nb_partis", "nb_cohorte"))
    )


def risk_changes(scores: DataFrame) -> DataFrame:
    """Students whose risk level changed, appeared or ended between one run and the next.

    `scores` holds `run` (1, 2, ...), `matricule`, `niveau_risque` and `score_risque`. Each score counts as the "after"
    of its run and the "before" of the next, so both meet in one shuffle.
    """
    last = scores.agg(F.max("run")).first()[0] or 0
    score = F.struct("niveau_risque", "score_risque")
    none = F.when(F.lit(False), score)
    sides = F.array(
        F.struct(F.col("run").alias("run"), none.alias("b"), score.alias("a")),
        F.struct((F.col("run") + 1).alias("run"), score.alias("b"), none.alias("a")),
    )
    return (
        scores.select("matricule", F.inline(sides))
        .where(F.col("run").between(2, last))
        .groupBy("run", "matricule")
        .agg(F.max("b").alias("b"), F.max("a").alias("a"))
        .where(~F.col("b.niveau_risque").eqNullSafe(F.col("a.niveau_risque")))
        .select(
            F.col("run").cast("bigint").alias("run"),
            "matricule",
            F.col("b.niveau_risque").alias("niveau_avant"),
            F.col("a.niveau_risque").alias("niveau_apres"),
            F.col("b.score_risque").alias("score_avant"),
            F.col("a.score_risque").alias("score_apres"),
            (F.col("a.score_risque") - F.col("b.score_risque")).alias("ecart_score"),
        )
    )


def dropped_records(tables: dict[str, DataFrame]) -> DataFrame:
    """Records that an earlier snapshot of a raw table holds and its newest does not, with the last snapshot that held
    them and, for students, the status stored there."""

    def dropped(name: str, df: DataFrame) -> DataFrame:
        newest = df.agg(F.max(SNAPSHOT)).first()[0]
        status = F.max_by("statut", SNAPSHOT) if name == "etudiants" else F.first(F.lit(None).cast("string"))
        return (
            df.groupBy(F.col(df.columns[0]).cast("string").alias("record_id"))
            .agg(F.max(SNAPSHOT).alias("last_seen"), status.alias("dernier_statut"))
            .where(F.col("last_seen") < F.lit(newest).cast("timestamp_ntz"))
            .select(F.lit(name).alias("table_name"), "record_id", "last_seen", "dernier_statut")
        )

    return union_parts([dropped(*t) for t in tables.items()])


def teacher_double_booking(timetable: DataFrame) -> DataFrame:
    """Sessions whose teacher has another session at the same time, with how many each overlaps. Names compare without
    surrounding spaces and case."""
    sessions = timed_sessions(timetable).withColumn("__teacher", F.lower(F.trim("enseignant")))
    clashes = overlapping_sessions(sessions.where(F.col("__teacher") != ""), ["__teacher", "semaine", "jour"])
    return clashes.select(
        "id", "enseignant", "semaine", "jour", "heure_debut", "heure_fin", "cours_code", "salle", "nb_chevauchements"
    )


def course_clashes(
    timetable: DataFrame, courses: DataFrame, enrolments: DataFrame, year: str = policy.DEFAULT_SCHOLARSHIP_YEAR
) -> DataFrame:
    """Pairs of courses that share students of `year` and have sessions at the same time.

    Only courses with sessions take part, and pairs come from each student's own few courses. Sessions are compared for
    these pairs alone, on the same week and day, so a busy hour never pairs all its sessions.
    """
    sessions = (
        timed_sessions(timetable)
        .withColumn("code", normalize_upper("cours_code"))
        .join(courses.select("code", F.col("id").alias("cours")), "code")
        .select("cours", "semaine", "jour", F.struct("id", "__start", "__end").alias("s"))
    )
    taken = (
        enrolments.where((F.col("annee_academique") == year) & F.col("etudiant_id").isNotNull())
        .select("etudiant_id", F.col("cours_id").alias("cours"))
        .distinct()
        .join(sessions.select("cours").distinct(), "cours", "left_semi")
    )
    first, second = (taken.select("etudiant_id", F.col("cours").alias(c)) for c in ("cours_a", "cours_b"))
    shared = (
        first.join(second, "etudiant_id")
        .where("cours_a < cours_b")
        .groupBy("cours_a", "cours_b")
        .agg(F.count(F.lit(1)).alias("nb_etudiants"))
    )
    a, b = (sessions.withColumnsRenamed({"cours": f"cours_{x}", "s": x}) for x in "ab")
    return (
        shared.join(a, "cours_a")
        .join(b, ["cours_b", "semaine", "jour"])
        .where("a.id <> b.id AND a.__start < b.__end AND b.__start < a.__end")
        .groupBy("cours_a", "cours_b", "nb_etudiants")
        .agg(F.count(F.lit(1)).alias("nb_chevauchements"))
    )


def event_attendance(events: DataFrame) -> DataFrame:
    """Expected and registered participants per event type and month, from each event's newest version. The rate covers
    only events with both numbers."""
    both = F.col("participants_attendus").isNotNull() & F.col("participants_inscrits").isNotNull()
    return (
        dedupe(events, ["_id"], snapshot_order("_id"))
        .groupBy(F.lower(F.trim("type")).alias("type"), F.date_format("date_debut", "yyyy-MM").alias("mois"))
        .agg(
            F.count(F.lit(1)).alias("nb_evenements"),
            F.sum("participants_attendus").alias("attendus"),
            F.sum("participants_inscrits").alias("inscrits"),
            F.count_if(both).alias("nb_compares"),
            F.sum(F.when(both, F.col("participants_inscrits"))).alias("__registered"),
            F.sum(F.when(both, F.col("participants_attendus"))).alias("__expected"),
        )
        .withColumn("taux_inscription_pct", pct("__registered", "__expected"))
        .drop("__registered", "__expected")
    )


def students_per_code(courses: DataFrame, enrolments: DataFrame, year: str) -> DataFrame:
    """(`__code`, `__students`): distinct students of one year enrolled in the clean courses of each code."""
    return (
        enrolments.where((F.col("annee_academique") == year) & F.col("etudiant_id").isNotNull())
        .join(courses.select(F.col("id").alias("cours_id"), F.col("code").alias("__code")), "cours_id")
        .groupBy("__code")
        .agg(F.count_distinct("etudiant_id").alias("__students"))
    )


def room_occupancy(
    timetable: DataFrame,
    rooms: DataFrame,
    courses: DataFrame,
    enrolments: DataFrame,
    year: str = policy.DEFAULT_SCHOLARSHIP_YEAR,
) -> DataFrame:
    """Sessions, scheduled hours and expected students per room and teaching week, against the room's seats.

    Students are counted per course code and sessions per room, week and code before they meet, so a course that most
    students take is one row. Courses can share a code; a student of several counts once.
    """
    expected = students_per_code(courses, enrolments, year)
    seats = rooms.groupBy(normalize_upper("nom").alias("__room")).agg(F.max_by("capacite", "id").alias("capacite"))
    timed = timed_sessions(timetable.withColumns({"semaine": F.lit(1), "jour": F.lit("")})).select(
        "id", (F.col("__end") - F.col("__start")).alias("__minutes")
    )
    used = (
        timetable.select("id", normalize_upper("salle").alias("salle"), "semaine", normalize_upper("cours_code").alias("__code"))
        .join(timed, "id", "left")
        .groupBy("salle", "semaine", "__code")
        .agg(F.count(F.lit(1)).alias("__n"), F.sum("__minutes").alias("__minutes"))
        .join(expected, "__code", "left")
        .groupBy("salle", "semaine")
        .agg(
            F.sum("__n").alias("nb_seances"),
            (F.coalesce(F.sum("__minutes"), F.lit(0)) / 60.0).cast("double").alias("heures"),
            F.coalesce(F.sum(F.col("__n") * F.col("__students")), F.lit(0)).alias("nb_attendus"),
        )
    )
    return (
        used.join(seats, F.col("salle") == F.col("__room"), "left")
        .withColumn("__seats", F.col("nb_seances") * F.col("capacite"))
        .select(
            "salle", "semaine", "nb_seances", "heures", "capacite", "nb_attendus",
            pct("nb_attendus", "__seats").alias("taux_remplissage_pct"),
        )
    )


_YEAR_OK = r"regexp_full_match(y, '\d{4}-\d{4}') AND CAST(substr(y, 6) AS INT) = CAST(substr(y, 1, 4) AS INT) + 1"

STUDENT_PROGRESSION_SQL = with_ctes(
    f"""SELECT a.etudiant_id, a.y AS annee_academique, a.n AS nb_notes, a.m AS moyenne, b.m AS moyenne_precedente,
  round(a.m - b.m, 2) AS evolution
FROM means a LEFT JOIN (SELECT * FROM means WHERE {_YEAR_OK}) b ON a.etudiant_id = b.etudiant_id
  AND a.y = substr(b.y, 6) || '-' || CAST(CAST(substr(b.y, 6) AS INT) + 1 AS VARCHAR)""",
    {
        **_S("clean_grades"),
        "means": f"""SELECT etudiant_id, replace(annee_academique, '/', '-') AS y, CAST(count(*) AS BIGINT) AS n,
  {mean_sql('note_finale')} AS m FROM clean_grades GROUP BY 1, 2""",
    },
)

STUDENT_RETENTION_SQL = with_ctes(
    f"""SELECT c.cohorte, y.a AS annee_academique, CAST(count(*) AS BIGINT) AS nb_cohorte,
  CAST(count(*) FILTER (WHERE list_contains(c.years, y.a)) AS BIGINT) AS nb_inscrits,
  CAST(count(*) FILTER (WHERE c.last < y.a) AS BIGINT) AS nb_partis,
  {pct_sql('count(*) FILTER (WHERE list_contains(c.years, y.a))', 'count(*)')} AS taux_retention_pct,
  {pct_sql('count(*) FILTER (WHERE c.last < y.a)', 'count(*)')} AS taux_depart_pct
FROM (SELECT etudiant_id, min(annee_academique) AS cohorte, max(annee_academique) AS last, list(annee_academique) AS years
  FROM e GROUP BY 1) c JOIN (SELECT DISTINCT annee_academique AS a FROM e) y ON y.a >= c.cohorte GROUP BY 1, 2""",
    {
        **_S("clean_enrolments"),
        "e": "SELECT * FROM clean_enrolments WHERE etudiant_id IS NOT NULL AND annee_academique IS NOT NULL",
    },
)

TEACHER_DOUBLE_BOOKING_SQL = f"""WITH s AS (SELECT *, lower(trim(enseignant)) AS who, {_minutes_sql('heure_debut')} AS t0,
  {_minutes_sql('heure_fin')} AS t1 FROM {current_state_sql('emplois_du_temps')} t
), v AS (SELECT * FROM s WHERE t1 > t0 AND who <> '')
SELECT a.id, a.enseignant, a.semaine, a.jour, a.heure_debut, a.heure_fin, a.cours_code, a.salle,
  CAST(count(*) AS BIGINT) AS nb_chevauchements
FROM v a JOIN v b ON a.who = b.who AND a.semaine = b.semaine AND a.jour = b.jour AND a.id <> b.id
  AND b.t0 < a.t1 AND a.t0 < b.t1 GROUP BY ALL"""

COURSE_CLASHES_SQL = with_ctes(
    """SELECT c.a AS cours_a, c.b AS cours_b, e.n AS nb_etudiants, c.n AS nb_chevauchements
FROM (SELECT a.cours AS a, b.cours AS b, CAST(count(*) AS BIGINT) AS n FROM s a JOIN s b ON a.cours < b.cours AND a.id <> b.id
  AND a.semaine = b.semaine AND a.jour = b.jour AND a.t0 < b.t1 AND b.t0 < a.t1 GROUP BY 1, 2) c
JOIN (SELECT a.cours_id AS a, b.cours_id AS b, CAST(count(DISTINCT a.etudiant_id) AS BIGINT) AS n
  FROM clean_enrolments a JOIN clean_enrolments b ON a.etudiant_id = b.etudiant_id AND a.cours_id < b.cours_id
  WHERE a.annee_academique = '2024-2025' AND b.annee_academique = '2024-2025' GROUP BY 1, 2) e ON c.a = e.a AND c.b = e.b""",
    {
        **_S("clean_courses", "clean_enrolments"),
        "s": f"""SELECT * FROM (SELECT t.*, c.id AS cours, {_minutes_sql('heure_debut')} AS t0, {_minutes_sql('heure_fin')} AS t1
FROM {current_state_sql('emplois_du_temps')} t JOIN clean_courses c ON c.code = upper(trim(t.cours_code))) x WHERE t1 > t0""",
    },
)

EVENT_ATTENDANCE_SQL = f"""WITH e AS (
  SELECT *, participants_attendus IS NOT NULL AND participants_inscrits IS NOT NULL AS both_known FROM evenements
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY extracted_at DESC) = 1)
SELECT lower(trim(type)) AS type, strftime(date_debut, '%Y-%m') AS mois, CAST(count(*) AS BIGINT) AS nb_evenements,
  CAST(sum(participants_attendus) AS BIGINT) AS attendus, CAST(sum(participants_inscrits) AS BIGINT) AS inscrits,
  CAST(count(*) FILTER (WHERE both_known) AS BIGINT) AS nb_compares,
  {pct_sql('sum(participants_inscrits) FILTER (WHERE both_known)', 'sum(participants_attendus) FILTER (WHERE both_known)')}
    AS taux_inscription_pct
FROM e GROUP BY 1, 2"""

ROOM_OCCUPANCY_SQL = with_ctes(
    f"""SELECT s.room AS salle, s.semaine, CAST(count(*) AS BIGINT) AS nb_seances,
  coalesce(sum(CASE WHEN s.t1 > s.t0 THEN s.t1 - s.t0 END), 0) / 60.0 AS heures, any_value(r.capacite) AS capacite,
  CAST(coalesce(sum(x.n), 0) AS BIGINT) AS nb_attendus,
  {pct_sql('coalesce(sum(x.n), 0)', 'count(*) * any_value(r.capacite)')} AS taux_remplissage_pct
FROM s LEFT JOIN r ON s.room = r.room LEFT JOIN x ON x.code = upper(trim(s.cours_code)) GROUP BY 1, 2""",
    {
        **_S("clean_courses", "clean_enrolments"),
        "s": f"""SELECT *, upper(trim(salle)) AS room, {_minutes_sql('heure_debut')} AS t0, {_minutes_sql('heure_fin')} AS t1
FROM {current_state_sql('emplois_du_temps')} t""",
        "r": f"SELECT upper(trim(nom)) AS room, arg_max_null(capacite, id) AS capacite FROM {current_state_sql('salles')} t GROUP BY 1",
        "x": """SELECT c.code, count(DISTINCT e.etudiant_id) AS n FROM clean_enrolments e JOIN clean_courses c ON e.cours_id = c.id
WHERE e.annee_academique = '2024-2025' GROUP BY 1""",
    },
)
