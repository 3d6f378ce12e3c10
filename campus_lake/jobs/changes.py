"""What changes from one extraction run to the next: risk levels, and the rows of every mart."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_lake.jobs.context import RunContext
from campus_lake.jobs.gold import GOLD_INPUTS, MART_INPUTS, build_marts
from campus_lake.jobs.silver import ended_rows
from campus_lake.operators.joins import join_null_safe
from campus_lake.operators.snapshots import run_times, snapshot_at
from campus_lake.plans import followup, marts as M
from campus_lake.plans import silver as S
from campus_lake.sources.lake import Lake, remove_folder, run_concurrently

# What tells the rows of a mart apart; `id` in the others.
MART_KEYS = {
    "dm_etudiants_risque": ["matricule"],
    "dm_satisfaction_cours": ["cours_code", "cours_intitule", "annee_academique"],
}
# Silver tables that several marts read, with the columns that they use.
SHARED = {
    "etudiants": ["id", "matricule", "nom_complet", "email", "annee_etude", "niveau", "statut", "moyenne_generale", "departement_id", "est_boursier_potentiel"],
    "notes": ["etudiant_id", "cours_id", "note_finale", "est_admis"],
    "absences": ["etudiant_matricule", "justifiee"],
    "cours": ["id", "code", "intitule", "credits", "heures_total", "semestre", "departement_id"],
}
ADDED, CHANGED, REMOVED = "ajoutee", "modifiee", "retiree"


def silver_by_run(ctx: RunContext, silver: list[str]) -> Iterator[tuple[int, str, dict[str, DataFrame]]]:
    """For each extraction run: its number from 1, the snapshot times it covers, and the silver tables as they are then.

    A table's state is its newest snapshot and the rows of records that ended before it. These are carried on from run to
    run, so a run costs as much as the tables are large, however many runs came before. A table with fewer runs stays as
    it is in the last ones. The tables are readable until the next run is asked for.
    """
    source = {t: S.SILVER_TABLES[t][0] for t in silver}
    state = {raw: ctx.raw[raw].where(F.lit(False)) for raw in source.values()}

    def follow(raw: str, run: int, at: datetime) -> None:
        rows = snapshot_at(ctx.raw[raw], at)
        if run > 1:
            work.write_table(ended_rows(work, raw, state[raw].unionByName(rows), at), "carried", raw)
            rows = rows.unionByName(work.read_table("carried", raw))
        state[raw] = rows

    times = {raw: run_times(ctx.raw[raw]) for raw in source.values()}
    work = Lake(ctx.spark, f"{ctx.lake.root}/work/{uuid.uuid4().hex}")
    try:
        for run in range(1, max(1, *map(len, times.values())) + 1):
            new = {raw: at[run - 1] for raw, at in times.items() if run <= len(at)}
            run_concurrently([partial(follow, raw, run, at) for raw, at in new.items()])
            seen = ";".join(f"{raw}:{','.join(map(str, at[:run]))}" for raw, at in times.items())
            yield run, seen, {t: S.SILVER_TABLES[t][1](state[raw], current=True) for t, raw in source.items()}
    finally:
        remove_folder(ctx.spark, work.root)


def risk_changes(spark: SparkSession, raw_root: str | None, lake_root: str | None = None) -> DataFrame:
    """Students whose risk level changed, appeared or ended from one extraction run to the next."""
    ctx = RunContext.create(spark, raw_root, lake_root)
    folder = f"risk_by_run/{uuid.uuid4().hex}"
    for run, _, silver in silver_by_run(ctx, ["etudiants", "notes", "absences"]):
        stats = M.student_grade_stats(silver["notes"]), M.student_absence_stats(silver["absences"])
        scores = M.student_risk(silver["etudiants"], *stats, ordered=False).select("matricule", "niveau_risque", "score_risque")
        scores.write.parquet(f"{ctx.lake.path('gold_work', folder)}/run={run}")
    return followup.risk_changes(spark.read.parquet(ctx.lake.path("gold_work", folder)))


def row_changes(before: DataFrame | None, after: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of `after` that were added or changed and those of `before` that were removed, with `changement`; NULL keys
    equal each other."""
    if before is None:
        return after.withColumn("changement", F.lit(ADDED))
    old, new = (d.select(*keys, F.struct(*d.columns).alias(side)) for d, side in ((before, "old"), (after, "new")))
    kind = F.when(F.col("old").isNull(), ADDED).when(F.col("new").isNull(), REMOVED).when(~F.col("old").eqNullSafe(F.col("new")), CHANGED)
    both = join_null_safe(old, new, keys, "full").select(F.coalesce("new", "old").alias("row"), kind.alias("changement"))
    return both.where("changement IS NOT NULL").select("row.*", "changement")


def mart_changes(spark: SparkSession, raw_root: str | None, lake_root: str | None = None) -> DataFrame:
    """Publish what each extraction run changes in the five marts, and count it.

    The changed rows of a run and mart are the lake table `mart_changes/<mart>/<run>`. Whoever applies them in order, by
    the mart's key, has the mart of that run. What was published before, from the same snapshots, stays as it is.
    """
    ctx = RunContext.create(spark, raw_root, lake_root)
    counts, before = [], {}
    # Each run's marts are kept for the comparison with the next one only.
    kept = Lake(spark, f"{ctx.lake.root}/work/{uuid.uuid4().hex}")

    def publish(mart: str, run: int, seen: str, built: DataFrame) -> None:
        kept.write_table(built, "marts", mart)
        after, name = kept.read_table("marts", mart), f"{mart}/{run:05d}"
        if ctx.lake.inputs_of("mart_changes", name) != seen:
            changes = row_changes(before.get(mart), after, MART_KEYS.get(mart, ["id"]))
            ctx.lake.write_table(changes, "mart_changes", name, inputs=seen)
        before[mart] = after
        n = {r["changement"]: r["count"] for r in ctx.lake.read_table("mart_changes", name).groupBy("changement").count().collect()}
        added, changed, removed = (n.get(k, 0) for k in (ADDED, CHANGED, REMOVED))
        counts.append((run, mart, added, changed, removed, after.count() - added - changed))

    for run, seen, silver in silver_by_run(ctx, GOLD_INPUTS):
        kept.write_tables({t: silver[t].select(columns) for t, columns in SHARED.items()}, "shared")
        silver |= {t: kept.read_table("shared", t) for t in SHARED}
        built = build_marts(ctx, silver, share_stats=False)
        run_concurrently([lambda m=m: publish(m, run, seen, built[m]) for m in MART_INPUTS])
    remove_folder(spark, kept.root)
    names = ("nb_ajoutees", "nb_modifiees", "nb_retirees", "nb_inchangees")
    return spark.createDataFrame(sorted(counts), f"run bigint, mart string, {', '.join(f'{n} bigint' for n in names)}")
