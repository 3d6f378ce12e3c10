"""Changes from run to run, against states built from scratch."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from campus_lake.jobs import changes as C
from campus_lake.jobs.context import RunContext
from campus_lake.jobs.gold import MART_INPUTS, marts_from_raw
from campus_lake.operators.history import version_history
from campus_lake.operators.snapshots import run_times
from campus_lake.plans import followup as U
from campus_lake.sources.lake import Lake
from campus_lake.sources.raw import RawTables
from tests.compare import plan_of, rows_of_spark
from tests.conftest import scale_dir


class RowsUntil:
    """Raw tables with the rows of their first `run` snapshots."""

    def __init__(self, raw, run):
        self.raw, self.run = raw, run

    def __getitem__(self, table):
        df = self.raw[table]
        last = run_times(df)[: self.run][-1]
        return df.where(F.col("extracted_at") <= F.lit(last).cast("timestamp_ntz"))


def test_risk_and_mart_changes_equal_rebuilt_states(spark, scratch_dir):
    d = scale_dir("odd")
    ctx = RunContext.create(spark, d, f"{scratch_dir}/rebuilt")
    raw, states = ctx.raw, []
    for run in (1, 2, 3):
        ctx.raw = RowsUntil(raw, run)
        states.append(marts_from_raw(ctx, list(MART_INPUTS)))

    scores = [s["dm_etudiants_risque"].select(F.lit(r).alias("run"), "matricule", "niveau_risque", "score_risque") for r, s in enumerate(states, 1)]
    expected = U.risk_changes(scores[0].union(scores[1]).union(scores[2]))
    assert Counter(rows_of_spark(C.risk_changes(spark, d, scratch_dir))) == Counter(rows_of_spark(expected))

    counts = rows_of_spark(C.mart_changes(spark, d, scratch_dir))
    assert [r[:2] for r in counts] == [(run, m) for run in (1, 2, 3) for m in sorted(MART_INPUTS)]
    lake = Lake(spark, scratch_dir)
    for mart in MART_INPUTS:
        keys = C.MART_KEYS.get(mart, ["id"])
        copy: dict = {}
        for run, state in enumerate(states, 1):
            changes = lake.read_table("mart_changes", f"{mart}/{run:05d}")
            columns = [c for c in changes.columns if c != "changement"]
            size = len(copy)
            kinds = Counter()
            for *row, kind in rows_of_spark(changes.select(*columns, "changement")):
                key = tuple(row[columns.index(k)] for k in keys)
                kinds[kind] += 1
                assert (key in copy) == (kind != C.ADDED) and (copy.get(key) == row) == (kind == C.REMOVED)
                copy.pop(key, None)
                if kind != C.REMOVED:
                    copy[key] = row
            assert Counter(map(tuple, copy.values())) == Counter(rows_of_spark(state[mart].select(*columns)))
            added, changed, removed = (kinds[k] for k in (C.ADDED, C.CHANGED, C.REMOVED))
            assert (run, mart, added, changed, removed, size - changed - removed) in counts
    # A second run publishes nothing again.
    published = {m: lake.runs("mart_changes", f"{m}/00002") for m in MART_INPUTS}
    assert rows_of_spark(C.mart_changes(spark, d, scratch_dir)) == counts
    assert {m: lake.runs("mart_changes", f"{m}/00002") for m in MART_INPUTS} == published


def test_a_run_shuffles_each_row_once(spark, scratch_dir):
    ctx = RunContext.create(spark, scale_dir("sf0.01"), scratch_dir)
    shuffles = [plan_of(silver["notes"]).count("hashpartitioning(") for _, _, silver in C.silver_by_run(ctx, ["notes"])]
    assert shuffles == [1, 1, 1]


def test_history_deals_rows_out_by_id_once(spark):
    plan = plan_of(version_history(RawTables(spark, scale_dir("sf0.001"))["etudiants"]))
    dealt = [line for line in plan.splitlines() if "hashpartitioning(" in line and "hashpartitioning(extracted_at" not in line]
    assert len(dealt) == 1 and "hashpartitioning(id#" in dealt[0]
