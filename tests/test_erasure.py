"""Erasure of deleted students: counts against reference SQL, and a new lake that holds nothing about them."""

from __future__ import annotations

import glob
import gzip
import os

from campus_lake.jobs.erasure import ERASE_STUDENTS_SQL, PERSONAL, erase_students, rows_left, written_keys
from campus_lake.schemas import SOURCE_OF, raw_schema
from campus_lake.sources.bronze import Bronze
from campus_lake.sources.lake import Lake
from campus_lake.sources.raw import RawTables
from tests.compare import assert_same, duck, plan_of, rows_of_spark
from tests.conftest import scale_dir


def test_erased_rows_are_in_no_file_and_a_second_run_erases_nothing(spark, scratch_dir):
    d, new = scale_dir("odd"), f"{scratch_dir}/new"
    con = duck(d)
    first = erase_students(spark, d, f"{scratch_dir}/old", new)
    assert_same(first, con, ERASE_STUDENTS_SQL)
    counts = rows_of_spark(first)
    assert sum(r[2] for r in counts) > 0

    gone = con.execute("SELECT DISTINCT matricule FROM etudiants WHERE id NOT IN (SELECT id FROM etudiants WHERE extracted_at = (SELECT max(extracted_at) FROM etudiants))").fetchall()
    kept = {r[0] for r in con.execute("SELECT matricule FROM etudiants WHERE extracted_at = (SELECT max(extracted_at) FROM etudiants)").fetchall()}
    names = [m.encode() for (m,) in gone if m not in kept]
    files = [f for f in glob.glob(f"{new}/bronze/**/*", recursive=True) if os.path.isfile(f)]
    texts = [(gzip.open if f.endswith(".gz") else open)(f, "rb").read() for f in files]
    assert names and not any(n in text for text in texts for n in names)
    assert any(m.encode() in text for text in texts for m in kept)

    bronze = Bronze(Lake(spark, new))
    left = {r["dataset"]: r["n"] for r in bronze.manifest().groupBy("dataset").agg({"row_count": "sum"}).toDF("dataset", "n").collect()}
    assert all(left[t] == n == bronze.read_snapshots(SOURCE_OF[t], t, raw_schema(t)).count() for t, _, _, n in counts)
    assert Lake(spark, new).exists("gold", "dm_etudiants_complet")

    again = rows_of_spark(erase_students(spark, None, new, f"{scratch_dir}/again"))
    assert again == [(t, n, 0, n) for t, _, _, n in counts]
    # Nor do the keys of erased students stay behind in the old lake.
    assert not os.listdir(f"{scratch_dir}/old/work")


def test_rows_are_not_shuffled_to_find_the_erased_ones(spark, scratch_dir):
    raw = RawTables(spark, scale_dir("sf0.01"))
    keys = written_keys(Lake(spark, scratch_dir), raw["etudiants"])
    for table in PERSONAL:
        assert "hashpartitioning(" not in plan_of(rows_left(raw[table], table, keys)), table
