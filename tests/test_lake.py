"""Lake table writes: concurrent writes report every failure, and small records are written once."""

from __future__ import annotations

import os

import pytest

from campus_lake.sources.lake import Lake, read_small_file, write_small_file


def test_concurrent_writes_fail_the_run_when_one_table_fails(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)

    def broken():
        raise ValueError("cannot build this table")

    with pytest.raises(ValueError):
        lake.write_tables({"a": spark.range(3), "b": broken, "c": lambda: spark.range(5)}, "silver")
    # The other tables were still written in full.
    assert lake.read_table("silver", "a").count() == 3 and lake.read_table("silver", "c").count() == 5


def test_counts_come_back_in_order(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    got = lake.write_tables({"x": spark.range(2), "y": spark.range(7), "z": spark.range(0)}, "gold")
    assert got == [("x", 2), ("y", 7), ("z", 0)]


def test_small_records_are_never_replaced(spark, scratch_dir):
    path = os.path.join(scratch_dir, "records", "0000000001.json")
    write_small_file(spark, path, '{"version": 1}')
    with pytest.raises(FileExistsError):
        write_small_file(spark, path, '{"version": 2}')
    assert read_small_file(spark, path) == '{"version": 1}'
    assert read_small_file(spark, os.path.join(scratch_dir, "records", "missing.json")) is None


def test_failed_write_keeps_the_table_and_earlier_results_keep_their_files(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    lake.write_table(spark.range(3), "silver", "a")
    before = lake.read_table("silver", "a")
    with pytest.raises(Exception):
        lake.write_table(spark.range(5).selectExpr("raise_error('made up for the test') AS id"), "silver", "a")
    assert lake.read_table("silver", "a").count() == 3
    Lake(spark, scratch_dir).write_table(spark.range(7), "silver", "a")
    assert before.count() == 3 and lake.read_table("silver", "a").count() == 7


def test_readers_take_the_last_complete_run(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    assert lake.runs("silver", "a") == [] and not lake.exists("silver", "a")
    for n in range(1, 5):
        lake.write_table(spark.range(n), "silver", "a", inputs=f"raw {n}")
        assert len(lake.runs("silver", "a")) == n and lake.read_table("silver", "a").count() == n
        assert lake.inputs_of("silver", "a") == f"raw {n}"
    # A run that stopped before Spark marked it complete counts for nothing.
    os.remove(lake.runs("silver", "a")[-1].removeprefix("file:") + "/_SUCCESS")
    assert lake.read_table("silver", "a").count() == 3 and lake.inputs_of("silver", "a") == "raw 3"
