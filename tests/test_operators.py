"""Relational building blocks on small hand-made rows, including NULLs, ties and empty input."""

from __future__ import annotations

from campus_lake.operators.joins import find_orphans, join_splitting_hot_keys
from campus_lake.operators.relational import (
    histogram,
    require_between,
    require_in,
    require_present,
    top_k,
    union_parts,
    value_shares,
    where_equal,
)
from pyspark.sql import functions as F

from tests.compare import plan_of

ROWS = [(1, "a", 10.0, True), (2, "", None, False), (3, None, 20.0, None), (4, "b", 0.0, False)]
DDL = "id INT, s STRING, x DOUBLE, f BOOLEAN"


def ids(df):
    return sorted(r["id"] for r in df.collect())


def test_filters_drop_nulls_and_keep_empty_strings(spark):
    df = spark.createDataFrame(ROWS, DDL)
    assert ids(require_present(df, "s")) == [1, 2, 4]
    assert ids(require_present(df, "s", "x")) == [1, 4]
    assert ids(require_in(df, "s", ["a", "b", ""])) == [1, 2, 4]
    assert ids(require_between(df, "x", 0, 10)) == [1, 4]


def test_where_equal_skips_missing_criteria_but_not_false(spark):
    df = spark.createDataFrame(ROWS, DDL)
    assert ids(where_equal(df, s=None, x="")) == [1, 2, 3, 4]
    assert ids(where_equal(df, f=False)) == [2, 4]
    assert ids(where_equal(df, s="a", f=True)) == [1]


def test_value_shares_ignore_nulls_and_order_by_count(spark):
    df = spark.createDataFrame([("x",), ("y",), ("x",), (None,), ("x",), ("y",)], "v STRING")
    rows = [tuple(r) for r in value_shares(df, "v").collect()]
    assert rows == [("x", 3, 60.0), ("y", 2, 40.0)]


def test_histogram_keeps_empty_bins_and_closes_the_last(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (9.99,), (10.0,), (None,), (11.0,)], "x DOUBLE")
    rows = histogram(df, "x", 5, 0.0, 10.0).orderBy("bin").collect()
    assert [r["nb"] for r in rows] == [2, 0, 0, 0, 2]
    assert (rows[0]["borne_inf"], rows[-1]["borne_sup"]) == (0.0, 10.0)


def test_top_k_is_total_with_a_tie_break(spark):
    df = spark.createDataFrame([(1, 5), (2, 9), (3, 9), (4, 1)], "id INT, score INT")
    got = [r["id"] for r in top_k(df, [F.col("score").desc(), F.col("id")], 2, where=F.col("id") > 1).collect()]
    assert got == [2, 3]


def test_union_parts_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "a")], "id INT, s STRING")
    b = spark.createDataFrame([(2,)], "id INT")
    assert sorted(tuple(r) for r in union_parts([a, b]).collect()) == [(1, "a"), (2, None)]


def test_hot_key_join_equals_a_plain_join(spark):
    # One key holds most fact rows; key 3 has no dimension row; some facts have no key.
    facts = [(i, 1) for i in range(60)] + [(100, 2), (101, 2), (102, 3), (103, None)]
    fact = spark.createDataFrame(facts, "fid INT, k INT")
    dim = spark.createDataFrame([(1, "hot"), (2, "cold"), (4, "unused")], "k INT, label STRING")
    for how in ("left", "inner"):
        joined = join_splitting_hot_keys(fact, dim, "k", how, support=0.2)
        got = sorted(tuple(r) for r in joined.select("fid", "k", "label").collect())
        want = sorted(tuple(r) for r in fact.join(dim, "k", how).select("fid", "k", "label").collect())
        assert got == want, how


def test_orphans_are_looked_up_by_distinct_key(spark):
    child = spark.createDataFrame([(i, [1, 2, None, 9][i % 4]) for i in range(40)], "id int, parent int")
    parent = spark.createDataFrame([(1,), (2,), (2,)], "id int")
    found = find_orphans(child, "parent", parent)
    assert sorted(r["id"] for r in found.collect()) == list(range(3, 40, 4))
    # What meets the parents is grouped by key first.
    lines = plan_of(found).split("\n\n")[0].splitlines()
    anti = next(i for i, line in enumerate(lines) if "LeftAnti" in line)
    assert "HashAggregate" in " ".join(lines[anti : anti + 4])
