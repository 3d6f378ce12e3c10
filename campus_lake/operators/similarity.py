"""Similarity join: for each text the nearest text of another table, within a few edits.

Cut a text into k + 2 parts. At most k edits touch at most k parts, so two others stay as they are and lie in the similar
text as well, shifted by no more than the edits before them. Texts therefore meet on pairs of parts, about half of each
text, and only such candidates are compared letter by letter. No similar pair is missed.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cut(length: Column, part: Column, parts: int) -> Column:
    """Where a part of a text of this length starts (from 0)."""
    return F.floor(length * part / parts).cast("int")


def _shifts(edits: int) -> list[tuple[int, int, int, int, int]]:
    """(first part, second part, shift of each, difference in length) of every way to keep two parts in `edits` edits."""
    parts, around = edits + 2, range(-edits, edits + 1)
    ways = []
    for (i, j), (a, b, whole) in product(combinations(range(parts), 2), product(around, repeat=3)):
        # Nothing lies before the first part or after the last, and neighbouring parts have nothing between them.
        fits = (i > 0 or a == 0) and (j > i + 1 or a == b) and (j < parts - 1 or b == whole)
        if fits and abs(a) + abs(b - a) + abs(whole - b) <= edits:
            ways.append((i, j, a, b, whole))
    return ways


def _keys(df: DataFrame, text: str, ways: list[tuple[int, int, int, int, int]], parts: int) -> DataFrame:
    """One row per text and way, with a hash of the two parts, their places and the length of the text they come from."""
    steps = F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(w, ("i", "j", "a", "b", "whole"))]) for w in ways])
    rows = df.select(text, F.inline(steps)).withColumn("n", F.length(text) - F.col("whole")).where("n > 0")

    def part(k: str, shift: str) -> Column:
        start = _cut(F.col("n"), F.col(k), parts)
        return F.substring(F.col(text), start + F.col(shift) + 1, _cut(F.col("n"), F.col(k) + 1, parts) - start)

    inside = _cut(F.col("n"), F.col("i"), parts) + F.col("a") >= 0
    return rows.where(inside).select(text, F.xxhash64("n", "i", "j", part("i", "a"), part("j", "b")).alias("key"))


def nearest_texts(left: DataFrame, right: DataFrame, edits: int, best: Column) -> DataFrame:
    """For each distinct `text` of `left` with a `text` of `right` within `edits` edits: `text`, `distance` and `match`,
    the smallest `best` (an expression over `right`) among the nearest. An edit inserts, deletes or replaces a character.

    Equal texts count once on each side, so a text that fills much of a table costs no more than any other.
    """
    ways = _shifts(edits)
    unshifted = sorted({(i, j, 0, 0, 0) for i, j, *_ in ways})
    known = right.where("text IS NOT NULL").groupBy(F.col("text").alias("other")).agg(F.min(best).alias("match"))
    asked = left.where("text IS NOT NULL").select("text").distinct()
    pairs = _keys(asked, "text", ways, edits + 2).join(_keys(known, "other", unshifted, edits + 2), "key")
    # Spark's distance is -1 beyond the limit.
    near = pairs.select("text", "other", F.levenshtein("text", "other", edits).alias("distance")).where("distance >= 0")
    return (
        near.distinct()
        .join(known, "other")
        .groupBy("text")
        .agg(F.min(F.struct("distance", "match")).alias("m"))
        .select("text", "m.distance", "m.match")
    )
