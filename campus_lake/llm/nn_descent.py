"""Approximate nearest neighbours by inner product: a neighbour graph built by NN-descent, searched greedily.

The graph is a table of links (`a`, `b`, `near`), the best WIDTH found so far for each vector. It starts from exact
neighbours within random cells. Each round introduces the neighbours of every vector, in both directions, to one
another, and keeps the links that beat what they had. A query then walks the graph: it looks up the neighbours of the
closest vectors it knows until those of all of them are known.

Equal vectors are one node of the graph. Links, walks and the final order all compare the vectors as they are given, in
double precision: neighbours within a group of near copies differ by less than a rounded copy would keep.

Each step is written to the session's checkpoint directory and replaces the one before. What it shuffled is removed as
soon as it ends, and large tables send their vectors in turns, so the disk in use stays near the size of the graph.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from campus_lake.sources.lake import remove_folder, shared_root

WIDTH = 32  # neighbours kept for each vector
BEAM = 160  # vectors a query keeps in view
CELL, CELLINGS = 2000, 10  # vectors in a random cell, and how often all are dealt into cells
SETTLED = 0.01  # share of new links in a round below which the graph is ready
OFFERS = 8  # best new partners that one introduction offers a vector
STRIP = 1024  # vectors compared with their whole cell at a time, which bounds the memory of a large cell
SENT = 5_000_000  # vectors sent to cells in one turn, which bounds the disk they take
ASKED = 4_000_000  # numbers in the query vectors of one search, which every task holds

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _Steps:
    """Tables written for one run, in a folder of its own; a new version of a table removes the one before."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{shared_root(spark)}/nearest/{uuid.uuid4().hex}"
        self.paths: dict[str, str] = {}

    def keep(self, table: DataFrame, name: str) -> DataFrame:
        path, old = f"{self.root}/{name}/{uuid.uuid4().hex}", self.paths.get(name)
        table.write.parquet(path)
        self.paths[name] = path
        if old:
            remove_folder(self.spark, old)
        return self.spark.read.schema(table.schema).parquet(path)

    def drop_all_but(self, name: str) -> None:
        for other in self.paths.keys() - {name}:
            remove_folder(self.spark, self.paths.pop(other))


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Spark removes shuffle files at the end of each query, not whenever its driver collects garbage."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def _top(links: DataFrame, by: str, other: str, n: int) -> DataFrame:
    """The n nearest links of each `by`; ties go to the smaller id."""
    w = Window.partitionBy(by).orderBy(F.desc("near"), other)
    return links.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= n).drop("_k")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _introduce(limit: int):
    """Pair up rows (`cell`, `id`, `v`, `worst`) that share a cell; rows arrive sorted by cell. Each vector is offered its
    `limit` nearest partners in the cell, if nearer than its worst link."""

    def offers(cell: np.ndarray, ids: np.ndarray, v: np.ndarray, worst: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = []
        cuts = np.flatnonzero(cell[1:] != cell[:-1]) + 1
        for s, e in zip(np.r_[0, cuts], np.r_[cuts, len(cell)]):
            if e - s < 2:
                continue
            n = min(limit, e - s - 1)
            for at in range(s, e, STRIP):
                to = min(at + STRIP, e)
                near = v[at:to] @ v[s:e].T
                near[ids[at:to, None] == ids[None, s:e]] = -np.inf
                best = np.argpartition(-near, n - 1, axis=1)[:, :n]
                value = np.take_along_axis(near, best, 1)
                row, col = np.nonzero(value > worst[at:to, None])
                found.append((ids[at:to][row], ids[s:e][best[row, col]], value[row, col]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b", "near"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for b in batches:
            if not b.num_rows:
                continue
            cols = [b["cell"].to_numpy(), b["id"].to_numpy(), _matrix(b["v"]), b["worst"].to_numpy()]
            kept = cols if kept is None else [np.concatenate(c) for c in zip(kept, cols)]
            end = int(np.searchsorted(kept[0], kept[0][-1]))
            yield from offers(*[c[:end] for c in kept]) if end else ()
            kept = [c[end:] for c in kept]
        if kept is not None:
            yield from offers(*kept)

    return run


def _meet(members: DataFrame, limit: int) -> DataFrame:
    return members.repartition("cell").sortWithinPartitions("cell").mapInArrow(_introduce(limit), "a long, b long, near double")


def _cells(nodes: DataFrame, size: int, count: int, deals: np.ndarray) -> DataFrame:
    """(`cell`, `id`, `v`): all vectors dealt into random cells, once for each of `deals`: by the side of random planes on
    which they lie, and by hash where more than CELL remain together."""
    bits = int(max(0, np.ceil(np.log2(max(1, count) / CELL))))
    planes = np.random.default_rng(0).standard_normal((size, CELLINGS, bits))[:, deals].reshape(size, -1)

    def side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = _matrix(b["v"])
            sides = (v @ planes > 0).reshape(len(v), len(deals), bits)
            keys = sides @ (1 << np.arange(bits, dtype=np.int64)) * CELLINGS + deals
            yield pa.RecordBatch.from_arrays([b["id"], b["v"], pa.array(list(keys), pa.list_(pa.int64()))], ["id", "v", "keys"])

    dealt = nodes.mapInArrow(side, f"id long, v {nodes.schema['v'].dataType.simpleString()}, keys array<long>").select("id", "v", F.explode("keys").alias("key"))
    crowded = dealt.groupBy("key").agg(F.ceil(F.count("*") / (2 * CELL)).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("id", "key"), F.coalesce("parts", F.lit(1)))
    return dealt.join(F.broadcast(crowded), "key", "left").select(F.xxhash64("key", part).alias("cell"), "id", "v")


def _better(links: DataFrame, offers: DataFrame) -> DataFrame:
    """The WIDTH nearest of the links and offers of each vector; `new` is 1 for those that were offers only."""
    both = links.select("a", "b", "near", F.lit(0).alias("new")).union(offers.select("a", "b", "near", F.lit(1)))
    return _top(both.repartition("a").groupBy("a", "b").agg(F.max("near").alias("near"), F.min("new").alias("new")), "a", "b", WIDTH)


def build_graph(nodes: DataFrame, steps: _Steps) -> DataFrame:
    """Links (`a`, `b`, `near`) from each node of `nodes` (`id`, `v`) to its nearest found."""
    first = nodes.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("size")).first()
    links = nodes.sparkSession.createDataFrame([], "a long, b long, near double")
    if first["n"] < 2:
        return links

    def known() -> DataFrame:
        worst = links.groupBy(F.col("a").alias("id")).agg(F.when(F.count("*") >= WIDTH, F.min("near")).alias("worst"))
        return nodes.join(worst, "id", "left").select("id", "v", F.coalesce("worst", F.lit(float("-inf"))).alias("worst"))

    # In a first cell each vector gets WIDTH offers, which take several times the room of the vector.
    turns = min(CELLINGS, 1 + 8 * CELLINGS * first["n"] // SENT)
    for deals in np.array_split(np.arange(CELLINGS), turns):
        dealt = _cells(nodes, first["size"], first["n"], deals)
        members = dealt.join(known().select("id", "worst"), "id") if deals[0] else dealt.withColumn("worst", F.lit(float("-inf")))
        links = steps.keep(_better(links, _meet(members, WIDTH)), "links")
    share, turns = 1.0, 1 + 2 * WIDTH * first["n"] // SENT
    while share >= SETTLED:
        # Popular vectors are known by many; a random WIDTH of those take part, as in the published method.
        w = Window.partitionBy("b").orderBy(F.xxhash64("a", "b"))
        back = links.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= WIDTH)
        pairs = links.select(F.col("a").alias("cell"), F.col("b").alias("id")).union(back.select("b", "a")).distinct()
        members = steps.keep(pairs, "members")
        offers = links.limit(0).select("a", "b", "near")
        for turn in range(turns):
            some = members.where(F.pmod(F.xxhash64("cell"), F.lit(turns)) == turn)
            offers = offers.union(steps.keep(_meet(some.join(known(), "id"), OFFERS), f"offers_{turn}"))
        links = steps.keep(_better(links, offers), "links")
        share = links.agg(F.avg("new")).first()[0]
    return links.drop("new")


def _nearness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        near = np.zeros(b.num_rows)
        if b.num_rows:
            for products in (_matrix(b["qv"]) * _matrix(b["v"])).T:  # one by one, so that equal vectors score the same anywhere
                near += products
        yield pa.RecordBatch.from_arrays([b["q"], b["id"], pa.array(near)], ["q", "id", "near"])


def search_graph(nodes: DataFrame, links: DataFrame, queries: DataFrame, steps: _Steps) -> DataFrame:
    """(`q`, `id`, `near`): the nodes nearest to each query node (`q`, one of `nodes`), up to BEAM, by greedy search, itself
    included. Queries are searched in groups whose vectors every task can hold, so pairs are never shuffled with a vector."""
    near = "q long, id long, near double"
    asked = steps.keep(queries.join(nodes.withColumnsRenamed({"id": "q", "v": "qv"}), "q"), "asked")
    size = asked.agg(F.sum(F.size("qv"))).first()[0] or 0
    found = asked.select("q", F.col("q").alias("id"), "qv", F.col("qv").alias("v")).mapInArrow(_nearness, near)
    groups = 1 + size // ASKED
    for group in range(groups):
        mine = asked.where(F.pmod(F.xxhash64("q"), F.lit(groups)) == group)
        start = mine.select("q", F.col("q").alias("id"), F.lit(float("inf")).alias("near"), F.lit(False).alias("done"))
        view = steps.keep(start, f"view_{group}")
        while not (open_ := view.where("NOT done")).isEmpty():
            ahead = open_.join(links.select(F.col("a").alias("id"), "b"), "id").select("q", F.col("b").alias("id")).distinct()
            ahead = ahead.join(view.select("q", "id"), ["q", "id"], "left_anti")
            scored = ahead.join(nodes, "id").join(F.broadcast(mine), "q").select("q", "id", "qv", "v").mapInArrow(_nearness, near)
            both = view.withColumn("done", F.lit(True)).union(scored.withColumn("done", F.lit(False)))
            view = steps.keep(_top(both, "q", "id", BEAM), f"view_{group}")
        found = found.union(view.where("q <> id").drop("done"))
    return found


def nearest(vectors: DataFrame, queries, k: int = 20) -> DataFrame:
    """(`query_id`, `rank`, `vec_id`, `score`): for each row of `vectors` (`vec_id`, `embedding`) that fits the condition
    `queries`, the k nearest other rows found, by inner product, then smaller id.

    Vectors that are NULL, zero, or hold NULL or non-finite numbers take no part, nor do those whose length differs from
    the most frequent one, and rows without an id. Rows of equal vectors are all found; of one repeated row (same id and vector) one counts.
    """
    steps = _Steps(vectors.sparkSession)
    with _shuffles_freed(steps.spark):
        found = steps.keep(_nearest(vectors, queries, k, steps), "nearest")
    steps.drop_all_but("nearest")
    return found


def _nearest(vectors: DataFrame, queries, k: int, steps: _Steps) -> DataFrame:
    e = F.col("embedding")
    sound = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    kind = "array<float>" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "array<double>"
    rows = vectors.select("vec_id", e.cast(kind).alias("embedding")).where(sound & F.col("vec_id").isNotNull())
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (common["n"] if common else 0)).dropDuplicates(["vec_id"])

    nodes = steps.keep(rows.groupBy(F.col("embedding").alias("v")).agg(F.min("vec_id").alias("id")), "nodes")
    members = steps.keep(rows.join(nodes, F.col("embedding") == F.col("v")).select("id", "vec_id"), "rows")
    # Of equal vectors a query needs its own row and k others at most.
    w = Window.partitionBy("id").orderBy("vec_id")
    few = members.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= k + 1).drop("_k")
    asking = members.where(queries)
    found = search_graph(nodes, build_graph(nodes, steps), asking.select(F.col("id").alias("q")).distinct(), steps)
    hits = found.select("q", "id", F.col("near").alias("score")).join(few, "id")
    each = asking.select(F.col("id").alias("q"), F.col("vec_id").alias("query_id")).join(hits, "q").where("query_id <> vec_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth embedding."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
