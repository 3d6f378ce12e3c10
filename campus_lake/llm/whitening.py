"""Embedding whitening: project vectors on their main directions, scaled to equal spread and no correlation.

Spark adds up the scatter of the centred vectors, one small matrix whatever their number. Its pivoted Cholesky factor is
turned column against column until all columns are at right angles (one-sided Jacobi). Their squared norms are then the
eigenvalues and the normalised columns the components, small ones as exact as large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructType

# Entries become whole numbers, so that sums over any number of vectors are exact.
SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8


def pivoted_cholesky(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(l, order) with a[order][:, order] = l @ l.T; l has as many columns as `a` has rank."""
    a, n = a.copy(), len(a)
    order, l = np.arange(n), np.zeros((n, n))
    least = n * np.finfo(float).eps * a.diagonal().max(initial=0)
    for k in range(n):
        j = k + int(np.argmax(a.diagonal()[k:]))
        if a[j, j] <= least:
            return l[:, :k], order
        for m in (a, a.T, l, order):
            m[[k, j]] = m[[j, k]]
        l[k:, k] = a[k:, k] / np.sqrt(a[k, k])
        a[k + 1 :, k + 1 :] -= np.outer(l[k + 1 :, k], l[k + 1 :, k])
    return l, order


def orthogonal_columns(l: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal. Each step turns disjoint pairs at once, as in a tournament where
    every column meets every other once a sweep."""
    l, n = l.copy(), l.shape[1]
    seats, turned = np.arange(n + n % 2), n > 1
    while turned:
        turned = False
        for _ in range(len(seats) - 1):
            p, q = seats[: len(seats) // 2], seats[: len(seats) // 2 - 1 : -1]
            both = (p < n) & (q < n)
            p, q = p[both], q[both]
            x, y = l[:, p], l[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            skew = np.abs(xy) > len(l) * np.finfo(float).eps * np.sqrt(xx * yy)
            if skew.any():
                turned = True
                x, y, p, q = x[:, skew], y[:, skew], p[skew], q[skew]
                z = (yy - xx)[skew] / (2 * xy[skew])
                t = np.where(z < 0, -1.0, 1.0) / (np.abs(z) + np.hypot(1, z))
                c = 1 / np.hypot(1, t)
                l[:, p], l[:, q] = c * (x - t * y), c * (t * x + y)
            seats = np.r_[seats[:1], seats[-1:], seats[1:-1]]
    return l


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, largest first, and their unit eigenvectors as rows; the largest entry of each is positive."""
    l, order = pivoted_cholesky(covariance)
    columns = orthogonal_columns(l)
    norms = np.sqrt((columns**2).sum(0))
    best = np.argsort(-norms, kind="stable")
    vectors = np.empty((len(best), len(covariance)))
    vectors[:, order] = (columns[:, best] / norms[best]).T
    top = np.abs(vectors).argmax(1)[:, None] if len(best) else np.empty((0, 1), np.int64)
    return norms[best] ** 2, vectors * np.sign(np.take_along_axis(vectors, top, 1))


def _whole(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the vectors of `size` finite entries, and these entries as whole numbers. Entries beyond 2^30 count as
    that, so that sums over millions of them stay within 64 bits."""
    at = np.flatnonzero(pc.list_value_length(vectors).fill_null(-1).to_numpy(zero_copy_only=False) == size)
    entries = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(entries).all(1)
    scaled = np.floor(SCALE * entries[finite].astype(float))
    return at[finite], np.clip(scaled, -(2.0**40), 2.0**40).astype(np.int64) + OFFSET


@dataclass
class Whitening:
    """A fitted projection: `n` vectors with sums `sums` over each entry; `components` as rows, `eigenvalues` of each, and
    the share of all variance that each explains."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: DataFrame, key: str = "vec_id", column: str = "embedding") -> DataFrame:
        """Each usable vector's key, `deviation` (sum over entries of (n * x - sum)^2, exact; NULL beyond 38 digits)
        and `whitened`."""
        n, size = self.n, len(self.sums)
        mean = self.sums / max(1, n)
        middle = np.rint(mean).astype(np.int64)
        rest = self.sums - n * middle
        scaled = self.components.T / np.sqrt(self.eigenvalues)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                at, x = _whole(b.column(1), size)
                # n * x - sum = n * y - rest with small y, so that products mostly stay within 64 bits before the last step.
                y = x - middle
                far = int(np.abs(y).max(initial=0))
                if size * far * max(far, n) >= 1 << 63:
                    y = y.astype(object)
                squares, cross, fixed = (y * y).sum(1).tolist(), (y * rest).sum(1).tolist(), sum(r * r for r in rest.tolist())
                deviation = [n * n * a - 2 * n * c + fixed for a, c in zip(squares, cross)]
                projected = ((x - mean) @ scaled).ravel()
                starts = np.arange(len(x) + 1, dtype=np.int32) * scaled.shape[1]
                columns = [
                    b.column(0).take(pa.array(at)),
                    pa.array([d if d < 10**38 else None for d in deviation], pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(pa.array(starts), pa.array(projected)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [key, "deviation", "whitened"])

        schema = StructType([vectors.schema[key]]).add("deviation", DecimalType(38, 0)).add("whitened", ArrayType(DoubleType()))
        return vectors.select(key, column).mapInArrow(run, schema)


def _scatter(vectors: DataFrame, column: str, size: int, centred) -> np.ndarray:
    """Sum over all vectors of the outer product of `centred(vector)` with itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for b in batches:
            x = centred(b.column(0))
            total = total + x.T @ x
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "total"])

    sums = vectors.select(column).mapInArrow(run, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    out = np.zeros((size, size))
    for r in sums.collect():
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = r["total"]
    return out


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, column: str = "embedding") -> Whitening:
    """Fit up to `components` main directions to all vectors.

    Vectors that are NULL or hold NULL or non-finite entries take no part, nor do those of another length than most.
    Repeated rows count each. Directions in which the vectors don't differ are no components, so equal vectors, a single
    one or an empty table have none.
    """
    lengths = vectors.groupBy(F.size(column).alias("size")).count().where("size > 0")
    most = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size = most["size"] if most else 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(size, np.int64)
        for b in batches:
            _, x = _whole(b.column(0), size)
            n, total = n + len(x), total + x.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total), pa.array([n] * size, pa.int64())], ["i", "total", "n"])

    rows = vectors.select(column).mapInArrow(add, "i long, total long, n long").groupBy("i").agg(F.sum("total"), F.sum("n")).collect()
    sums = np.array([r[1] for r in sorted(rows)], np.int64)
    n = rows[0][2] if rows else 0
    if not n:
        return Whitening(0, sums, np.empty((0, len(sums))), np.empty(0), np.empty(0))
    mean = sums / n
    covariance = _scatter(vectors, column, size, lambda v: _whole(v, size)[1] - mean) / n
    values, directions = principal_components(covariance)
    share = values / max(np.trace(covariance), np.finfo(float).tiny)
    return Whitening(n, sums, directions[:components], values[:components], share[:components])


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """Largest absolute difference between the covariance of whitened vectors and the identity; 0 without components."""
    k = len(model.eigenvalues)
    if not k:
        return 0.0

    # The vectors are projected from their mean, so their own mean is zero.
    def rows(v: pa.Array) -> np.ndarray:
        return v.flatten().to_numpy(zero_copy_only=False).reshape(-1, k)

    return float(np.abs(_scatter(whitened, "whitened", k, rows) / model.n - np.eye(k)).max())


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten all embeddings: one row per vector and component."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    model = fit_whitening(vectors)
    whitened = model.apply(vectors)
    error = identity_error(whitened, model)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"),  # NULL where it exceeds 64 bits
        F.col("value").alias("whitened"),
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
