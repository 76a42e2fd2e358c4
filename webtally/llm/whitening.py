"""Whitening of integer vectors along their principal components.

The fit looks at each distinct vector once. Spark sums up the vectors, then the products of
their deviations from the mean (the scatter), both as one partial sum for each task. The
covariance that results has one row and column for each dimension, so the driver can
factorise it: pivoted Cholesky gives a triangular factor L with L L' = V, and one-sided
Jacobi rotations make the columns of L orthogonal. Their squared norms are then the
eigenvalues of V and the normalised columns its eigenvectors. V is never squared or
iterated on, so small eigenvalues keep their precision.

Defined results: null vectors, vectors with a null entry, and vectors of another length than
most (ties: the longer) take no part. Repeated vectors count once in the fit and are all
whitened. Components without variance don't exist, so there may be fewer than asked for, and
none if all vectors are equal. No vectors give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm import text as tx
from webtally.session import work_dir

#: Greatest size of an entry that ``to_integers`` takes.
MAX_ENTRY = float(1 << 40)


def to_integers(vector: str, scale: int, offset: int) -> Column:
    """``floor(scale * c) + offset`` of each entry c, as bigint.

    Null for a vector that is null or has an entry that is null, not finite or, scaled, over ``MAX_ENTRY``.
    """
    scaled = F.transform(F.col(vector), lambda c: c.cast("double") * scale)
    fits = F.forall(scaled, lambda c: F.coalesce(F.abs(c) <= MAX_ENTRY, F.lit(False)))
    return F.when(fits, F.transform(scaled, lambda c: F.floor(c).cast("long") + F.lit(offset).cast("long")))


@dataclass
class Whitening:
    """What ``fit`` learned: ``axes`` has one row for each component, by falling ``variances``."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Deviations from the mean; the mean's whole part is taken off in integers, so no digits are lost."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (x - whole) - rest

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.axes / np.sqrt(self.variances)[:, None]).T

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum of squares of n x - sums, exact; null where that doesn't fit 64 bits.

        Integers wrap around, which leaves every result that fits exact.
        """
        wrapped = np.array([s & (1 << 64) - 1 for s in self.sums], np.uint64)
        off = x.astype(np.uint64) * np.uint64(self.n) - wrapped
        size = (np.square(self.centred(x) * self.n)).sum(1)
        return pa.array((off * off).sum(1, dtype=np.uint64).astype(np.int64), mask=size > 9.2e18)


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """L (one row for each of v's, as many columns as v has rank) with L L' = v, for a positive semidefinite v."""
    left = v.astype(float).copy()
    least = len(v) * np.finfo(float).eps * max(left.diagonal().max(initial=0), 0)
    columns = []
    while len(columns) < len(v):
        p = int(left.diagonal().argmax())
        if left[p, p] <= least:
            break
        column = left[:, p] / np.sqrt(left[p, p])
        left -= np.outer(column, column)
        left[p], left[:, p] = 0, 0  # rounding must not bring a used row back
        columns.append(column)
    return np.array(columns).T.reshape(len(v), len(columns))


def jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """(squared norms, unit columns) of ``factor`` after rotations that make its columns orthogonal, greatest first.

    Each step rotates disjoint pairs of columns at once; after as many steps as columns all have met.
    """
    u = np.asfortranarray(factor, float).copy(order="F")
    k = u.shape[1]
    ring = np.arange(k + k % 2)
    for _ in range(sweeps if k > 1 else 0):
        rotated = False
        for _ in range(len(ring) - 1):
            i, j = ring[:len(ring) // 2], ring[::-1][:len(ring) // 2]
            both = np.maximum(i, j) < k
            i, j = i[both], j[both]
            a, b = u[:, i], u[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            turn = np.abs(ab) > len(u) * np.finfo(float).eps * np.sqrt(aa * bb)
            if turn.any():
                rotated = True
                half = (bb - aa) / np.where(turn, 2 * ab, 1)
                t = np.where(turn, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)), 0)
                c = 1 / np.hypot(1, t)
                u[:, i], u[:, j] = c * a - c * t * b, c * t * a + c * b
            ring[1:] = np.roll(ring[1:], 1)
        if not rotated:
            break
    squares = (u * u).sum(0)
    order = np.argsort(-squares, kind="stable")
    return squares[order], u[:, order] / np.sqrt(squares[order])


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            x = batch.column("x")
            yield x.flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """(number, sums by dimension) of the vectors of the commonest length, exact."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("x").value_lengths().to_numpy()
            for size in np.unique(sizes):
                x = batch.column("x").filter(pa.array(sizes == size))
                sums = x.flatten().to_numpy().reshape(len(x), size).sum(0)
                yield pa.RecordBatch.from_pydict({"size": [size], "n": [len(x)], "sums": [sums]},
                                                 pa.schema({"size": pa.int32(), "n": pa.int64(), "sums": pa.list_(pa.int64())}))

    parts = vectors.where(F.size("x") > 0).mapInArrow(run, "size int, n bigint, sums array<bigint>")
    sums = (parts.select("size", "n", F.posexplode("sums").alias("at", "s")).groupBy("size", "at")
            .agg(F.sum("n").alias("n"), F.sum(F.col("s").cast("decimal(38,0)")).alias("s")))
    common = F.max(F.struct("n", "size")).alias("common")
    best = sums.agg(common).first()["common"]
    if best is None:
        return 0, []
    rows = sums.where(F.col("size") == best["size"]).collect()  # one row for each dimension
    return int(best["n"]), [int(r["s"]) for r in sorted(rows, key=lambda r: r["at"])]


def _scatter(vectors: DataFrame, of) -> tuple[np.ndarray, np.ndarray]:
    """(sum of y, sum of y y') over the rows y of ``of(matrix of vectors)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for x in _matrices(batches):
            y = of(x)
            total = total + np.vstack([y.sum(0), y.T @ y])
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"line": np.arange(len(total), dtype=np.int32), "numbers": list(total)})

    def add(part: pa.Table) -> pa.Table:
        numbers = np.vstack([x.values.to_numpy() for x in part.column("numbers")])
        return pa.table({"line": part.column("line")[:1], "numbers": [numbers.sum(0)]})

    schema = "line int, numbers array<double>"
    rows = vectors.mapInArrow(run, schema).groupBy("line").applyInArrow(add, schema).collect()  # a line a dimension
    total = np.array([r["numbers"] for r in sorted(rows, key=lambda r: r["line"])])
    return total[0], total[1:]


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learns the whitening of the array<bigint> column ``x``; None without vectors.

    Each distinct vector counts once. ``identity_error`` is measured on the same vectors: how far the
    covariance of what they are whitened to is from the identity, at most.
    """
    spark, path = vectors.sparkSession, f"{work_dir(vectors.sparkSession, 'whitening')}/vectors"
    vectors.select("x").where("x is not null").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    n, sums = _sums(distinct)
    if not n:
        return None
    distinct = distinct.where(F.size("x") == len(sums))
    model = Whitening(n, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)
    _, scatter = _scatter(distinct, model.centred)
    covariance = scatter / n
    variances, axes = jacobi(pivoted_cholesky(covariance))
    model = Whitening(n, sums, axes.T[:components], variances[:components], float(covariance.trace()))
    if len(model.variances):
        mean, products = (m / n for m in _scatter(distinct, model.whiten))
        model.identity_error = float(np.abs(products - np.outer(mean, mean) - np.eye(len(mean))).max())
    return model


def transform(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """``vectors`` that take part, with ``whitened`` array<double> and ``deviation`` bigint.

    ``deviation`` is the sum of squares of n x - sums, null beyond 64 bits. Columns of these names are replaced.
    """
    vectors = vectors.drop("whitened", "deviation")
    schema = f"{tx.schema_of(vectors)}, whitened array<double>, deviation bigint"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in _matrices([batch]):
                white = model.whiten(x)
                ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(ends, white.ravel()), model.deviations(x)],
                    [*batch.schema.names, "whitened", "deviation"])

    return vectors.where(F.size("x") == len(model.sums)).mapInArrow(run, schema)
