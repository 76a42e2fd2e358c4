"""Nearest vectors by cosine, from randomly rotated one-bit codes.

All vectors are centred on the mean of a sample, scaled to length one and rotated at random;
the signs of the result are a vector's code, one bit a dimension, packed in bytes. Two
numbers beside it correct what the signs lose: the distance from the centre, and how well
the code points along its vector. From these, the inner product with a query is estimated
with a known error: it lies within ``BOUND`` standard deviations of the estimate in all but
about one of 100,000 cases.

Every query is held against the codes of every vector. Only vectors whose upper bound
reaches the k-th best lower bound are reranked with the original vectors in double
precision, so results depend on the codes only in those rare cases.

Queries are sent out in blocks of ``QUERIES``; each block is one pass over the vectors that
returns at most k rows for each query and task.

Defined results: vectors that are null, empty, zero, of another length than most, or that
hold null or non-finite components take no part; nor do rows without an id. Ties go to the
smaller id; with fewer than k candidates all are returned. Rows that repeat an id are taken
once, with their largest vector in array order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtally.session import checkpoint_root

BOUND = 4.5
QUERIES = 4096
#: Vectors that are coded and compared at a time.
STEP = 4096
#: Vectors that set the centre; any sample gives right bounds, a good one gives tight ones.
SAMPLE = 10_000


class Coder:
    """A rotation and a centre, and the codes they give."""

    def __init__(self, sample: np.ndarray, width: int, seed: int = 11):
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True) if len(sample) else np.zeros((1, width))
        self.centre = unit.mean(axis=0)
        self.rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]

    def residual(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rotated directions from the centre, distances from it)."""
        rest = unit - self.centre
        size = np.linalg.norm(rest, axis=1)
        return (rest / np.maximum(size, 1e-12)[:, None]) @ self.rotation, size

    def code(self, unit: np.ndarray) -> tuple[np.ndarray, ...]:
        """(packed signs, distance from the centre, cosine of code and vector, product with the centre)."""
        turned, size = self.residual(unit)
        fit = np.abs(turned).sum(axis=1) / turned.shape[1] ** 0.5
        return np.packbits(turned > 0, axis=1), size, np.maximum(fit, 1e-6), unit @ self.centre

    def bounds(self, codes: tuple[np.ndarray, ...], queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of the cosine of each query (row) and each vector (column)."""
        packed, size, fit, along = codes
        turned, far = self.residual(queries)
        width = turned.shape[1]
        signs = np.unpackbits(packed, axis=1, count=width).astype(np.float32) * 2 - 1
        inner = (turned.astype(np.float32) @ signs.T) / (width ** 0.5 * fit)
        spread = np.sqrt(np.maximum(1 - fit ** 2, 0)) / fit / (width - 1 or 1) ** 0.5
        # cos(q, v) = (q - c).(v - c) + q.c + v.c - c.c
        scale = far[:, None] * size
        middle = scale * inner + (queries @ self.centre)[:, None] + along - self.centre @ self.centre
        return middle - BOUND * scale * spread - 1e-6, middle + BOUND * scale * spread + 1e-6


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def exact_cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def _search(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, ids, queries = shared.value
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        best_score = np.full((len(ids), k), -np.inf)
        best_id = np.full((len(ids), k), np.iinfo(np.int64).max)
        for whole in batches:
            for at in range(0, whole.num_rows, STEP):
                batch = whole.slice(at, STEP)
                names, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1), queries.shape[1])
                codes = coder.code(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
                for q in range(0, len(ids), 256):
                    low, high = coder.bounds(codes, unit_queries[q:q + 256])
                    own = names == ids[q:q + 256, None]
                    low[own] = high[own] = -np.inf
                    bar = best_score[q:q + 256, -1]
                    if low.shape[1] >= k:
                        bar = np.maximum(bar, np.partition(low, -k, axis=1)[:, -k])
                    rows, columns = np.nonzero((high >= bar[:, None]) & ~own)
                    ends = np.searchsorted(rows, np.arange(len(low) + 1))
                    for i in np.unique(rows):
                        near = columns[ends[i]:ends[i + 1]]
                        score = np.concatenate([best_score[q + i], exact_cosines(queries[q + i], vectors[near])])
                        name = np.concatenate([best_id[q + i], names[near]])
                        order = np.lexsort((name, -score))[:k]
                        best_score[q + i], best_id[q + i] = score[order], name[order]
        found = np.isfinite(best_score)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, found.sum(axis=1))), pa.array(best_id[found]),
                                          pa.array(best_score[found])], ["query_id", "vec_id", "score"])
    return run


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding array<double>) of the rows that take part."""
    v = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", v.alias("embedding")).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    width = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (width["n"] if width else 1)).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def search(vectors: DataFrame, is_query: Column, k: int = 5, block: int = QUERIES) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other rows of every row where ``is_query`` holds."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = usable(vectors).checkpoint(eager=True)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    queries = rows.where(is_query)
    blocks = queries.count() // block + 1
    number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    parts = []
    coder = None
    for b in range(blocks):
        some = queries.where(number == b).toPandas().sort_values("vec_id")
        if not len(some):
            continue
        matrix = np.array(some["embedding"].to_list(), np.float64)
        coder = coder or Coder(np.array(sample["embedding"].to_list(), np.float64), matrix.shape[1])
        shared = spark.sparkContext.broadcast((coder, some["vec_id"].to_numpy(np.int64), matrix))
        part = rows.mapInArrow(_search(shared, k), "query_id bigint, vec_id bigint, score double")
        parts.append(part.checkpoint(eager=True) if blocks > 1 else part)
    if not parts:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
