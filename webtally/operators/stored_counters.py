"""A stored counter table to which micro-batches add in place.

``totals/`` has the counters, in buckets by a hash of their key. ``applied/`` records what
the counted attempt of each batch added, in blocks of batch numbers. From the two an
update tells what is new: an attempt that was applied before, or that comes after a higher
one of its batch, adds nothing, and a higher attempt takes the place of what a lower one
added. Only the buckets whose counters change are rewritten. Both tables change together,
so an update that failed half-way is completed and never counts twice.

A counter that only attempts which don't count have named exists with value 0. An attempt
must come whole in one update.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.operators.counters import COUNTER_KEY
from webtally.operators.stored_tables import (
    BUCKET_COLUMNS, DEFAULT_BUCKETS, bucket_count, finish, in_buckets, replace, with_bucket,
)
from webtally.sources.sinks import read_written

TOTALS = "row_key string, qualifier string, value bigint, buckets int, bucket int"
APPLIED = "batch_id bigint, attempt int, row_key string, qualifier string, delta bigint, block bigint"

#: Batches whose record is kept, and rewritten, together.
BLOCK = 1000


def _totals(spark: SparkSession, path: str) -> DataFrame:
    return read_written(spark, os.path.join(path, "totals"), TOTALS)


def read_counters(spark: SparkSession, path: str) -> DataFrame:
    """(row_key, qualifier, value) of the table at ``path``; empty before it has been written."""
    return _totals(spark, path).select(*COUNTER_KEY, "value")


def create_counters(counters: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Start the table at ``path`` with ``counters`` (row_key, qualifier, value)."""
    rows = with_bucket(counters.select(*COUNTER_KEY, "value"), COUNTER_KEY, buckets)
    replace(path, {"totals": (rows, BUCKET_COLUMNS, COUNTER_KEY)})


def add_deltas(deltas: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> list[int]:
    """Add ``deltas`` (batch_id, attempt, row_key, qualifier, delta); returns the buckets that were rewritten.

    ``buckets`` holds for a new table; a stored one keeps its number.
    """
    spark = deltas.sparkSession
    finish(spark, path)
    new = (deltas.groupBy("batch_id", "attempt", *COUNTER_KEY).agg(F.sum("delta").alias("delta"))
           .withColumn("block", F.floor(F.col("batch_id") / BLOCK)).withColumn("known", F.lit(False)))
    blocks = [r[0] for r in deltas.select(F.floor(F.col("batch_id") / BLOCK)).distinct().collect()]
    known = read_written(spark, os.path.join(path, "applied"), APPLIED).where(F.col("block").isin(blocks))
    both = new.unionByName(known.withColumn("known", F.lit(True)))
    # Of equal attempts the one that was applied before counts. One row per batch.
    which = F.struct("attempt", "known")
    last = both.groupBy("batch_id").agg(F.max(which).alias("last"))
    counts = F.when(which == F.col("last"), F.col("delta")).otherwise(0)
    was = F.when(F.col("known"), F.col("delta")).otherwise(0)
    marked = both.join(last, "batch_id").select("block", "batch_id", F.col("last.attempt").alias("attempt"), *COUNTER_KEY,
                                                counts.alias("delta"), was.alias("was"), "known",
                                                (~F.col("last.known")).alias("fresh")).persist()
    try:
        changes = (marked.groupBy(*COUNTER_KEY).agg(F.sum(F.col("delta") - F.col("was")).alias("value"),
                                                    F.max("known").alias("known"))
                   .where("value <> 0 OR NOT known").select(*COUNTER_KEY, "value"))
        stored = _totals(spark, path)
        buckets = bucket_count(stored, buckets)
        changes = with_bucket(changes, COUNTER_KEY, buckets)
        touched = sorted(r[0] for r in changes.select("bucket").distinct().collect())
        if not touched and marked.where("fresh").isEmpty():
            return []
        totals = (stored.where(in_buckets(touched)).unionByName(changes).groupBy(*COUNTER_KEY, *BUCKET_COLUMNS)
                  .agg(F.sum("value").cast("long").alias("value")))
        applied = marked.groupBy("batch_id", "attempt", *COUNTER_KEY, "block").agg(F.sum("delta").cast("long").alias("delta"))
        replace(path, {"totals": (totals, BUCKET_COLUMNS, COUNTER_KEY),
                       "applied": (applied, ["block"], ["batch_id", *COUNTER_KEY])})
        return touched
    finally:
        marked.unpersist()
