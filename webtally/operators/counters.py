"""Running counters: idempotent increments, merges and lookups.

Counters are (row_key, qualifier, value BIGINT). Micro-batches write signed
deltas tagged with their ``batch_id`` and write ``attempt``; a retried batch may
leave a partial lower attempt beside a full higher one, so only the greatest
attempt of each batch counts. Totals are stored values plus counted deltas, all
computed with grouped aggregates that combine partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTER_KEY = ["row_key", "qualifier"]


def counted_attempts(deltas: DataFrame) -> DataFrame:
    """Delta rows of the greatest attempt of their batch.

    The greatest attempt per batch is one row per batch id: a small table that
    the adaptive planner broadcasts once it has measured it.
    """
    last = deltas.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return deltas.join(last, ["batch_id", "attempt"], "left_semi")


def collapse_deltas(deltas: DataFrame) -> DataFrame:
    """One delta per (batch_id, row_key, qualifier) of the counted attempts."""
    return (counted_attempts(deltas).groupBy("batch_id", *COUNTER_KEY)
            .agg(F.sum("delta").cast("long").alias("delta"), F.count(F.lit(1)).alias("increments")))


def apply_deltas(store: DataFrame, deltas: DataFrame) -> DataFrame:
    """New totals: stored value (0 if absent) plus the counted deltas (0 if none).

    Every key of either table gets a row, including a key that only appears in
    an attempt that does not count (its total is then its stored value or 0).
    """
    last = deltas.groupBy("batch_id").agg(F.max("attempt").alias("last_attempt"))
    marked = deltas.join(last, "batch_id").select(
        *COUNTER_KEY,
        F.when(F.col("attempt") == F.col("last_attempt"), F.col("delta")).otherwise(F.lit(0)).alias("value"))
    return (store.select(*COUNTER_KEY, "value").unionByName(marked)
            .groupBy(*COUNTER_KEY).agg(F.sum("value").cast("long").alias("value")))


def lookup(keys: DataFrame, counters: DataFrame, found_name: str = "found") -> DataFrame:
    """Requested counters; unknown keys read 0. Requests with a NULL qualifier are skipped."""
    req = keys.where(F.col("qualifier").isNotNull()).select(*COUNTER_KEY).distinct()
    c = counters.select(*COUNTER_KEY, "value").withColumn("_hit", F.lit(True))
    return req.join(c, COUNTER_KEY, "left").select(
        *COUNTER_KEY, F.coalesce(F.col("value"), F.lit(0).cast("long")).alias("value"),
        F.coalesce(F.col("_hit"), F.lit(False)).alias(found_name))


def row_maps(counters: DataFrame) -> DataFrame:
    """Each counter row as one map of qualifier -> value.

    A counter row holds a bounded set of qualifiers (one per token or channel),
    so the map is built per row key after a shuffle on the key.
    """
    return counters.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("counters"))


def totals_from_deltas(deltas: DataFrame) -> DataFrame:
    """Counters as the sum of all stored per-batch deltas."""
    return deltas.groupBy(*COUNTER_KEY).agg(F.sum("delta").cast("long").alias("value"))
