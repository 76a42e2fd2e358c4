"""A wide counter row kept current from a topic: lines per leading field.

Each qualifier of the row holds the number of lines with that leading field in the
latest 5-second batch of arrival time that has any. A micro-batch of the stream may
hold a part of such a batch, or several, in any order: counts of the same batch add
up, and a later batch replaces an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webtally.operators import traffic
from webtally.sources.topics import decode_messages
from webtally.streaming.ledger import exactly_once
from webtally.streaming.runner import run_until_done, start_foreach_batch
from webtally.streaming.store import DEFAULT_FOLD_EVERY, BatchStore


def latest_counts(rows: DataFrame) -> DataFrame:
    """Per qualifier: its latest batch and the lines of that batch."""
    per_batch = rows.groupBy("qualifier", "last_batch").agg(F.sum("lines").alias("lines"))
    return per_batch.groupBy("qualifier").agg(F.max("last_batch").alias("last_batch"),
                                              F.max_by("lines", "last_batch").alias("lines"))


def wide_row_store(root: str, fold_every: int = DEFAULT_FOLD_EVERY) -> BatchStore:
    return BatchStore(os.path.join(root, "row"), "qualifier string, last_batch bigint, lines bigint",
                      latest_counts, fold_every)


class WideRowSink:
    def __init__(self, store: BatchStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        counts = traffic.first_field_counts(traffic.with_batch(batch))
        self.store.write(latest_counts(counts.select(F.col("first_field").alias("qualifier"),
                                                     F.col("batch_id").alias("last_batch"), "lines")), batch_id)


def start_wide_row(envelopes: DataFrame, root: str, *, trigger: str | None = "5 seconds", available_now: bool = False,
                   fold_every: int = DEFAULT_FOLD_EVERY) -> StreamingQuery:
    sink = exactly_once(WideRowSink(wide_row_store(root, fold_every)), os.path.join(root, "offsets"))
    return start_foreach_batch(decode_messages(envelopes), sink, os.path.join(root, "checkpoint"),
                               trigger=trigger, available_now=available_now)


def run_wide_row_available(envelopes: DataFrame, root: str, fold_every: int = DEFAULT_FOLD_EVERY) -> None:
    run_until_done(start_wide_row(envelopes, root, available_now=True, fold_every=fold_every))


def read_wide_row(spark: SparkSession, root: str, row_key: str = "Counter", family: str = "c1") -> DataFrame:
    """The cells of the wide row, each with its latest batch."""
    return wide_row_store(root).read(spark).select(
        F.lit(row_key).alias("row_key"), F.lit(family).alias("family"), "qualifier",
        F.col("lines").cast("string").alias("value"), "last_batch")
