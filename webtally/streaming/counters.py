"""Replay-safe running counters from a stream.

Each micro-batch counts its tokens (or channel views) and stores the counts
as its deltas, replacing them if the batch runs again. Totals are the sum of all
deltas, which are folded from time to time (see ``store``), so replays,
restarts and different batch cuts give the same counters. The checkpoint
records which batches are committed; a batch that crashed half-way is re-run
with the same id and the same input. Redelivered messages are dropped by the
offset ledger before counting.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webtally.functions.columns import format_day
from webtally.operators import forum
from webtally.operators.counters import totals_from_deltas
from webtally.operators.tokens import tokens_only
from webtally.sources.topics import decode_messages
from webtally.streaming.runner import run_until_done, start_foreach_batch
from webtally.streaming.ledger import exactly_once
from webtally.streaming.store import DEFAULT_FOLD_EVERY, BatchStore

#: Row that holds the all-time token totals.
TOKEN_COUNTER_ROW = "Counter"


def token_deltas(batch: DataFrame, row_key: str = TOKEN_COUNTER_ROW) -> DataFrame:
    """Per-token counts of one batch as counter deltas of ``row_key``.

    A message without a value reads as an empty line (one empty token).
    """
    lines = batch.withColumn("value", F.coalesce(F.col("value"), F.lit("")))
    return (tokens_only(lines).groupBy("token").agg(F.count(F.lit(1)).alias("delta"))
            .select(F.lit(row_key).alias("row_key"), F.col("token").alias("qualifier"), "delta"))


def channel_day_view_deltas(batch: DataFrame) -> DataFrame:
    """Per-(day, channel) view counts of one batch as deltas of day rows."""
    views = forum.views(forum.accepted(forum.parse_forum_events(batch)))
    return (views.groupBy(format_day(F.to_date("event_time")).alias("row_key"),
                          F.col("channel").alias("qualifier"))
            .agg(F.count(F.lit(1)).alias("delta")))


def sum_deltas(rows: DataFrame) -> DataFrame:
    return rows.groupBy("row_key", "qualifier").agg(F.sum("delta").cast("long").alias("delta"))


def delta_store(path: str, fold_every: int = DEFAULT_FOLD_EVERY) -> BatchStore:
    return BatchStore(path, "row_key string, qualifier string, delta bigint", sum_deltas, fold_every)


class DeltaSink:
    """Stores ``deltas(batch)``; a re-run replaces them."""

    def __init__(self, path: str, deltas: Callable[[DataFrame], DataFrame], fold_every: int = DEFAULT_FOLD_EVERY):
        self.store = delta_store(path, fold_every)
        self.deltas = deltas

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        self.store.write(self.deltas(batch), batch_id)


def counter_paths(root: str) -> tuple[str, str]:
    return os.path.join(root, "deltas"), os.path.join(root, "checkpoint")


def offsets_path(root: str) -> str:
    return os.path.join(root, "offsets")


def start_counter_stream(envelopes: DataFrame, root: str, deltas: Callable[[DataFrame], DataFrame], *,
                         handler=None, trigger: str | None = "2 seconds",
                         available_now: bool = False) -> StreamingQuery:
    """Start a counter stream over a topic; deltas go to ``root/deltas``."""
    delta_path, checkpoint = counter_paths(root)
    sink = exactly_once(handler or DeltaSink(delta_path, deltas), offsets_path(root))
    return start_foreach_batch(decode_messages(envelopes), sink, checkpoint,
                               trigger=trigger, available_now=available_now)


def run_counters_available(envelopes: DataFrame, root: str, deltas: Callable[[DataFrame], DataFrame], *,
                           handler=None) -> None:
    run_until_done(start_counter_stream(envelopes, root, deltas, handler=handler, available_now=True))


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current counters: the sum of every stored batch's deltas."""
    delta_path, _ = counter_paths(root)
    return totals_from_deltas(delta_store(delta_path).rows(spark))
