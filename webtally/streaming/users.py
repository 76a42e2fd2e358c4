"""First-seen records of forum users, kept current from the stream.

Each micro-batch stores, per user, its earliest accepted event and its event
count; the current record of a user is the earliest of those events and the sum
of the counts. Nothing is held in streaming state, and a re-run batch replaces
its own rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webtally.operators import forum
from webtally.sources.topics import decode_messages
from webtally.streaming.ledger import exactly_once
from webtally.streaming.runner import run_until_done, start_foreach_batch
from webtally.streaming.store import DEFAULT_FOLD_EVERY, BatchStore

#: Fields of the first event, in the order that decides which event is first.
FIRST_FIELDS = ["event_time", "epoch_ms", "partition", "offset", "channel", "action"]


def first_seen_rows(messages: DataFrame) -> DataFrame:
    """Per identified user: earliest accepted event and number of accepted events."""
    ev = forum.accepted(forum.parse_forum_events(messages, keep=("partition", "offset")))
    ev = ev.where(F.col("user_id").isNotNull())
    return ev.groupBy("user_id").agg(F.min(F.struct(*FIRST_FIELDS)).alias("first"), F.count(F.lit(1)).alias("events"))


def earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(F.min("first").alias("first"), F.sum("events").cast("long").alias("events"))


def first_seen_store(root: str, fold_every: int = DEFAULT_FOLD_EVERY) -> BatchStore:
    return BatchStore(os.path.join(root, "users"),
                      "user_id bigint, first struct<event_time: timestamp_ntz, epoch_ms: bigint, "
                      "partition: int, offset: bigint, channel: string, action: string>, events bigint",
                      earliest, fold_every)


class FirstSeenSink:
    def __init__(self, store: BatchStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        self.store.write(first_seen_rows(batch), batch_id)


def start_first_seen(envelopes: DataFrame, root: str, *, trigger: str | None = "5 seconds",
                     available_now: bool = False, fold_every: int = DEFAULT_FOLD_EVERY) -> StreamingQuery:
    sink = exactly_once(FirstSeenSink(first_seen_store(root, fold_every)), os.path.join(root, "offsets"))
    return start_foreach_batch(decode_messages(envelopes), sink, os.path.join(root, "checkpoint"),
                               trigger=trigger, available_now=available_now)


def run_first_seen_available(envelopes: DataFrame, root: str, fold_every: int = DEFAULT_FOLD_EVERY) -> None:
    run_until_done(start_first_seen(envelopes, root, available_now=True, fold_every=fold_every))


def read_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return first_seen_store(root).read(spark).select("user_id", F.col("first.event_time").alias("first_time"),
        F.col("first.channel").alias("channel"), F.col("first.action").alias("action"),
        "events")
