"""One cell that always holds the latest message of a topic.

The latest message is the greatest by (timestamp, partition, offset), so copies, late
deliveries and batches that run again change nothing, and no record of consumed
offsets is needed. A batch writes the cell only if it brings a later message.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webtally.sources.topics import decode_messages
from webtally.streaming.runner import run_until_done, start_foreach_batch
from webtally.streaming.store import DEFAULT_FOLD_EVERY, BatchStore

MESSAGE = "arrived bigint, partition int, offset bigint, value string"


def latest_message(rows: DataFrame) -> DataFrame:
    """The latest of ``rows`` (``arrived`` in microseconds since the epoch), or no row."""
    newest = F.max_by(F.struct("arrived", "partition", "offset", "value"), F.struct("arrived", "partition", "offset"))
    return rows.agg(newest.alias("m")).where(F.col("m").isNotNull()).select("m.*")


def latest_store(root: str, fold_every: int = DEFAULT_FOLD_EVERY) -> BatchStore:
    return BatchStore(os.path.join(root, "cell"), MESSAGE, latest_message, fold_every)


class LatestMessageSink:
    def __init__(self, store: BatchStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = latest_message(batch.withColumn("arrived", F.unix_micros("timestamp"))).first()
        held = self.store.read(spark).first()
        if new is not None and (held is None or tuple(new)[:3] > tuple(held)[:3]):
            self.store.write(spark.createDataFrame([tuple(new)], MESSAGE), batch_id)


def start_latest_message(envelopes: DataFrame, root: str, *, trigger: str | None = "5 seconds",
                         available_now: bool = False, fold_every: int = DEFAULT_FOLD_EVERY) -> StreamingQuery:
    return start_foreach_batch(decode_messages(envelopes), LatestMessageSink(latest_store(root, fold_every)),
                               os.path.join(root, "checkpoint"), trigger=trigger, available_now=available_now)


def run_latest_message_available(envelopes: DataFrame, root: str, fold_every: int = DEFAULT_FOLD_EVERY) -> None:
    run_until_done(start_latest_message(envelopes, root, available_now=True, fold_every=fold_every))


def read_latest_message(spark: SparkSession, root: str, row_key: str = "test", family: str = "f",
                        qualifier: str = "cid") -> DataFrame:
    """The cell: one row, or none before the first message."""
    return latest_store(root).read(spark).select(
        F.lit(row_key).alias("row_key"), F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
        "value", "partition", "offset")
