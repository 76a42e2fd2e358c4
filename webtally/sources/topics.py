"""Message topics: envelopes, decoding, redelivery handling and offset ranges.

A topic is read either from a Kafka cluster (``format('kafka')``, when the
connector is on the classpath) or from envelope rows stored as Parquet with the
same columns (key, value, topic, partition, offset, timestamp, timestampType).
Both give the same DataFrame, so every operator downstream is shared.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.schemas import MESSAGE_ENVELOPE
from webtally.sources.tables import read_table, read_table_stream

#: Columns that identify a message; equal identities are redelivered copies.
MESSAGE_ID = ["topic", "partition", "offset"]


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], *,
               group_id: str | None = None, stream: bool = True,
               starting_offsets: str = "earliest", ending_offsets: str | None = None) -> DataFrame:
    """Subscribe to ``topics`` on a Kafka cluster as one consumer group."""
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if ending_offsets and not stream:
        reader = reader.option("endingOffsets", ending_offsets)
    return reader.load()


def read_envelopes(spark: SparkSession, data_dir: str, table: str, *, stream: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope rows of a topic stored as a Parquet table."""
    if stream:
        return read_table_stream(spark, data_dir, table, MESSAGE_ENVELOPE, max_files_per_trigger)
    return read_table(spark, data_dir, table)


def subscribe(envelopes: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    """Keep the messages of the subscribed topics."""
    if topics is None:
        return envelopes
    return envelopes.where(F.col("topic").isin(list(topics)))


def decode_messages(envelopes: DataFrame) -> DataFrame:
    """Drop the key and decode the value as UTF-8 text (NULL stays NULL)."""
    return envelopes.select(*MESSAGE_ID, "timestamp", F.col("value").cast("string").alias("value"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message identity: redelivered copies are identical, keep one.

    Works on batch and streaming frames; on a stream, bound the state with a
    watermark first and use :func:`distinct_messages_within_watermark`.
    """
    return messages.dropDuplicates(MESSAGE_ID)


def distinct_messages_within_watermark(messages: DataFrame, delay: str) -> DataFrame:
    """Streaming de-duplication of redelivered messages with state bounded by ``delay``.

    Copies carry the broker arrival time of the original, so the watermark on
    ``timestamp`` decides how long an identity is remembered. A copy that comes
    back after the watermark passed its arrival time is dropped as late.
    """
    return messages.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(MESSAGE_ID)


def consumed_offsets(messages: DataFrame, group_id: str) -> DataFrame:
    """Next offset to consume per (topic, partition) for a consumer group."""
    return (messages.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("next_offset"), F.count(F.lit(1)).alias("messages"))
            .withColumn("group_id", F.lit(group_id)))


def offset_ranges_from_start(messages: DataFrame, skip: int, length: int) -> DataFrame:
    """Per partition, the range [m + skip, m + skip + length) from its smallest offset m."""
    return (messages.groupBy("topic", "partition")
            .agg(F.min("offset").alias("m"))
            .select("topic", "partition",
                    (F.col("m") + skip).alias("from_offset"),
                    (F.col("m") + skip + length).alias("until_offset")))


#: Largest number of offset ranges that is broadcast to every task.
MAX_BROADCAST_RANGES = 200_000


def select_offset_ranges(messages: DataFrame, ranges: DataFrame,
                         max_broadcast_ranges: int = MAX_BROADCAST_RANGES) -> DataFrame:
    """Messages whose offset lies in [from_offset, until_offset) of a range for its partition.

    The smallest and largest offset of all ranges go to the scan as plain filters,
    which skip the files and row groups outside. The range list is counted in the
    same pass: when it is within ``max_broadcast_ranges`` (it normally has a few
    rows per topic partition) it is broadcast, so every task filters its own
    messages and no topic partition is gathered into one task. A longer list falls
    back to a shuffled join, where adaptive skew handling splits oversized topic
    partitions.
    """
    r = ranges.select(F.col("topic").alias("r_topic"), F.col("partition").alias("r_partition"),
                      "from_offset", "until_offset")
    n, low, high = r.agg(F.count(F.lit(1)), F.min("from_offset"), F.max("until_offset")).first()
    if n:
        messages = messages.where((F.col("offset") >= low) & (F.col("offset") < high))
    if n <= max_broadcast_ranges:
        r = F.broadcast(r)
    cond = ((messages["topic"] == r["r_topic"]) & (messages["partition"] == r["r_partition"])
            & (messages["offset"] >= r["from_offset"]) & (messages["offset"] < r["until_offset"]))
    return messages.join(r, cond, "left_semi")
