"""Delivery statistics of message topics: redeliveries and offset gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_stats(ids: DataFrame) -> DataFrame:
    """Per (topic, partition): delivered rows, distinct offsets, replays, offset span and gaps."""
    per_offset = ids.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.sum("copies").cast("long").alias("delivered"),
                 F.count(F.lit(1)).alias("distinct_messages"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
            .select("topic", "partition", "delivered", "distinct_messages",
                    (F.col("delivered") - F.col("distinct_messages")).alias("replayed"),
                    "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_messages")).alias("gaps")))
