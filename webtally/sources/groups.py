"""Consumer groups over stored topics: each run carries on where the last one stopped.

A group's positions are the next offset of every topic partition, committed after each run.
A run takes the messages from there on, hands them to its output, and commits only what the
output has stored. If it fails in between, the next run has the same number, takes the same
messages and whatever came since, and replaces what the failed one wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.sources.sinks import read_written, write_partitions
from webtally.sources.topics import MESSAGE_ID

POSITION = "topic string, partition int, next_offset bigint, run bigint"

#: Topic partitions whose positions are broadcast to all tasks.
MAX_BROADCAST_PARTITIONS = 100_000


class ConsumerGroup:
    """The positions of one group, kept under ``path``. One run at a time."""

    def __init__(self, path: str):
        self.path = path

    def positions(self, spark: SparkSession) -> tuple[int, DataFrame]:
        """(number of the next run, next offset of each topic partition read so far)."""
        runs = read_written(spark, self.path, POSITION)
        last = runs.agg(F.max("run")).first()[0]
        return (0 if last is None else last + 1), runs.where(F.col("run") == last).drop("run")

    def waiting(self, messages: DataFrame, most: int | None = None) -> DataFrame:
        """Messages that the group hasn't committed, each once; per topic partition the first ``most`` offsets at most."""
        _, at = self.positions(messages.sparkSession)
        return self._waiting(messages, at, most).dropDuplicates(MESSAGE_ID)

    def _waiting(self, messages: DataFrame, at: DataFrame, most: int | None) -> DataFrame:
        n, least = at.agg(F.count(F.lit(1)), F.min("next_offset")).first()
        if n and messages.select("topic", "partition").distinct().join(at, ["topic", "partition"], "left_anti").isEmpty():
            messages = messages.where(F.col("offset") >= least)  # reaches the scan
        at = F.broadcast(at) if n <= MAX_BROADCAST_PARTITIONS else at
        new = messages.join(at, ["topic", "partition"], "left").where("next_offset IS NULL OR offset >= next_offset")
        if most is not None:
            first = new.groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"))
            first = F.broadcast(first) if first.count() <= MAX_BROADCAST_PARTITIONS else first
            new = new.join(first, ["topic", "partition"]).where(F.col("offset") < F.col("first_offset") + most)
        return new.select(*messages.columns)

    def run(self, messages: DataFrame, output: Callable[[DataFrame, int], DataFrame], most: int | None = None) -> bool:
        """Hand new messages and the run's number to ``output``, then commit; False if there were none.

        ``output`` stores the messages in place of what it stored under this number before, and returns
        (topic, partition, offset) of what is stored now.
        """
        run, at = self.positions(messages.sparkSession)
        new = self._waiting(messages, at, most)
        if new.isEmpty():
            return False
        reached = output(new.dropDuplicates(MESSAGE_ID), run).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
        # Positions only move on; partitions without new messages keep theirs.
        now = at.unionByName(reached).groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))
        write_partitions(now.withColumn("run", F.lit(run).cast("long")).coalesce(1), self.path, ["run"])
        return True


ARCHIVED = ("key binary, value binary, partition int, offset bigint, timestamp timestamp, timestampType int, "
            "topic string, day date, run bigint")


class TopicArchive:
    """Messages as they came, stored under ``path`` by topic, UTC day of arrival and run."""

    def __init__(self, path: str):
        self.path = path

    def read(self, spark: SparkSession) -> DataFrame:
        return read_written(spark, self.path, ARCHIVED)

    def add(self, messages: DataFrame, run: int) -> DataFrame:
        """Output of a consumer group's run."""
        day = F.to_date("timestamp")
        rows = messages.withColumn("day", day).withColumn("run", F.lit(run).cast("long"))
        write_partitions(rows.hint("rebalance", "topic", "day"), self.path, ["topic", "day", "run"])
        return self.read(messages.sparkSession).where(F.col("run") == run).select(*MESSAGE_ID)
