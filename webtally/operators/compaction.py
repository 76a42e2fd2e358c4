"""Compaction of per-batch visitor detail.

A stream writes one detail partition per micro-batch, which is replay-safe but
leaves many small partitions per day. Once a day can no longer receive lines it
is folded into one row per (day, agent_ip) at a new location. Readers combine
the compacted days with the per-batch rows of the days not yet compacted, so
the totals they see are the same before, during and after the swap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.sources.sinks import read_written, write_partitions


def closed_days(lines: DataFrame, settle_hours: int, horizon=None) -> DataFrame:
    """Days whose every line arrived ``settle_hours`` before ``horizon``.

    ``horizon`` defaults to the newest arrival in ``lines``; it is one value, so
    it is fetched as a scalar rather than joined.
    """
    if horizon is None:
        horizon = lines.agg(F.max("timestamp")).first()[0]
    if horizon is None:
        return lines.select("day").limit(0)
    cutoff = F.lit(horizon).cast("timestamp") - F.expr(f"INTERVAL {int(settle_hours)} HOURS")
    return (lines.groupBy("day").agg(F.max("timestamp").alias("last_arrival"))
            .where(F.col("last_arrival") <= cutoff).select("day"))


def compact_detail(spark: SparkSession, per_batch: DataFrame, days: DataFrame, location: str) -> DataFrame:
    """Fold the per-batch rows of ``days`` into one row per visitor-day at ``location``.

    The write goes to a fresh location; nothing is visible
    to readers until Spark commits the whole job.
    """
    # ``days`` has one row per calendar day: a bounded, broadcast-sized list.
    folded = (per_batch.join(F.broadcast(days.select("day").distinct()), "day", "left_semi")
              .groupBy("day", "agent_ip").agg(F.sum("hits").cast("long").alias("hits")))
    write_partitions(folded, location, ["day"])
    return read_written(spark, location, "agent_ip string, hits bigint, day date").select("day", "agent_ip", "hits")


def current_detail(per_batch: DataFrame, compacted: DataFrame) -> DataFrame:
    """The visitor detail readers should see: compacted days plus open days' batch rows."""
    compacted_days = F.broadcast(compacted.select("day").distinct())
    open_rows = (per_batch.join(compacted_days, "day", "left_anti")
                 .groupBy("day", "agent_ip").agg(F.sum("hits").cast("long").alias("hits")))
    return compacted.select("day", "agent_ip", "hits").unionByName(open_rows)
