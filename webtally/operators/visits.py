"""Visits and returning visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(lines: DataFrame) -> DataFrame:
    """Visits of each visitor: a visit ends when more than 30 minutes pass without a line.

    Lines of the same half-hour of the clock always belong to one visit, so they are first
    combined, inside the tasks and then across them. A visitor is gathered in one place only
    after that, with at most 48 rows a day, however many lines it sent.
    """
    at = F.struct("log_time", "topic", "partition", "offset", "request")
    blocks = (lines.groupBy("agent_ip", F.window("log_time", "30 minutes").alias("half_hour"))
              .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("hits"))
              .select("agent_ip", F.col("first.log_time").alias("session_start"), F.col("first.request").alias("entry_request"),
                      F.col("last.log_time").alias("end"), F.col("last.request").alias("exit"), "hits"))
    # One sort serves all steps from here on: of each visit only the first block is kept, and what
    # stands just before the next visit's first block, or last of all, is where the visit ends.
    order = Window.partitionBy("agent_ip").orderBy("session_start")
    so_far = F.struct("end", "exit", F.sum("hits").over(order).alias("hits"))
    starts = (blocks.withColumn("reached", so_far)
              .withColumn("before", F.lag("reached").over(order))
              .withColumn("final", F.last("reached").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
              .where(F.col("before").isNull() | (F.col("session_start") > F.col("before.end") + F.expr("INTERVAL 30 MINUTES"))))
    visits = starts.withColumn("reached", F.coalesce(F.lead("before").over(order), "final"))
    return visits.select("agent_ip", "session_start", F.col("reached.end").alias("session_end"),
                         (F.col("reached.hits") - F.coalesce(F.col("before.hits"), F.lit(0))).alias("hits"),
                         "entry_request", F.col("reached.exit").alias("exit_request"))


def retention(detail: DataFrame) -> DataFrame:
    """From visitor detail: how many visitors of each first day came ``days_after`` days later."""
    first = F.min("day").over(Window.partitionBy("agent_ip"))
    per_day = (detail.select("day", first.alias("first_day"))
               .groupBy("first_day", F.date_diff("day", "first_day").alias("days_after"))
               .agg(F.count(F.lit(1)).alias("visitors")))
    # Every visitor of a cohort came on day 0.
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return (per_day.withColumn("cohort", cohort)
            .withColumn("retention", F.col("visitors") / F.col("cohort")))


def conversions(events: DataFrame) -> DataFrame:
    """Per channel: identified viewers, and those who register later than their first view of it.

    ``events`` are accepted forum events. The registration may be in any channel.
    """
    view = F.when(F.col("action") == "View", F.col("event_time"))
    register = F.when(F.col("action") == "Register", F.col("event_time"))
    users = (events.where(F.col("user_id").isNotNull() & F.col("action").isin("View", "Register"))
             .groupBy("user_id", "channel").agg(F.min(view).alias("first_view"), F.max(register).alias("registered"))
             .withColumn("registered", F.max("registered").over(Window.partitionBy("user_id"))))
    return (users.where(F.col("first_view").isNotNull()).groupBy("channel")
            .agg(F.count(F.lit(1)).alias("viewers"),
                 F.count_if(F.col("registered") > F.col("first_view")).alias("registered"))
            .withColumn("conversion", F.col("registered") / F.col("viewers")))
