"""Traffic metrics: visitor detail, daily page views and unique visitors, batch counts.

Page views (PV) count accepted lines; unique visitors (UV) count distinct
``agent_ip`` strings. Daily figures come from the visitor detail
(day, agent_ip, hits): one aggregate gives both PV (sum of hits) and UV (rows),
so the raw lines are grouped once and the day totals work on the small detail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtally.functions.columns import batch_of, leading_field


def visitor_day_hits(accepted_lines: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Hits per (day, agent_ip), optionally per extra key such as ``batch_id``."""
    return (accepted_lines.groupBy(*extra_keys, "day", "agent_ip")
            .agg(F.count(F.lit(1)).alias("hits")))


def daily_traffic(detail: DataFrame) -> DataFrame:
    """(day, pv, uv) from visitor detail with one row per (day, agent_ip)."""
    return detail.groupBy("day").agg(F.sum("hits").cast("long").alias("pv"),
                                     F.count(F.lit(1)).alias("uv"))


def fold_detail(detail: DataFrame) -> DataFrame:
    """Collapse per-batch detail rows into one row per (day, agent_ip)."""
    return detail.groupBy("day", "agent_ip").agg(F.sum("hits").cast("long").alias("hits"))


def requested_days(days: DataFrame) -> DataFrame:
    """Distinct requested days."""
    return days.select("day").where(F.col("day").isNotNull()).distinct()


def for_requested_days(per_day: DataFrame, days: DataFrame, zero_cols: tuple[str, ...]) -> DataFrame:
    """One row per requested day, zeros where ``per_day`` has none.

    ``days`` is a calendar list (at most one row per day), so it is small; the
    day metrics are joined onto it.
    """
    out = requested_days(days).join(per_day, "day", "left")
    for c in zero_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("long")))
    return out


def with_batch(messages: DataFrame, ts_col: str = "timestamp", seconds: int = 5) -> DataFrame:
    """Adds ``batch_id``: the micro-batch of each message by its arrival time."""
    return messages.withColumn("batch_id", batch_of(ts_col, seconds))


def batch_lines(messages: DataFrame) -> DataFrame:
    """Messages per batch, unfiltered."""
    return messages.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))


def batch_visitors(messages_with_agent: DataFrame) -> DataFrame:
    """Distinct countable agents per batch (rows with a NULL agent are skipped)."""
    return (messages_with_agent.where(F.col("agent_ip").isNotNull())
            .groupBy("batch_id").agg(F.count_distinct("agent_ip").alias("visitors")))


def first_field_counts(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines per (batch, leading tab field), unfiltered."""
    first = leading_field(F.coalesce(F.col(value_col), F.lit(""))).alias("first_field")
    return messages.groupBy("batch_id", first).agg(F.count(F.lit(1)).alias("lines"))


def bounce(detail: DataFrame) -> DataFrame:
    """Per day: visitors, those with exactly one hit, and their share."""
    return (detail.groupBy("day")
            .agg(F.count(F.lit(1)).alias("visitors"),
                 F.count_if(F.col("hits") == 1).alias("bounced"))
            .withColumn("bounce_rate", F.col("bounced") / F.col("visitors")))


def top_per_group(df: DataFrame, group: list[str], order: list, n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` with a 1-based, gapless rank.

    Spark applies the rank limit inside each task before the shuffle, so a large
    group never sends more than ``n`` candidates per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= n))
