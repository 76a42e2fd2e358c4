"""Automated-traffic detection from per-visitor behaviour.

A visitor (agent_ip) is flagged when its traffic looks machine-made: a large
share of all hits, bursts far above human speed, or a user agent that
announces a crawler or a command-line client. All features are grouped
aggregates over the accepted lines; the only global value, the total hit
count, is fetched as a scalar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: User-agent fragments of crawlers and scripted clients (case-insensitive).
BOT_AGENT_PATTERN = r"(?i)(bot|crawler|spider|curl|wget|python-requests|httpclient|scrapy)"


def visitor_features(lines: DataFrame) -> DataFrame:
    """Per visitor: hits, addresses used, busiest minute and share of bot-like user agents."""
    per_minute = (lines.groupBy("agent_ip", F.date_trunc("minute", "log_time").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("n")))
    peak = per_minute.groupBy("agent_ip").agg(F.max("n").alias("peak_minute_hits"),
                                             F.count(F.lit(1)).alias("active_minutes"))
    base = lines.groupBy("agent_ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("ip_address").alias("addresses"),
        F.avg(F.col("browser").rlike(BOT_AGENT_PATTERN).cast("double")).alias("bot_agent_share"))
    return base.join(peak, "agent_ip")


def flag_bots(features: DataFrame, total_hits: int, share_limit: float = 0.05,
              peak_limit: int = 60, agent_limit: float = 0.5) -> DataFrame:
    """Adds ``share``, ``reasons`` and ``is_bot`` from the thresholds."""
    share = F.col("hits") / F.lit(max(total_hits, 1))
    reasons = F.filter(F.array(
        F.when(share >= share_limit, F.lit("heavy_share")),
        F.when(F.col("peak_minute_hits") >= peak_limit, F.lit("burst_rate")),
        F.when(F.col("bot_agent_share") >= agent_limit, F.lit("bot_user_agent"))), lambda x: x.isNotNull())
    return (features.withColumn("share", share).withColumn("reasons", reasons)
            .withColumn("is_bot", F.size("reasons") > 0))
