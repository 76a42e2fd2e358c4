"""Streaming jobs run over the stored topics.

Each job reads its topic table as a stream, processes everything available
(``availableNow``) with its checkpoint and output tables in a fresh folder under
the session's checkpoint root, and returns the resulting table. In production
the same ``start_*`` functions run on a Kafka source with a processing-time
trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.plans.common import ACCESS_TOPIC_TABLE, FORUM_TOPIC_TABLE, TOKEN_LINE_TABLE, prepare
from webtally.session import work_dir
from webtally.sources.lines import read_line_table
from webtally.sources.sinks import batch_partition_writer, fan_out, read_written
from webtally.sources.topics import decode_messages, read_envelopes
from webtally.streaming import counters as cstream
from webtally.streaming import latest, wide_row
from webtally.streaming import traffic as tstream
from webtally.streaming import users as ustream
from webtally.streaming import windows as wstream
from webtally.streaming.ledger import exactly_once

# Check SQL (DuckDB) for the streams whose results are fixed; they reuse the
# batch definitions because a stream must end with the batch result.
from webtally.plans.access import DAILY_TRAFFIC_SQL as STREAM_DAILY_TRAFFIC_SQL
from webtally.plans.access import ACCESS_CTE
from webtally.plans.access import FIRST_FIELD_WIDE_COUNTS_SQL as STREAM_FIRST_FIELD_COUNTS_SQL
from webtally.plans.forum import FORUM_CTE
from webtally.plans.forum import LATEST_MESSAGE_CELL_SQL as STREAM_LATEST_MESSAGE_SQL
from webtally.plans.tokens import STREAM_SLIDING_TOKENS_SQL, STREAM_TUMBLING_TOKENS_SQL, TOKEN_CTE

STREAM_HOURLY_TRAFFIC_SQL = "WITH" + ACCESS_CTE + """
SELECT date_trunc('hour', log_time) AS hour_start, count(*)::BIGINT AS pv, count(DISTINCT agent_ip)::BIGINT AS uv
FROM acc GROUP BY 1
"""

STREAM_RUNNING_COUNTERS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT topic, "partition", "offset", coalesce(decode(value), '') AS value FROM forum_messages
),
arr AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS toks FROM lines
)
SELECT 'Counter' AS row_key, token AS qualifier, count(*)::BIGINT AS value
FROM (SELECT unnest(toks) AS token FROM arr) GROUP BY token
"""

STREAM_USER_FIRST_SEEN_SQL = "WITH" + FORUM_CTE + """
SELECT user_id,
  arg_min(event_time, (event_time, epoch_ms, "partition", "offset")) AS first_time,
  arg_min(channel, (event_time, epoch_ms, "partition", "offset")) AS channel,
  arg_min(action, (event_time, epoch_ms, "partition", "offset")) AS action,
  count(*)::BIGINT AS events
FROM ev WHERE user_id IS NOT NULL GROUP BY user_id
"""

STREAM_CHANNEL_DAY_COUNTERS_SQL = "WITH" + FORUM_CTE + """
SELECT strftime(day, '%Y-%m-%d') AS row_key, channel AS qualifier, count(*)::BIGINT AS value FROM views GROUP BY 1, 2
"""

STREAM_BATCH_METRICS_SQL = r"""
WITH msg AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS raw FROM access_messages
),
b AS (
  SELECT *, CAST(floor(epoch_us("timestamp") / 5000000) AS BIGINT) AS batch_id,
         string_split(coalesce(raw, ''), chr(9)) AS f FROM msg
),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(split_part(f[2], ' ', 1),
      '[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(split_part(f[2], ' ', 1), '%d/%b/%Y:%H:%M:%S') END AS t
  FROM b
)
SELECT batch_id, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE f[1] <> 'No match!!!' AND f[1] <> '' AND len(f) >= 8 AND f[8] <> '' AND t IS NOT NULL)::BIGINT AS accepted,
  count(DISTINCT CASE WHEN f[1] <> 'No match!!!' AND f[8] <> '' THEN f[8] END)::BIGINT AS visitors
FROM v GROUP BY batch_id
"""

__all__ = [
    "STREAM_DAILY_TRAFFIC_SQL", "STREAM_HOURLY_TRAFFIC_SQL", "STREAM_RUNNING_COUNTERS_SQL",
    "STREAM_TUMBLING_TOKENS_SQL", "STREAM_SLIDING_TOKENS_SQL", "STREAM_USER_FIRST_SEEN_SQL",
    "STREAM_CHANNEL_DAY_COUNTERS_SQL", "STREAM_BATCH_METRICS_SQL", "STREAM_FIRST_FIELD_COUNTS_SQL",
    "STREAM_LATEST_MESSAGE_SQL", "TOKEN_CTE",
]


def _topic_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    prepare(spark)
    return read_envelopes(spark, data_dir, table, stream=True)


def stream_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor detail, daily PV/UV and their published cells kept current from the access topic."""
    paths = tstream.TrafficPaths(work_dir(spark, "daily-traffic"))
    tstream.run_traffic_available(_topic_stream(spark, data_dir, ACCESS_TOPIC_TABLE), paths)
    return tstream.read_summary(spark, paths)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """PV and UV per hour of logged time, kept current from the access topic."""
    paths = tstream.TrafficPaths(work_dir(spark, "hourly-traffic"))
    tstream.run_traffic_available(_topic_stream(spark, data_dir, ACCESS_TOPIC_TABLE), paths, grain="hour")
    return tstream.read_summary(spark, paths, grain="hour")


def stream_running_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time token counters over the forum topic, from replay-safe per-batch deltas."""
    root = work_dir(spark, "running-counters")
    cstream.run_counters_available(_topic_stream(spark, data_dir, FORUM_TOPIC_TABLE), root, cstream.token_deltas)
    return cstream.read_totals(spark, root)


def stream_channel_day_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day channel view counters (one counter row per day) from the forum topic."""
    root = work_dir(spark, "channel-day-counters")
    cstream.run_counters_available(_topic_stream(spark, data_dir, FORUM_TOPIC_TABLE), root,
                                   cstream.channel_day_view_deltas)
    return cstream.read_totals(spark, root)


def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_line_table(spark, data_dir, TOKEN_LINE_TABLE, stream=True)


def stream_tumbling_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per 10-second tumbling window of arrival time, stored as cells."""
    root = work_dir(spark, "tumbling-tokens")
    wstream.run_token_windows_available(_line_stream(spark, data_dir), root, "10 seconds")
    return wstream.read_window_counts(spark, root)


def stream_sliding_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per 3-second window sliding every second, no watermark."""
    root = work_dir(spark, "sliding-tokens")
    wstream.run_token_windows_available(_line_stream(spark, data_dir), root, "3 seconds", "1 second")
    return wstream.read_window_counts(spark, root)


def stream_channel_views_watermark(spark: SparkSession, data_dir: str, length: str = "1 minute",
                                   watermark: str = "1 hour") -> DataFrame:
    """Per-minute channel views by event time; a watermark drops very late events and bounds state."""
    root = work_dir(spark, "channel-views")
    q = wstream.start_channel_views(_topic_stream(spark, data_dir, FORUM_TOPIC_TABLE), root,
                                    length=length, watermark=watermark, available_now=True)
    from webtally.streaming.runner import run_until_done

    run_until_done(q)
    return wstream.read_window_counts(spark, root, key_name="channel").withColumnRenamed("count", "views")


def stream_user_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First forum event and event count of every identified user."""
    root = work_dir(spark, "first-seen")
    ustream.run_first_seen_available(_topic_stream(spark, data_dir, FORUM_TOPIC_TABLE), root)
    return ustream.read_first_seen(spark, root)


def stream_first_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide row ``Counter``/``c1`` kept current from the access topic: latest batch's lines per leading field."""
    root = work_dir(spark, "wide-row")
    wide_row.run_wide_row_available(_topic_stream(spark, data_dir, ACCESS_TOPIC_TABLE), root)
    return wide_row.read_wide_row(spark, root)


def stream_latest_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell ``test``/``f``/``cid`` kept current from the forum topic: always the latest message."""
    root = work_dir(spark, "latest-message")
    latest.run_latest_message_available(_topic_stream(spark, data_dir, FORUM_TOPIC_TABLE), root)
    return latest.read_latest_message(spark, root)


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh lines, accepted lines and visitors for each 5-second batch of the access topic."""
    from webtally.streaming.runner import run_until_done, start_foreach_batch

    root = work_dir(spark, "batch-metrics")
    stream = decode_messages(_topic_stream(spark, data_dir, ACCESS_TOPIC_TABLE))
    sink = exactly_once(tstream.BatchMetricsSink(root), os.path.join(root, "offsets"))
    run_until_done(start_foreach_batch(stream, sink, os.path.join(root, "checkpoint"), available_now=True))
    return tstream.metrics_store(root).read(spark).select(
        F.col("bucket").alias("batch_id"), "lines", "accepted", "visitors")


def sink_foreach_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One access stream handed to three outputs per micro-batch, each written once.

    Outputs: the raw messages, the quarantine of rejected lines and the
    visitor detail. The batch is computed once and persisted for all three;
    each output replaces its own ``batch_id`` partition. The result lists rows
    written per output and batch.
    """
    from webtally.operators import access, traffic
    from webtally.streaming.runner import run_until_done, start_foreach_batch

    root = work_dir(spark, "fan-out")
    outputs = {
        "messages": lambda b: b.select("topic", "partition", "offset", "timestamp", "value"),
        "quarantine": lambda b: access.rejected(access.parse_access_log(b)),
        "visitor_detail": lambda b: traffic.visitor_day_hits(access.accepted(access.parse_access_log(b))),
    }
    handler = exactly_once(fan_out([batch_partition_writer(os.path.join(root, name), fn)
                                    for name, fn in outputs.items()]), os.path.join(root, "offsets"))
    stream = decode_messages(_topic_stream(spark, data_dir, ACCESS_TOPIC_TABLE))
    run_until_done(start_foreach_batch(stream, handler, os.path.join(root, "checkpoint"), available_now=True))
    written = [read_written(spark, os.path.join(root, name), "batch_id bigint").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows")).withColumn("output", F.lit(name)) for name in outputs]
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out.select("output", "batch_id", "rows")
