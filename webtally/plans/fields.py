"""Jobs that apply the scalar column expressions to whole tables.

They expose the building blocks on their own: delimited-field access, log-time
parsing, time rendering, composite keys and the anonymous-user default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.functions.columns import (
    compose_key as compose_key_col, default_user as default_user_col, fields, format_day, format_second,
    parse_log_time as parse_log_time_col, utc_offset_text,
)
from webtally.operators import forum
from webtally.plans.access import ACCESS_TOPIC_TABLE
from webtally.plans.common import accepted_forum, unique_messages
from webtally.plans.forum import FORUM_CTE, channel_pv
from webtally.sources.topics import MESSAGE_ID

#: Offset of the forum's wall-clock times from UTC.
FORUM_OFFSET = "+08:00"

FIELD_AT_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", coalesce(decode(value), '') AS v FROM access_messages)
SELECT topic, "partition", "offset", CAST(generate_subscripts(string_split(v, chr(9)), 1) AS INT) AS field,
       unnest(string_split(v, chr(9))) AS text
FROM m
"""

PARSE_LOG_TIME_SQL = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", coalesce(decode(value), '') AS v FROM access_messages),
t AS (SELECT topic, "partition", "offset", string_split(v, chr(9))[2] AS log_time_text FROM m),
p AS (
  SELECT *, CASE WHEN regexp_full_match(split_part(log_time_text, ' ', 1),
      '[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(split_part(log_time_text, ' ', 1), '%d/%b/%Y:%H:%M:%S') END AS log_time
  FROM t
)
SELECT topic, "partition", "offset", log_time_text, log_time, CAST(log_time AS DATE) AS day,
       CASE WHEN strpos(log_time_text, ' ') > 0 THEN substr(log_time_text, strpos(log_time_text, ' ') + 1) END AS utc_offset
FROM p
"""

FORMAT_TIME_SQL = "WITH" + FORUM_CTE + """
SELECT topic, "partition", "offset", strftime(event_time, '%Y-%m-%d') AS day_text,
       strftime(event_time, '%Y-%m-%d %H:%M:%S') AS second_text,
       strftime(make_timestamp(epoch_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S.%g') AS sent_text,
       epoch_ms
FROM ev
"""

COMPOSE_KEY_SQL = "WITH" + FORUM_CTE + """
SELECT event_time AS event_second, channel, strftime(event_time, '%Y-%m-%d %H:%M:%S') || '_' || channel AS row_key,
       count(*)::BIGINT AS views
FROM views GROUP BY ALL
"""

DEFAULT_USER_SQL = "WITH" + FORUM_CTE + """
SELECT topic, "partition", "offset", user_id, coalesce(user_id, -1) AS viewer FROM views
"""

ENCODE_FORUM_EVENTS_SQL = "WITH" + FORUM_CTE + """
SELECT topic, "partition", "offset",
  strftime(event_time, '%Y-%m-%d %H:%M:%S') || ',' || CAST(epoch_ms AS VARCHAR) || ',' ||
  coalesce(CAST(user_id AS VARCHAR), 'null') || ',' || CAST(page_id AS VARCHAR) || ',' || channel || ',' || action AS value
FROM ev
"""


def field_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tab-separated field of every access message, with its 1-based position."""
    m = unique_messages(spark, data_dir, ACCESS_TOPIC_TABLE)
    exploded = m.select(*MESSAGE_ID, F.posexplode(fields(F.coalesce("value", F.lit("")), "\t")).alias("pos", "text"))
    return exploded.select(*MESSAGE_ID, (F.col("pos") + 1).cast("int").alias("field"), "text")


def parse_log_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-time field of every access message as written, parsed to wall time, day and offset."""
    m = unique_messages(spark, data_dir, ACCESS_TOPIC_TABLE)
    text = F.get(fields(F.coalesce("value", F.lit("")), "\t"), 1)
    t = m.select(*MESSAGE_ID, text.alias("log_time_text"))
    return t.select(*MESSAGE_ID, "log_time_text", parse_log_time_col("log_time_text").alias("log_time"),
                    F.to_date(parse_log_time_col("log_time_text")).alias("day"),
                    utc_offset_text("log_time_text").alias("utc_offset"))


def format_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted forum events rendered as day and second text, and their send time in milliseconds.

    ``sent_text`` renders ``epoch_ms`` at the forum's UTC+8 offset with whole
    milliseconds (``SSS``).
    """
    ev = accepted_forum(spark, data_dir, ["event_time", "epoch_ms"])
    sent = F.from_utc_timestamp(F.timestamp_millis("epoch_ms"), FORUM_OFFSET)
    return ev.select(*MESSAGE_ID, format_day("event_time").alias("day_text"),
                     format_second("event_time").alias("second_text"),
                     F.date_format(sent, "yyyy-MM-dd HH:mm:ss.SSS").alias("sent_text"), "epoch_ms")


def compose_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per second and channel under composite row keys ``second_channel``."""
    per = channel_pv(spark, data_dir)
    return per.select("event_second", "channel", compose_key_col(format_second("event_second"), "channel", sep="_")
                      .alias("row_key"), "views")


def default_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forum views with the viewer id used for counting: anonymous users as -1."""
    v = forum.views(accepted_forum(spark, data_dir, ["user_id", "action"]))
    return v.select(*MESSAGE_ID, "user_id", default_user_col("user_id").alias("viewer"))


def encode_forum_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted forum events encoded back to canonical comma-separated lines."""
    ev = accepted_forum(spark, data_dir, ["event_time", "epoch_ms", "user_id", "page_id", "channel", "action"])
    return forum.encode_forum_event(ev).select(*MESSAGE_ID, "value")
