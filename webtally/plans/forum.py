"""Jobs over the forum-event topic: validation, views, channels, pages, users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.functions.columns import default_user
from webtally.operators import cells, forum, visits
from webtally.operators.traffic import top_per_group
from webtally.plans.common import FORUM_TOPIC_TABLE, accepted_forum, messages, parsed_forum, unique_messages
from webtally.schemas import FORUM_EVENT
from webtally.session import work_dir
from webtally.sources.sinks import publish_to_topic, read_written, to_topic_envelopes, write_partitions
from webtally.sources.topics import MESSAGE_ID

#: Topic the canonical forum events are published to.
EXPORT_TOPIC = "forum-events-clean"

# ---------------------------------------------------------------------------
# Check SQL (DuckDB). FORUM_CTE validates forum lines like parse_forum_events.
# ---------------------------------------------------------------------------
FORUM_CTE = r"""
msg AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS raw FROM forum_messages
),
split AS (
  SELECT *, string_split(coalesce(raw, ''), ',') AS f FROM msg
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS t,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS epoch,
    CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN try_cast(f[3] AS BIGINT) END AS uid,
    CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS pid
  FROM split
),
parsed AS (
  SELECT *,
    CASE WHEN len(f) <> 6 THEN 'field_count'
         WHEN t IS NULL THEN 'bad_time'
         WHEN epoch IS NULL OR pid IS NULL OR (uid IS NULL AND f[3] <> 'null') THEN 'bad_number'
         WHEN f[5] = '' OR f[6] = '' THEN 'empty_field' END AS reject_reason
  FROM typed
),
ev AS (
  SELECT topic, "partition", "offset", "timestamp", raw, t AS event_time, epoch AS epoch_ms,
         uid AS user_id, pid AS page_id, f[5] AS channel, f[6] AS action,
         CAST(t AS DATE) AS day, date_trunc('hour', t) AS hour_start
  FROM parsed WHERE reject_reason IS NULL
),
views AS (SELECT * FROM ev WHERE action = 'View')
"""

FORUM_REJECT_COUNTS_SQL = "WITH" + FORUM_CTE + """
SELECT coalesce(reject_reason, 'accepted') AS outcome, count(*)::BIGINT AS events FROM parsed GROUP BY 1
"""

PARSE_FORUM_EVENTS_SQL = "WITH" + FORUM_CTE + """
SELECT topic, "partition", "offset",
  CASE WHEN reject_reason IS NULL THEN t END AS event_time,
  CASE WHEN reject_reason IS NULL THEN epoch END AS epoch_ms,
  CASE WHEN reject_reason IS NULL THEN uid END AS user_id,
  CASE WHEN reject_reason IS NULL THEN pid END AS page_id,
  CASE WHEN reject_reason IS NULL THEN f[5] END AS channel,
  CASE WHEN reject_reason IS NULL THEN f[6] END AS action,
  reject_reason
FROM parsed
"""

FILTER_VIEWS_SQL = "WITH" + FORUM_CTE + """
SELECT topic, "partition", "offset", event_time, user_id, page_id, channel FROM views
"""

CHANNEL_PV_SQL = "WITH" + FORUM_CTE + """
SELECT event_time AS event_second, channel, count(*)::BIGINT AS views FROM views GROUP BY 1, 2
"""

VIEWER_UV_SQL = "WITH" + FORUM_CTE + """
SELECT event_time AS event_second, count(DISTINCT coalesce(user_id, -1))::BIGINT AS users FROM views GROUP BY 1
"""

REGISTRATIONS_SQL = "WITH" + FORUM_CTE + """
SELECT hour_start, count(*)::BIGINT AS registrations, count(DISTINCT user_id)::BIGINT AS users
FROM ev WHERE action = 'Register' GROUP BY 1
"""

PAGE_PV_SQL = "WITH" + FORUM_CTE + """
SELECT day, page_id, count(*)::BIGINT AS views, count(DISTINCT user_id)::BIGINT AS users FROM views GROUP BY 1, 2
"""

CHANNEL_DAILY_ROLLUP_SQL = "WITH" + FORUM_CTE + """
SELECT 'channel' AS level, day, channel, count(*)::BIGINT AS views, count(DISTINCT user_id)::BIGINT AS users
FROM views GROUP BY day, channel
UNION ALL
SELECT 'day', day, NULL, count(*)::BIGINT, count(DISTINCT user_id)::BIGINT FROM views GROUP BY day
UNION ALL
SELECT 'all', NULL, NULL, count(*)::BIGINT, count(DISTINCT user_id)::BIGINT FROM views
"""

TOP_PAGES_DAILY_SQL = "WITH" + FORUM_CTE + """,
per_page AS (SELECT day, page_id, count(*)::BIGINT AS views FROM views GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, page_id) AS rnk FROM per_page)
SELECT day, CAST(rnk AS INT) AS rank, page_id, views FROM ranked WHERE rnk <= 10
"""

REGISTRATION_CONVERSION_SQL = "WITH" + FORUM_CTE + """,
seen AS (SELECT channel, user_id, min(event_time) AS first_view FROM views WHERE user_id IS NOT NULL GROUP BY 1, 2),
regs AS (SELECT user_id, max(event_time) AS registered_at FROM ev WHERE action = 'Register' AND user_id IS NOT NULL GROUP BY 1)
SELECT channel, count(*)::BIGINT AS viewers, count(*) FILTER (WHERE registered_at > first_view)::BIGINT AS registered,
       (count(*) FILTER (WHERE registered_at > first_view)) / count(*) AS conversion
FROM seen LEFT JOIN regs USING (user_id) GROUP BY channel
"""

LATEST_MESSAGE_CELL_SQL = """
SELECT 'test' AS row_key, 'f' AS family, 'cid' AS qualifier, decode(value) AS value, "partition", "offset"
FROM forum_messages ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC LIMIT 1
"""

LATEST_MESSAGE_PER_CHANNEL_SQL = "WITH" + FORUM_CTE + """
SELECT channel, arg_max(raw, ("timestamp", "partition", "offset")) AS value,
       arg_max("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_max("offset", ("timestamp", "partition", "offset")) AS "offset"
FROM ev GROUP BY channel
"""

FORUM_EVENT_EXPORT_SQL = "WITH" + FORUM_CTE + """
SELECT "partition" AS source_partition, "offset" AS source_offset,
  strftime(event_time, '%Y-%m-%d %H:%M:%S') || ',' || CAST(epoch_ms AS VARCHAR) || ',' ||
  coalesce(CAST(user_id AS VARCHAR), 'null') || ',' || CAST(page_id AS VARCHAR) || ',' || channel || ',' || action AS value
FROM ev
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def parse_forum_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every forum message; rejected lines are quarantined with their reason.

    Parsed rows are written partitioned by outcome (accepted apart from each
    reject reason, which keeps the raw line) and read back.
    """
    parsed = parsed_forum(spark, data_dir, keep=("value",))
    out = work_dir(spark, "forum-validated")
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    raw = F.when(F.col("reject_reason").isNotNull(), F.col("value"))
    write_partitions(parsed.withColumn("raw", raw).drop("value").withColumn("outcome", outcome), out, ["outcome"])
    return read_written(spark, out, FORUM_EVENT).select(*MESSAGE_ID, "event_time", "epoch_ms", "user_id", "page_id",
                                                       "channel", "action", "reject_reason")


def forum_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forum messages per validation outcome."""
    parsed = parsed_forum(spark, data_dir)
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("outcome")
    return parsed.groupBy(outcome).agg(F.count(F.lit(1)).alias("events"))


def _views(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return forum.views(accepted_forum(spark, data_dir, ["action", *columns])).drop("action")


def filter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events whose action is exactly ``View``."""
    return _views(spark, data_dir, ["event_time", "user_id", "page_id", "channel"]).select(
        *MESSAGE_ID, "event_time", "user_id", "page_id", "channel")


def channel_pv(spark: SparkSession, data_dir: str, grain: str = "second") -> DataFrame:
    """Views per (event second, channel); ``grain`` may coarsen the time bucket."""
    v = _views(spark, data_dir, ["event_time", "channel"])
    return (v.groupBy(F.date_trunc(grain, "event_time").cast("timestamp_ntz").alias("event_second"), "channel")
            .agg(F.count(F.lit(1)).alias("views")))


def viewer_uv(spark: SparkSession, data_dir: str, grain: str = "second",
              include_anonymous: bool = True) -> DataFrame:
    """Distinct viewing users per second; all anonymous viewers count as one user."""
    v = _views(spark, data_dir, ["event_time", "user_id"])
    user = default_user("user_id") if include_anonymous else F.col("user_id")
    return (v.groupBy(F.date_trunc(grain, "event_time").cast("timestamp_ntz").alias("event_second"))
            .agg(F.count_distinct(user).alias("users")))


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations and distinct registering users per hour."""
    r = forum.registrations(accepted_forum(spark, data_dir, ["event_time", "user_id", "action"]))
    return (r.groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("registrations"), F.count_distinct("user_id").alias("users")))


def registration_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: identified viewers, and how many of them register after their first view of it."""
    return visits.conversions(accepted_forum(spark, data_dir, ["event_time", "user_id", "channel", "action"]))


def page_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct identified viewers per day and page."""
    v = _views(spark, data_dir, ["event_time", "page_id", "user_id"])
    return (v.groupBy(F.to_date("event_time").alias("day"), "page_id")
            .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users")))


def channel_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per (day, channel) with per-day subtotals and a grand total (ROLLUP)."""
    v = _views(spark, data_dir, ["event_time", "channel", "user_id"]).withColumn("day", F.to_date("event_time"))
    rolled = v.rollup("day", "channel").agg(F.count(F.lit(1)).alias("views"),
                                            F.count_distinct("user_id").alias("users"),
                                            F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, F.lit("channel")).when(F.col("_g") == 1, F.lit("day"))
             .otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "day", "channel", "views", "users")


def top_pages_daily(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most viewed pages of each day (ties to the smaller page id)."""
    v = _views(spark, data_dir, ["event_time", "page_id"])
    per_page = v.groupBy(F.to_date("event_time").alias("day"), "page_id").agg(F.count(F.lit(1)).alias("views"))
    ranked = top_per_group(per_page, ["day"], [F.col("views").desc(), F.col("page_id").asc()], n)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "page_id", "views")


def latest_message_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forum message written to cell ``test``/``f``/``cid``; the latest one stays.

    The write is checked: the job fails unless exactly one cell results.
    """
    # Copies of the latest message are equal, so none needs removing first.
    m = messages(spark, data_dir, FORUM_TOPIC_TABLE)
    cell = cells.latest_cell(m, "test", "f", "cid")
    out = work_dir(spark, "latest-cell")
    cell.write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    if written.count() != 1:
        raise RuntimeError("latest-message cell write did not produce exactly one cell")
    return written.select("row_key", "family", "qualifier", "value", "partition", "offset")


def latest_message_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid forum line per channel, as a grouped latest-message cell."""
    ev = accepted_forum(spark, data_dir, ["channel"], keep=("timestamp", "value"))
    cell = cells.latest_cell(ev, "latest", "f", "line", group=["channel"])
    return cell.select("channel", "value", "partition", "offset")


def forum_event_export(spark: SparkSession, data_dir: str, topic: str = EXPORT_TOPIC) -> DataFrame:
    """Valid events re-encoded as canonical lines and published, unkeyed, to ``topic``."""
    ev = accepted_forum(spark, data_dir, ["event_time", "epoch_ms", "user_id", "page_id", "channel", "action"])
    lines = forum.encode_forum_event(ev).select(F.col("partition").alias("source_partition"),
                                                F.col("offset").alias("source_offset"), "value")
    out = work_dir(spark, "forum-export")
    publish_to_topic(to_topic_envelopes(lines, topic, extra=("source_partition", "source_offset")), topic, path=out)
    published = spark.read.parquet(out)
    return published.select("source_partition", "source_offset", F.col("value").cast("string").alias("value"))


def approx_channel_users_hourly(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Exact views and HLL-estimated distinct identified viewers per hour and channel."""
    v = _views(spark, data_dir, ["event_time", "channel", "user_id"]).where(F.col("user_id").isNotNull())
    hour = F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour_start")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_config_k)).cast("double")
    return v.groupBy(hour, "channel").agg(F.count(F.lit(1)).alias("views"), estimate.alias("users_estimate"))
