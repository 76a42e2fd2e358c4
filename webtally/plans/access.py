"""Jobs over the access-log topic: validation, visitor detail and daily traffic.

Each job takes a session and the folder holding the input tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
the same tables (registered as views under their table names); the tests
compare the two.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.functions.columns import MONTHS, batch_of
from webtally.operators import access, cells, summary_check, traffic, visits
from webtally.operators.stored_cells import update_cells
from webtally.plans.common import (
    ACCESS_TOPIC_TABLE, accepted_access, messages, parsed_access, prepare, report_days,
    unique_messages,
)
from webtally.schemas import ACCESS_RECORD
from webtally.session import checkpoint_root, work_dir
from webtally.sources.groups import ConsumerGroup, TopicArchive
from webtally.sources.sinks import first_rows_per_group, read_written, write_partitions, write_table
from webtally.sources.tables import read_table
from webtally.sources.topics import MESSAGE_ID

#: Day used by the single-day detail filter when none is given.
DEFAULT_FILTER_DAY = "2026-03-13"

#: Stored detail rows of micro-batches.
BATCH_DETAIL = "batch_id bigint, day date, agent_ip string, hits bigint, arrival_day date"

#: Published daily figures.
SUMMARY_CELL = "row_key string, family string, qualifier string, value string, day string"

# ---------------------------------------------------------------------------
# Check SQL (DuckDB). ACCESS_CTE validates access lines the same way as
# parse_access_log: decoded messages once per identity, split on tabs, first
# failing rule wins.
# ---------------------------------------------------------------------------
ACCESS_CTE = r"""
msg AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS raw
  FROM access_messages
),
split AS (
  SELECT *, string_split(coalesce(raw, ''), chr(9)) AS f FROM msg
),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(split_part(f[2], ' ', 1),
      '[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(split_part(f[2], ' ', 1), '%d/%b/%Y:%H:%M:%S') END AS t
  FROM split
),
parsed AS (
  SELECT *,
    CASE WHEN f[1] = 'No match!!!' THEN 'no_match'
         WHEN f[1] = '' THEN 'empty_ip'
         WHEN len(f) < 8 OR f[8] = '' THEN 'short_record'
         WHEN t IS NULL THEN 'bad_time' END AS reject_reason
  FROM timed
),
acc AS (
  SELECT topic, "partition", "offset", "timestamp", raw,
         f[1] AS ip_address, t AS log_time, CAST(t AS DATE) AS day,
         CASE WHEN strpos(f[2], ' ') > 0 THEN substr(f[2], strpos(f[2], ' ') + 1) END AS utc_offset,
         f[3] AS request, f[6] AS referer, f[7] AS browser, f[8] AS agent_ip,
         CAST(floor(epoch_us("timestamp") / 5000000) AS BIGINT) AS batch_id
  FROM parsed WHERE reject_reason IS NULL
),
detail AS (
  SELECT day, agent_ip, count(*)::BIGINT AS hits FROM acc GROUP BY day, agent_ip
)
"""

RAW_CTE = r"""
msg AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS raw
  FROM access_messages
),
batched AS (
  SELECT *, CAST(floor(epoch_us("timestamp") / 5000000) AS BIGINT) AS batch_id,
         split_part(coalesce(raw, ''), chr(9), 1) AS first_field,
         string_split(coalesce(raw, ''), chr(9))[8] AS agent8
  FROM msg
),
agents AS (
  SELECT batch_id, agent8 AS agent_ip FROM batched
  WHERE first_field <> 'No match!!!' AND agent8 IS NOT NULL AND agent8 <> ''
)
"""

ACCESS_REJECT_COUNTS_SQL = "WITH" + ACCESS_CTE + """
SELECT coalesce(reject_reason, 'accepted') AS outcome, count(*)::BIGINT AS lines
FROM parsed GROUP BY 1
"""

PARSE_ACCESS_LOG_SQL = "WITH" + ACCESS_CTE + """
SELECT p.topic, p."partition", p."offset", p.raw,
  a.ip_address, a.log_time, a.day, a.utc_offset, a.request,
  CASE WHEN a.day IS NOT NULL AND regexp_full_match(p.f[4], '[0-9]+') THEN try_cast(p.f[4] AS INTEGER) END AS status,
  CASE WHEN a.day IS NOT NULL AND regexp_full_match(p.f[5], '[0-9]+') THEN try_cast(p.f[5] AS BIGINT) END AS bytes_sent,
  a.referer, a.browser, a.agent_ip, p.reject_reason
FROM parsed p LEFT JOIN acc a USING (topic, "partition", "offset")
"""

SOURCE_TOPIC_GROUP_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS value FROM access_messages
UNION
SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS value FROM forum_messages
"""

TOPIC_ARCHIVE_SQL = """
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM access_messages
  UNION ALL SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM forum_messages
)
SELECT topic, "partition", CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS messages,
  min("offset") AS first_offset, max("offset") AS last_offset
FROM m GROUP BY 1, 2, 3
"""

SOURCE_TOPIC_DIRECT_SQL = """
WITH m AS (SELECT "partition", min("offset") AS lo FROM forum_messages GROUP BY 1)
SELECT DISTINCT f.topic, f."partition", f."offset", f."timestamp", decode(f.value) AS value
FROM forum_messages f JOIN m USING ("partition")
WHERE f."offset" >= m.lo + 100 AND f."offset" < m.lo + 600
"""

MESSAGE_VALUES_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(value) AS value FROM access_messages
"""

FILTER_EMPTY_IP_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(value) AS value FROM access_messages
WHERE split_part(coalesce(decode(value), ''), chr(9), 1) <> ''
"""

FILTER_NO_MATCH_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(value) AS value FROM access_messages
WHERE value IS NULL OR split_part(decode(value), chr(9), 1) <> 'No match!!!'
"""

VISITOR_DAY_HITS_SQL = "WITH" + ACCESS_CTE + "SELECT day, agent_ip, hits FROM detail"

FILTER_DAY_SQL = "WITH" + ACCESS_CTE + "SELECT day, agent_ip, hits FROM detail WHERE day = DATE '2026-03-13'"

VISITOR_DETAIL_CELLS_SQL = "WITH" + ACCESS_CTE + """
SELECT strftime(day, '%Y-%m-%d') || '+' || agent_ip AS row_key, 'timeIp' AS family,
       strftime(day, '%Y-%m-%d') || '+' || agent_ip AS qualifier, CAST(hits AS VARCHAR) AS value
FROM detail
"""

DAILY_PV_SQL = "WITH" + ACCESS_CTE + """
SELECT d.day, coalesce(sum(hits), 0)::BIGINT AS pv
FROM (SELECT DISTINCT day FROM report_days) d LEFT JOIN detail USING (day) GROUP BY d.day
"""

DAILY_UV_SQL = "WITH" + ACCESS_CTE + """
SELECT d.day, count(agent_ip)::BIGINT AS uv
FROM (SELECT DISTINCT day FROM report_days) d LEFT JOIN detail USING (day) GROUP BY d.day
"""

SUMMARY_PUBLISH_SQL = "WITH" + ACCESS_CTE + """,
days AS (
  SELECT d.day, coalesce(sum(hits), 0)::BIGINT AS pv, count(agent_ip)::BIGINT AS uv
  FROM (SELECT DISTINCT day FROM report_days) d LEFT JOIN detail USING (day) GROUP BY d.day
)
SELECT strftime(day, '%Y-%m-%d') AS row_key, 'info' AS family, 'PV' AS qualifier, CAST(pv AS VARCHAR) AS value FROM days
UNION ALL
SELECT strftime(day, '%Y-%m-%d'), 'info', 'UV', CAST(uv AS VARCHAR) FROM days
"""

DAILY_TRAFFIC_SQL = "WITH" + ACCESS_CTE + """
SELECT day, sum(hits)::BIGINT AS pv, count(*)::BIGINT AS uv FROM detail GROUP BY day
"""

DAILY_TRAFFIC_REPLACE_SQL = "WITH" + ACCESS_CTE + """,
per_batch AS (
  SELECT day, agent_ip, batch_id, count(*) AS n FROM acc GROUP BY ALL
),
stored AS (
  SELECT day, agent_ip, arg_max(n, batch_id) AS n FROM per_batch GROUP BY day, agent_ip
)
SELECT day, (SELECT sum(hits) FROM detail d WHERE d.day = s.day)::BIGINT AS pv,
       sum(n)::BIGINT AS pv_replace, count(*)::BIGINT AS uv
FROM stored s GROUP BY day
"""

BATCH_PV_SQL = "WITH" + RAW_CTE + """
SELECT batch_id, 'PV' AS metric, count(*)::BIGINT AS lines FROM batched GROUP BY batch_id
"""

BATCH_UV_SQL = "WITH" + RAW_CTE + """
SELECT batch_id, 'UV' AS metric, count(DISTINCT agent_ip)::BIGINT AS visitors FROM agents GROUP BY batch_id
"""

HITS_BY_FIRST_FIELD_SQL = "WITH" + RAW_CTE + """
SELECT batch_id, first_field, count(*)::BIGINT AS lines FROM batched GROUP BY ALL
"""

DISTINCT_VISITORS_SQL = "WITH" + RAW_CTE + "SELECT DISTINCT batch_id, agent_ip FROM agents"

FIRST_FIELD_WIDE_COUNTS_SQL = "WITH" + RAW_CTE + """,
per_batch AS (SELECT batch_id, first_field, count(*) AS n FROM batched GROUP BY ALL)
SELECT 'Counter' AS row_key, 'c1' AS family, first_field AS qualifier,
       CAST(arg_max(n, batch_id) AS VARCHAR) AS value, max(batch_id)::BIGINT AS last_batch
FROM per_batch GROUP BY first_field
"""

SINK_PREVIEW_SQL = "WITH" + RAW_CTE + """
SELECT batch_id, "partition", "offset", raw AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY "partition", "offset") AS rn FROM batched)
WHERE rn <= 10
"""

VISITOR_BATCH_HITS_SQL = "WITH" + ACCESS_CTE + """
SELECT batch_id, day, agent_ip, count(*)::BIGINT AS hits FROM acc GROUP BY ALL
"""

COMPACT_VISITOR_DETAIL_SQL = "WITH" + ACCESS_CTE + """,
horizon AS (SELECT max("timestamp") - INTERVAL 48 HOUR AS cutoff FROM msg),
closed AS (
  SELECT day FROM acc GROUP BY day HAVING max("timestamp") <= (SELECT cutoff FROM horizon)
)
SELECT day, agent_ip, hits FROM detail WHERE day IN (SELECT day FROM closed)
"""

LATE_ARRIVALS_SQL = "WITH" + ACCESS_CTE + """,
inst AS (
  SELECT day, "timestamp",
    CASE WHEN regexp_full_match(utc_offset, '[+-][0-9]{4}')
          AND CAST(substr(utc_offset, 4, 2) AS INT) < 60 AND CAST(substr(utc_offset, 2, 2) AS INT) <= 18
    THEN (CASE WHEN substr(utc_offset, 1, 1) = '-' THEN -1 ELSE 1 END)
         * (CAST(substr(utc_offset, 2, 2) AS INT) * 3600 + CAST(substr(utc_offset, 4, 2) AS INT) * 60) END AS off_s,
    log_time
  FROM acc
),
late AS (
  SELECT day, epoch_us("timestamp") - (epoch_us(log_time) - CAST(off_s AS BIGINT) * 1000000) AS late_us
  FROM inst WHERE off_s IS NOT NULL
)
SELECT day, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE late_us > 60000000)::BIGINT AS late_1m,
       count(*) FILTER (WHERE late_us > 3600000000)::BIGINT AS late_1h,
       floor(max(late_us) / 1000000)::BIGINT AS max_late_seconds
FROM late GROUP BY day
"""

BOUNCE_RATE_SQL = "WITH" + ACCESS_CTE + """
SELECT day, count(*)::BIGINT AS visitors, count(*) FILTER (WHERE hits = 1)::BIGINT AS bounced,
       (count(*) FILTER (WHERE hits = 1)) / count(*) AS bounce_rate
FROM detail GROUP BY day
"""

BROWSER_UV_SQL = "WITH" + ACCESS_CTE + """
SELECT day, browser, count(DISTINCT agent_ip)::BIGINT AS visitors, count(*)::BIGINT AS hits
FROM acc GROUP BY day, browser
"""

IP_PV_SQL = "WITH" + ACCESS_CTE + """
SELECT day, ip_address, count(*)::BIGINT AS hits, count(DISTINCT agent_ip)::BIGINT AS visitors
FROM acc GROUP BY day, ip_address
"""

TOP_VISITORS_DAILY_SQL = "WITH" + ACCESS_CTE + """,
ranked AS (
  SELECT day, agent_ip, hits,
         row_number() OVER (PARTITION BY day ORDER BY hits DESC, encode(agent_ip) ASC) AS rnk,
         hits / sum(hits) OVER (PARTITION BY day) AS share
  FROM detail
)
SELECT day, CAST(rnk AS INT) AS rank, agent_ip, hits, share FROM ranked WHERE rnk <= 10
"""

VISITOR_ACTIVE_DAYS_SQL = "WITH" + ACCESS_CTE + """
SELECT agent_ip, count(*)::BIGINT AS active_days, sum(hits)::BIGINT AS hits,
       min(day) AS first_day, max(day) AS last_day
FROM detail GROUP BY agent_ip
"""

REPLAY_DEDUP_STATS_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset" FROM access_messages
  UNION ALL SELECT topic, "partition", "offset" FROM forum_messages
)
SELECT topic, "partition", count(*)::BIGINT AS delivered,
       count(DISTINCT "offset")::BIGINT AS distinct_messages,
       (count(*) - count(DISTINCT "offset"))::BIGINT AS replayed,
       min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS gaps
FROM m GROUP BY topic, "partition"
"""


STATUS_DAILY_SQL = "WITH" + ACCESS_CTE + """,
st AS (
  SELECT day, CASE WHEN regexp_full_match(f3, '[0-9]+') THEN try_cast(f3 AS INTEGER) END AS status,
         CASE WHEN regexp_full_match(f4, '[0-9]+') THEN try_cast(f4 AS BIGINT) END AS bytes_sent
  FROM (SELECT a.day, p.f[4] AS f3, p.f[5] AS f4 FROM acc a JOIN parsed p USING (topic, "partition", "offset"))
)
SELECT day, status, count(*)::BIGINT AS hits, sum(bytes_sent)::BIGINT AS bytes_sent,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM st GROUP BY day, status
"""

VISITOR_SESSIONS_SQL = "WITH" + ACCESS_CTE + """,
gaps AS (
  SELECT *, lag(log_time) OVER (PARTITION BY agent_ip ORDER BY log_time, topic, "partition", "offset") AS before FROM acc
),
visits AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR log_time > before + INTERVAL 30 MINUTE)
    OVER (PARTITION BY agent_ip ORDER BY log_time, topic, "partition", "offset") AS visit
  FROM gaps
)
SELECT agent_ip, min(log_time) AS session_start, max(log_time) AS session_end, count(*)::BIGINT AS hits,
       arg_min(request, (log_time, topic, "partition", "offset")) AS entry_request,
       arg_max(request, (log_time, topic, "partition", "offset")) AS exit_request
FROM visits GROUP BY agent_ip, visit
"""

VISITOR_RETENTION_SQL = "WITH" + ACCESS_CTE + """,
firsts AS (SELECT agent_ip, min(day) AS first_day FROM detail GROUP BY agent_ip),
cohorts AS (SELECT first_day, count(*)::BIGINT AS cohort FROM firsts GROUP BY first_day)
SELECT first_day, CAST(date_diff('day', first_day, day) AS INT) AS days_after, count(*)::BIGINT AS visitors,
       any_value(cohort) AS cohort, count(*) / any_value(cohort) AS retention
FROM detail JOIN firsts USING (agent_ip) JOIN cohorts USING (first_day) GROUP BY 1, 2
"""

DAILY_SUMMARY_REPAIR_SQL = "WITH" + ACCESS_CTE + """,
figures AS (
  SELECT DISTINCT CAST(try_strptime(row_key, '%Y-%m-%d') AS DATE) AS day, qualifier AS metric, value AS stored
  FROM cell_store WHERE family = 'info' AND qualifier IN ('PV', 'UV')
    AND regexp_full_match(row_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(row_key, '%Y-%m-%d') IS NOT NULL
),
traffic AS (
  SELECT day, 'PV' AS metric, sum(hits)::BIGINT AS n FROM detail GROUP BY day
  UNION ALL SELECT day, 'UV', count(*)::BIGINT FROM detail GROUP BY day
),
wanted AS (
  SELECT day, metric FROM (SELECT day FROM figures UNION SELECT day FROM traffic), (VALUES ('PV'), ('UV')) m(metric)
)
SELECT day, metric, stored, coalesce(n, 0)::BIGINT AS actual,
       coalesce(stored = CAST(coalesce(n, 0) AS VARCHAR), false) AS correct
FROM wanted LEFT JOIN figures USING (day, metric) LEFT JOIN traffic USING (day, metric)
"""

REFERER_HOSTS_DAILY_SQL = "WITH" + ACCESS_CTE + """,
hosts AS (
  SELECT day, lower(regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]+)', 1)) AS host FROM acc
)
SELECT day, host, count(*)::BIGINT AS hits FROM hosts WHERE host <> '' GROUP BY day, host
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every access message and write accepted and rejected rows apart.

    Accepted rows go to ``validated/outcome=accepted``, each reject reason to its
    own ``outcome=<reason>`` folder (the quarantine). The result reads both back:
    one row per message identity with typed fields and ``reject_reason``.
    """
    parsed = parsed_access(spark, data_dir)
    out = work_dir(spark, "access-validated")
    write_validated(parsed, out)
    return read_validated(spark, out)


def write_validated(parsed: DataFrame, path: str) -> None:
    """Write parsed rows partitioned by outcome: accepted apart from each reject reason."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    write_partitions(parsed.withColumn("outcome", outcome), path, ["outcome"])


def read_validated(spark: SparkSession, path: str) -> DataFrame:
    return read_written(spark, path, ACCESS_RECORD).select(*access.PARSED_COLUMNS)


def access_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per validation outcome, with rejected lines kept in a quarantine table.

    The validated rows are written once, partitioned by outcome; the counts are
    then read from that table, so the raw topic is scanned only once.
    """
    parsed = parsed_access(spark, data_dir)
    out = work_dir(spark, "access-quarantine")
    write_validated(parsed.select(*MESSAGE_ID, "raw", "reject_reason"), out)
    return (read_written(spark, out, "outcome string").groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("lines")))


def message_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message text without the key, once per message identity."""
    return unique_messages(spark, data_dir, ACCESS_TOPIC_TABLE).select(*MESSAGE_ID, "value")


def filter_empty_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose first tab field is not empty."""
    m = unique_messages(spark, data_dir, ACCESS_TOPIC_TABLE)
    return access.drop_empty_ip(m).select(*MESSAGE_ID, "value")


def filter_no_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose first tab field is not the parser-failure marker."""
    m = unique_messages(spark, data_dir, ACCESS_TOPIC_TABLE)
    return access.drop_no_match(m).select(*MESSAGE_ID, "value")


def visitor_detail(spark: SparkSession, data_dir: str, days: DataFrame | None = None) -> DataFrame:
    """(day, agent_ip, hits) over accepted lines.

    With ``days``, lines of months without any of these days are dropped before they
    are shuffled; other days of the same months may remain.
    """
    months = written_months(days) if days else []
    return traffic.visitor_day_hits(accepted_access(spark, data_dir, ["day", "agent_ip"], containing=months))


def written_months(days: DataFrame, most: int = 24) -> list[str]:
    """How log times write the months of ``days``; none if they are more than ``most``, too many to search each line for."""
    months = (days.where("day is not null").select(F.year("day").alias("year"), F.month("day").alias("month"))
              .distinct().orderBy("year", "month").take(most + 1))
    return [f"/{MONTHS[m.month - 1]}/{m.year:04d}:" for m in months] if len(months) <= most else []


def visitor_day_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted hits per visitor and day, written as a detail table partitioned by day."""
    out = work_dir(spark, "visitor-detail")
    write_partitions(visitor_detail(spark, data_dir), out, ["day"])
    return read_written(spark, out, "agent_ip string, hits bigint, day date").select("day", "agent_ip", "hits")


def filter_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_FILTER_DAY) -> DataFrame:
    """Visitor detail rows of one day.

    Lines without the day in their text are dropped before they are shuffled and
    parsed. The text may write days below 10 with one digit or two, so it is
    searched without a leading zero, and the parsed day decides.
    """
    wanted = dt.date.fromisoformat(day)
    written = f"{wanted.day}/{MONTHS[wanted.month - 1]}/{wanted.year}:"
    lines = accepted_access(spark, data_dir, ["day", "agent_ip"], containing=[written])
    return traffic.visitor_day_hits(lines).where(F.col("day") == F.lit(wanted))


def visitor_detail_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor detail exported as cells keyed ``day+agent_ip`` in family ``timeIp``."""
    return cells.detail_cells(visitor_detail(spark, data_dir))


def maintained_detail(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """(day, agent_ip, hits, run) kept under ``path``, by day, after adding what the topic got since the last call.

    Only new messages are parsed. A visitor has a row for each run that brought lines of theirs.
    """
    def add(new: DataFrame, run: int) -> DataFrame:
        parsed = access.parse_access_log(new).select(*MESSAGE_ID, "day", "agent_ip", "reject_reason").persist()
        hits = traffic.visitor_day_hits(access.accepted(parsed)).withColumn("run", F.lit(run).cast("long"))
        write_partitions(hits.hint("rebalance", "day"), os.path.join(path, "detail"), ["day", "run"])
        return parsed.select(*MESSAGE_ID)

    ConsumerGroup(os.path.join(path, "positions")).run(messages(spark, data_dir, ACCESS_TOPIC_TABLE), add)
    return read_written(spark, os.path.join(path, "detail"), "agent_ip string, hits bigint, day date, run bigint")


def _daily(spark: SparkSession, data_dir: str, days: DataFrame | None = None, detail_dir: str | None = None) -> DataFrame:
    """(day, pv, uv); with ``detail_dir`` from the detail maintained there, of which only the days asked for are read."""
    if detail_dir is None:
        return traffic.daily_traffic(visitor_detail(spark, data_dir, days))
    detail = maintained_detail(spark, data_dir, detail_dir)
    if days is not None:
        detail = detail.join(F.broadcast(traffic.requested_days(days)), "day", "left_semi")  # a row a calendar day
    return traffic.daily_traffic(traffic.fold_detail(detail))


def daily_pv(spark: SparkSession, data_dir: str, detail_dir: str | None = None) -> DataFrame:
    """Page views of each requested day, 0 without traffic.

    Reports that come again and again name a ``detail_dir``: the log is then parsed once, and later requests
    only add what is new and read the days they ask for. The same holds for ``daily_uv`` and ``summary_publish``.
    """
    days = report_days(spark, data_dir)
    return traffic.for_requested_days(_daily(spark, data_dir, days, detail_dir).select("day", "pv"), days, ("pv",))


def daily_uv(spark: SparkSession, data_dir: str, detail_dir: str | None = None) -> DataFrame:
    """Unique visitors of each requested day, 0 without traffic."""
    days = report_days(spark, data_dir)
    return traffic.for_requested_days(_daily(spark, data_dir, days, detail_dir).select("day", "uv"), days, ("uv",))


def summary_publish(spark: SparkSession, data_dir: str, detail_dir: str | None = None) -> DataFrame:
    """Publish PV and UV of the requested days as cells ``info:PV`` and ``info:UV``.

    The cells are written partitioned by day with dynamic overwrite, so only the
    published days of the summary table are replaced.
    """
    days = report_days(spark, data_dir)
    daily = _daily(spark, data_dir, days, detail_dir)
    summary_cells = cells.summary_cells(traffic.for_requested_days(daily, days, ("pv", "uv")))
    out = work_dir(spark, "summary-cells")
    write_partitions(summary_cells.withColumn("day", F.col("row_key")), out, ["day"])
    return read_written(spark, out, SUMMARY_CELL).select("row_key", "family", "qualifier", "value")


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, pv, uv) over all days with accepted lines."""
    return _daily(spark, data_dir)


def daily_traffic_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PV where each 5 s batch replaces a visitor's stored count, beside the true PV."""
    lines = accepted_access(spark, data_dir, ["day", "agent_ip", "timestamp"])
    per_batch = traffic.visitor_day_hits(lines.withColumn("batch_id", batch_of("timestamp")), ("batch_id",))
    out = work_dir(spark, "replaced-detail")
    write_partitions(cells.replace_counts(per_batch, ["day", "agent_ip"], "hits")
                     .select("agent_ip", "replace_count", "accumulate_count", "day"), out, ["day"])
    stored = read_written(spark, out, "agent_ip string, replace_count bigint, accumulate_count bigint, day date")
    return (stored.groupBy("day")
            .agg(F.sum("accumulate_count").cast("long").alias("pv"),
                 F.sum("replace_count").cast("long").alias("pv_replace"),
                 F.count(F.lit(1)).alias("uv")))


def _batched(spark: SparkSession, data_dir: str) -> DataFrame:
    m = unique_messages(spark, data_dir, ACCESS_TOPIC_TABLE)
    return traffic.with_batch(m)


def batch_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """All messages of each 5 s batch under the constant key ``PV``."""
    return (traffic.batch_lines(_batched(spark, data_dir))
            .select("batch_id", F.lit("PV").alias("metric"), "lines"))


def batch_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct agents of each 5 s batch under the constant key ``UV``."""
    with_agent = access.visitor_agent(_batched(spark, data_dir))
    return (traffic.batch_visitors(with_agent)
            .select("batch_id", F.lit("UV").alias("metric"), "visitors"))


def hits_by_first_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per 5 s batch and leading tab field, unfiltered."""
    return traffic.first_field_counts(_batched(spark, data_dir))


def distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (batch, agent) pairs."""
    with_agent = access.visitor_agent(_batched(spark, data_dir))
    return with_agent.where(F.col("agent_ip").isNotNull()).select("batch_id", "agent_ip").distinct()


def first_field_wide_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest batch count per leading field as qualifiers of the wide row ``Counter``/``c1``."""
    per_batch = traffic.first_field_counts(_batched(spark, data_dir))
    stored = cells.replace_counts(per_batch, ["first_field"], "lines")
    wide = stored.select(F.lit("Counter").alias("row_key"), F.lit("c1").alias("family"),
                         F.col("first_field").alias("qualifier"),
                         F.col("replace_count").cast("string").alias("value"),
                         F.col("last_batch"))
    out = work_dir(spark, "wide-counter-row")
    write_table(wide, out)
    return spark.read.parquet(out)


def sink_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten messages by (partition, offset) of each 5 s batch."""
    return first_rows_per_group(_batched(spark, data_dir).select("batch_id", "partition", "offset", "value"),
                                ["batch_id"], ["partition", "offset"], 10)


def write_batches(rows: DataFrame, path: str) -> None:
    """Store the detail ``rows`` of some batches in place of what ``path`` has of the same batches.

    Only the arrival days of these batches are rewritten, with the other batches' rows carried over.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    rows = rows.withColumn("arrival_day", F.to_date(F.timestamp_seconds(F.col("batch_id") * 5))) \
        .select("batch_id", "day", "agent_ip", "hits", "arrival_day").checkpoint(eager=True)
    others = (read_written(spark, path, BATCH_DETAIL)
              .join(rows.select("arrival_day").distinct(), "arrival_day", "left_semi")
              .join(rows.select("batch_id").distinct(), "batch_id", "left_anti")
              .select(rows.columns).checkpoint(eager=True))
    write_partitions(rows.union(others), path, ["arrival_day"])


def visitor_batch_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted hits per (batch, day, agent): the detail rows each batch stores.

    They are stored by arrival day, and writing a batch again replaces its rows alone.
    """
    lines = accepted_access(spark, data_dir, ["day", "agent_ip", "timestamp"])
    rows = traffic.visitor_day_hits(lines.withColumn("batch_id", batch_of("timestamp")), ("batch_id",))
    out = work_dir(spark, "visitor-batch-detail")
    write_batches(rows, out)
    return read_written(spark, out, BATCH_DETAIL).select("batch_id", "day", "agent_ip", "hits")


def compact_visitor_detail(spark: SparkSession, data_dir: str, settle_hours: int = 48) -> DataFrame:
    """Fold per-batch detail of closed days into one row per visitor-day.

    A day is closed when all its accepted lines arrived ``settle_hours`` before
    the newest arrival. The detail of the batches stays where it is and compacted
    days go to a place of their own; ``read_compacted`` takes a day from there as
    soon as it is complete, so its totals are the same before and after.
    """
    from webtally.operators.compaction import closed_days, compact_detail

    lines = accepted_access(spark, data_dir, ["day", "agent_ip", "timestamp"])
    per_batch = traffic.visitor_day_hits(lines.withColumn("batch_id", batch_of("timestamp")), ("batch_id",))
    # The horizon is the newest arrival of any message, accepted or not.
    horizon = messages(spark, data_dir, ACCESS_TOPIC_TABLE).agg(F.max("timestamp")).first()[0]
    closed = closed_days(lines, settle_hours, horizon)
    out = work_dir(spark, "compacted-detail")
    write_batches(per_batch, os.path.join(out, "batches"))
    stored = read_written(spark, os.path.join(out, "batches"), BATCH_DETAIL)
    return compact_detail(spark, stored, closed, os.path.join(out, "days"))


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Visitor detail of a folder that holds ``batches`` and, after compaction, ``days``."""
    from webtally.operators.compaction import current_detail

    return current_detail(read_written(spark, os.path.join(path, "batches"), BATCH_DETAIL),
                          read_written(spark, os.path.join(path, "days"), "agent_ip string, hits bigint, day date"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how late accepted lines arrive relative to their logged instant."""
    from webtally.operators.lateness import lateness_by_day

    lines = accepted_access(spark, data_dir, ["day", "log_time", "utc_offset", "timestamp"])
    return lateness_by_day(lines)


def bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's visitors with exactly one hit."""
    return traffic.bounce(visitor_detail(spark, data_dir))


def browser_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors and hits per day and browser field."""
    lines = accepted_access(spark, data_dir, ["day", "browser", "agent_ip"])
    per_agent = lines.groupBy("day", "browser", "agent_ip").agg(F.count(F.lit(1)).alias("n"))
    return per_agent.groupBy("day", "browser").agg(F.count(F.lit(1)).alias("visitors"),
                                                   F.sum("n").cast("long").alias("hits"))


def ip_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted hits and distinct visitors per day and client address."""
    lines = accepted_access(spark, data_dir, ["day", "ip_address", "agent_ip"])
    per_agent = lines.groupBy("day", "ip_address", "agent_ip").agg(F.count(F.lit(1)).alias("n"))
    return per_agent.groupBy("day", "ip_address").agg(F.sum("n").cast("long").alias("hits"),
                                                      F.count(F.lit(1)).alias("visitors"))


def top_visitors_daily(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` visitors with most hits per day and their share of the day's lines."""
    detail = visitor_detail(spark, data_dir)
    day_total = detail.groupBy("day").agg(F.sum("hits").alias("day_hits"))
    ranked = traffic.top_per_group(detail, ["day"], [F.col("hits").desc(), F.col("agent_ip").cast("binary").asc()], n)
    return (ranked.join(day_total, "day")
            .select("day", F.col("rank").cast("int").alias("rank"), "agent_ip", "hits",
                    (F.col("hits") / F.col("day_hits")).alias("share")))


def visitor_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: active days, hits, first and last day seen."""
    return (visitor_detail(spark, data_dir).groupBy("agent_ip")
            .agg(F.count(F.lit(1)).alias("active_days"), F.sum("hits").cast("long").alias("hits"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day")))


def approx_daily_uv(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Exact PV and a HyperLogLog estimate of UV per day, with fixed memory per day.

    Each task keeps one sketch per day and only sketches are shuffled; sketch
    unions do not depend on how the input was split.
    """
    from webtally.operators.sketches import daily_uv_estimate

    return daily_uv_estimate(accepted_access(spark, data_dir, ["day", "agent_ip"]), lg_config_k)


def replay_dedup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, distinct messages, replays and offset gaps per topic partition."""
    from webtally.operators.delivery import delivery_stats
    from webtally.plans.common import FORUM_TOPIC_TABLE

    ids = (messages(spark, data_dir, ACCESS_TOPIC_TABLE).select("topic", "partition", "offset")
           .unionByName(messages(spark, data_dir, FORUM_TOPIC_TABLE).select("topic", "partition", "offset")))
    return delivery_stats(ids)


def source_topic_group(spark: SparkSession, data_dir: str, group_dir: str | None = None) -> DataFrame:
    """Messages of both topics that a consumer group has not read yet, each once.

    ``group_dir`` keeps the group's positions and what its runs took, so a run carries on where the last one
    stopped, also if that one failed before it committed. By default a new group reads everything.
    """
    from webtally.plans.common import FORUM_TOPIC_TABLE

    both = messages(spark, data_dir, ACCESS_TOPIC_TABLE).unionByName(messages(spark, data_dir, FORUM_TOPIC_TABLE))
    path = group_dir or work_dir(spark, "consumer-group")
    taken = [both.limit(0)]

    def take(new: DataFrame, run: int) -> DataFrame:
        out = os.path.join(path, "messages", f"run={run}")
        write_table(new, out)
        taken.append(spark.read.parquet(out))
        return taken[-1]

    ConsumerGroup(os.path.join(path, "positions")).run(both, take)
    return taken[-1].select("topic", "partition", "offset", "timestamp", "value")


def topic_archive(spark: SparkSession, data_dir: str, archive_dir: str | None = None,
                  most: int = 50_000_000) -> DataFrame:
    """Archive both topics by day in runs of one consumer group; returns what the archive holds of each partition and day.

    ``archive_dir`` keeps the archive and the group's positions from call to call. A run takes at most ``most``
    offsets of each topic partition, and runs follow until none are left.
    """
    from webtally.plans.common import FORUM_TOPIC_TABLE

    prepare(spark)
    path = archive_dir or work_dir(spark, "topic-archive")
    group, archive = ConsumerGroup(os.path.join(path, "positions")), TopicArchive(os.path.join(path, "messages"))
    topics = read_table(spark, data_dir, ACCESS_TOPIC_TABLE).unionByName(read_table(spark, data_dir, FORUM_TOPIC_TABLE))
    while group.run(topics, archive.add, most):
        pass
    return (archive.read(spark).groupBy("topic", "partition", "day")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def source_topic_direct(spark: SparkSession, data_dir: str, skip: int = 100, length: int = 500) -> DataFrame:
    """Forum messages in [m + skip, m + skip + length) of each partition (m = first offset)."""
    from webtally.plans.common import FORUM_TOPIC_TABLE
    from webtally.sources.topics import offset_ranges_from_start, select_offset_ranges

    m = messages(spark, data_dir, FORUM_TOPIC_TABLE)
    ranges = offset_ranges_from_start(m, skip, length)
    return select_offset_ranges(m, ranges).dropDuplicates(MESSAGE_ID).select(
        "topic", "partition", "offset", "timestamp", "value")


def status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted hits and bytes per day and HTTP status, with the status's share of the day.

    A NULL status stands for a status field that is not a number (for example ``-``).
    """
    lines = accepted_access(spark, data_dir, ["day", "status", "bytes_sent"])
    per_status = lines.groupBy("day", "status").agg(F.count(F.lit(1)).alias("hits"),
                                                     F.sum("bytes_sent").cast("long").alias("bytes_sent"))
    day_total = per_status.groupBy("day").agg(F.sum("hits").alias("day_hits"))
    return (per_status.join(day_total, "day")
            .select("day", "status", "hits", "bytes_sent", (F.col("hits") / F.col("day_hits")).alias("share")))


def referer_hosts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted hits per day and referring host (lower-cased), for lines with an absolute referer URL."""
    lines = accepted_access(spark, data_dir, ["day", "referer"])
    host = F.lower(F.regexp_extract("referer", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]+)", 1))
    return (lines.select("day", host.alias("host")).where(F.col("host") != "")
            .groupBy("day", "host").agg(F.count(F.lit(1)).alias("hits")))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's visits (30 minutes without a line end one) with length, entry and exit request."""
    return visits.sessions(accepted_access(spark, data_dir, ["agent_ip", "log_time", "request"]))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first day and days since: visitors that came back, and their share of all who first came that day."""
    return visits.retention(visitor_detail(spark, data_dir))


def daily_summary_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily PV and UV beside the actual figures; wrong or missing ones get a corrected cell.

    The corrected cells are applied to a stored copy of the cell table.
    """
    prepare(spark)
    stored = read_table(spark, data_dir, "cell_store")
    out = work_dir(spark, "summary-repair")
    write_table(summary_check.check_summary(_daily(spark, data_dir), stored), os.path.join(out, "checked"))
    checked = spark.read.parquet(os.path.join(out, "checked"))
    update_cells(stored, os.path.join(out, "cells"))
    update_cells(summary_check.corrections(checked), os.path.join(out, "cells"))
    return checked.select("day", "metric", "stored", "actual", "correct")
