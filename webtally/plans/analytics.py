"""Cross-topic reports and graph, forecast and bot analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.functions.columns import field_at
from webtally.operators import bots, forecast, forum, graph, traffic
from webtally.plans.access import ACCESS_CTE, visitor_detail
from webtally.plans.common import accepted_access, accepted_forum, report_days
from webtally.plans.forum import FORUM_CTE

#: Forum page paths, exactly ``/p/<digits>``.
PAGE_PATH_PATTERN = r"^/p/([0-9]+)\z"

DAILY_REPORT_SQL = "WITH" + ACCESS_CTE + "," + FORUM_CTE.replace("msg AS", "fmsg AS", 1).replace(
    "FROM msg", "FROM fmsg").replace("split AS", "fsplit AS", 1).replace("FROM split", "FROM fsplit").replace(
    "typed AS", "ftyped AS", 1).replace("FROM typed", "FROM ftyped").replace(
    "parsed AS", "fparsed AS", 1).replace("FROM parsed", "FROM fparsed") + """,
req AS (SELECT DISTINCT day FROM report_days),
a AS (SELECT day, sum(hits)::BIGINT AS pv, count(*)::BIGINT AS uv,
             count(*) FILTER (WHERE hits = 1)::BIGINT AS bounced FROM detail GROUP BY day),
f AS (SELECT day, count(*) FILTER (WHERE action = 'View')::BIGINT AS views,
             count(*) FILTER (WHERE action = 'Register')::BIGINT AS registrations,
             count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS anonymous FROM ev GROUP BY day)
SELECT req.day, coalesce(pv, 0)::BIGINT AS pv, coalesce(uv, 0)::BIGINT AS uv, coalesce(bounced, 0)::BIGINT AS bounced,
       CASE WHEN coalesce(uv, 0) = 0 THEN NULL ELSE bounced / uv END AS bounce_rate,
       coalesce(views, 0)::BIGINT AS views, coalesce(registrations, 0)::BIGINT AS registrations,
       coalesce(anonymous, 0)::BIGINT AS anonymous
FROM req LEFT JOIN a USING (day) LEFT JOIN f USING (day)
"""


def daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per requested day: access PV/UV/bounce beside forum views, sign-ups and anonymous events."""
    requested = report_days(spark, data_dir)
    detail = visitor_detail(spark, data_dir, requested)
    access_days = detail.groupBy("day").agg(F.sum("hits").cast("long").alias("pv"),
                                            F.count(F.lit(1)).alias("uv"),
                                            F.count_if(F.col("hits") == 1).alias("bounced"))
    ev = accepted_forum(spark, data_dir, ["event_time", "user_id", "action"])
    forum_days = ev.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count_if(F.col("action") == forum.VIEW).alias("views"),
        F.count_if(F.col("action") == forum.REGISTER).alias("registrations"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous"))
    days = traffic.requested_days(requested)
    out = days.join(access_days, "day", "left").join(forum_days, "day", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "day", F.coalesce("pv", zero).alias("pv"), F.coalesce("uv", zero).alias("uv"),
        F.coalesce("bounced", zero).alias("bounced"),
        F.when(F.coalesce("uv", zero) == 0, F.lit(None).cast("double"))
        .otherwise(F.col("bounced") / F.col("uv")).alias("bounce_rate"),
        F.coalesce("views", zero).alias("views"), F.coalesce("registrations", zero).alias("registrations"),
        F.coalesce("anonymous", zero).alias("anonymous"))


def visitor_proxy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors linked through shared client addresses, grouped into connected components."""
    lines = accepted_access(spark, data_dir, ["agent_ip", "ip_address"])
    edges = lines.select("agent_ip", "ip_address").distinct()
    left, right = graph.bipartite_components(edges, "agent_ip", "ip_address")
    return graph.component_sizes(left, right, "agent_ip")


def page_links(lines: DataFrame) -> DataFrame:
    """Distinct (referring page, requested page) pairs between different forum pages."""
    # Plain string functions: a URL parser rejects the raw spaces and bars that logged query strings hold.
    ref_path = F.regexp_extract("referer", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    req_path = F.substring_index(field_at("request", 1, " "), "?", 1)
    src = F.when(ref_path.rlike(PAGE_PATH_PATTERN), F.regexp_extract(ref_path, PAGE_PATH_PATTERN, 1))
    dst = F.when(req_path.rlike(PAGE_PATH_PATTERN), F.regexp_extract(req_path, PAGE_PATH_PATTERN, 1))
    pairs = lines.select(src.try_cast("long").alias("src"), dst.try_cast("long").alias("dst"))
    return pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).distinct()


def referer_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of forum pages over the referer -> page links of accepted access lines."""
    edges = page_links(accepted_access(spark, data_dir, ["referer", "request"])).cache()
    ranks = graph.pagerank(edges)
    ins = edges.groupBy(F.col("dst").alias("page_id")).agg(F.count(F.lit(1)).alias("in_links"))
    outs = edges.groupBy(F.col("src").alias("page_id")).agg(F.count(F.lit(1)).alias("out_links"))
    zero = F.lit(0).cast("long")
    return (ranks.select(F.col("node").alias("page_id"), "rank")
            .join(ins, "page_id", "left").join(outs, "page_id", "left")
            .select("page_id", "rank", F.coalesce("in_links", zero).alias("in_links"),
                    F.coalesce("out_links", zero).alias("out_links")))


def traffic_forecast(spark: SparkSession, data_dir: str, window: int = 7) -> DataFrame:
    """Next-day PV and UV forecasts from a trailing linear trend, beside the actual values."""
    daily = traffic.daily_traffic(visitor_detail(spark, data_dir)).cache()
    fc = forecast.linear_trend_forecast(daily, ["pv", "uv"], window)
    actual = daily.select("day", F.col("pv").alias("pv_actual"), F.col("uv").alias("uv_actual"))
    return fc.join(actual, "day", "left").select("day", "history_days", "pv_forecast", "uv_forecast",
                                                 "pv_actual", "uv_actual")


def bot_visitor_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: traffic features and whether (and why) it looks automated."""
    lines = accepted_access(spark, data_dir, ["agent_ip", "ip_address", "log_time", "browser"]).cache()
    total = lines.count()
    flagged = bots.flag_bots(bots.visitor_features(lines), total)
    return flagged.select("agent_ip", "hits", "share", "addresses", "peak_minute_hits", "active_minutes",
                          "bot_agent_share", "is_bot", "reasons")
