"""Forum-event validation, metrics and the canonical encoding on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import envelopes
from webtally.functions.columns import default_user
from webtally.operators import forum
from webtally.sources.topics import decode_messages

# Made-up events around the end of a leap day.
LINES = [
    "2024-02-29 23:59:58,1709251198004,41,600,Flink,View",
    "2024-02-29 23:59:58,1709251198500,41,601,Flink,View",
    "2024-02-29 23:59:58,1709251198700,null,601,Kafka,View",
    "2024-02-29 23:59:59,1709251199001,null,7,Kafka,View",
    "2024-02-29 23:59:59,1709251199020,8,7,Kafka,View",
    "2024-03-01 00:00:00,1709251200000,8,7,Flink,Register",
    "2024-03-01 00:00:01,1709251201000,8",
]


def parsed(spark, lines=LINES):
    return forum.parse_forum_events(decode_messages(envelopes(spark, lines, topic="forum-events")))


def test_reject_reasons(spark):
    lines = LINES + ["2024-02-30 00:00:02,1,2,3,Spark,View", "2024-03-01 00:00:02,x,2,3,Spark,View",
                     "2024-03-01 00:00:02,1,,3,Spark,View", "2024-03-01 00:00:02,1,2,3,,View",
                     "heartbeat", "", "2024-03-01 00:00:02,1,2,3,Spark,View,extra",
                     "2024-03-01 00:00:02,1,-2,3, Spark,view", None]
    got = [r["reject_reason"] for r in parsed(spark, lines).orderBy("offset").collect()]
    assert got == [None] * 6 + ["field_count", "bad_time", "bad_number", "bad_number", "empty_field",
                                "field_count", "field_count", "field_count", None, "field_count"]


def test_views_per_second_and_channel(spark):
    v = forum.views(forum.accepted(parsed(spark)))
    got = {(r["s"].second, r["channel"]): r["n"] for r in
           v.groupBy(F.col("event_time").alias("s"), "channel").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {(58, "Flink"): 2, (58, "Kafka"): 1, (59, "Kafka"): 2}


def test_viewer_uv_counts_anonymous_as_one(spark):
    v = forum.views(forum.accepted(parsed(spark)))
    per_sec = {r["s"].second: r["u"] for r in v.groupBy(F.col("event_time").alias("s"))
               .agg(F.count_distinct(default_user("user_id")).alias("u")).collect()}
    assert per_sec == {58: 2, 59: 2}
    day = v.agg(F.count_distinct(default_user("user_id"))).first()[0]
    assert day == 3


def test_registrations(spark):
    assert forum.registrations(forum.accepted(parsed(spark))).count() == 1


def test_encode_then_parse_is_identity(spark):
    ev = forum.accepted(parsed(spark))
    lines = [r["value"] for r in forum.encode_forum_event(ev).orderBy("offset").collect()]
    assert lines[2] == "2024-02-29 23:59:58,1709251198700,null,601,Kafka,View"
    back = forum.accepted(parsed(spark, lines))
    cols = ["event_time", "epoch_ms", "user_id", "page_id", "channel", "action"]
    assert back.count() == len(lines)
    assert sorted(back.select(cols).collect()) == sorted(ev.select(cols).collect())


def test_event_time_is_the_written_wall_time(spark):
    r = forum.accepted(parsed(spark)).orderBy("offset").first()
    assert r["event_time"] == dt.datetime(2024, 2, 29, 23, 59, 58)
