"""Access-log validation and daily traffic on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import EPOCH, access_line, envelopes
from webtally.functions.columns import batch_of
from webtally.operators import access, cells, traffic
from webtally.plans.access import written_months
from webtally.sources.topics import decode_messages


def parse(spark, lines, **kw):
    return access.parse_access_log(decode_messages(envelopes(spark, lines, **kw)), keep=("timestamp",))


def test_reject_reasons_in_order(spark):
    lines = [
        access_line("10.0.0.1", "13/Sep/2017:07:04:59 +0800", "A"),
        "No match!!!",
        access_line("", "13/Sep/2017:08:00:00 +0800", "C"),
        "\t".join(["10.0.0.3", "13/Sep/2017:08:00:00 +0800", "GET / HTTP/1.1", "200", "1", "-", "Chrome"]),
        access_line("10.0.0.3", "13/Sep/2017:08:00:00 +0800", ""),
        "\t" * 7,
        "",
        access_line("10.0.0.3", "bad-time +0800", "C"),
        access_line("10.0.0.3", "31/Sep/2017:08:00:00 +0800", "C"),
        access_line("10.0.0.4", "5/Sep/2017:08:00:00 +0800", " D "),
        access_line("10.0.0.4", "5/Sep/2017:08:00:00 +0800", "D", status="-", size="-") + "\textra",
        None,
    ]
    got = [r["reject_reason"] for r in parse(spark, lines).orderBy("offset").collect()]
    assert got == [None, "no_match", "empty_ip", "short_record", "short_record", "empty_ip", "empty_ip",
                   "bad_time", "bad_time", None, None, "empty_ip"]


def test_accepted_fields_are_verbatim_and_typed(spark):
    lines = [access_line("10.0.0.4", "5/Sep/2017:23:59:59 +0000", " D ", status="-", size="77") + "\textra"]
    r = parse(spark, lines).collect()[0]
    assert r["agent_ip"] == " D "
    assert r["log_time"] == dt.datetime(2017, 9, 5, 23, 59, 59)
    assert r["day"] == dt.date(2017, 9, 5)
    assert r["utc_offset"] == "+0000"
    assert r["status"] is None and r["bytes_sent"] == 77
    assert r["raw"] == lines[0]


def test_rejected_rows_carry_no_fields(spark):
    r = parse(spark, [access_line("10.0.0.3", "bad-time +0800", "C")]).collect()[0]
    assert r["reject_reason"] == "bad_time"
    assert all(r[c] is None for c in ["ip_address", "log_time", "day", "agent_ip", "status"])


def fixture_lines(spark):
    # Two micro-batches of the daily-traffic example; batch 1 starts 5 s later.
    batch0 = [access_line("10.0.0.1", "13/Sep/2017:07:04:59 +0800", "A"),
              access_line("10.0.0.1", "13/Sep/2017:07:05:01 +0800", "A"),
              access_line("10.0.0.2", "13/Sep/2017:23:59:59 +0800", "B"),
              access_line("", "13/Sep/2017:08:00:00 +0800", "C")]
    batch1 = [access_line("10.0.0.1", "13/Sep/2017:09:00:00 +0800", "A"),
              access_line("10.0.0.1", "14/Sep/2017:00:00:00 +0800", "A"),
              "No match!!!",
              access_line("10.0.0.3", "bad-time +0800", "C")]
    arrivals = [EPOCH + dt.timedelta(seconds=i) for i in range(4)] + \
        [EPOCH + dt.timedelta(seconds=5 + i) for i in range(4)]
    return parse(spark, batch0 + batch1, arrivals=arrivals)


def test_daily_pv_accumulate_replace_and_uv(spark):
    lines = access.accepted(fixture_lines(spark)).withColumn("batch_id", batch_of("timestamp"))
    per_batch = traffic.visitor_day_hits(lines, ("batch_id",))
    stored = cells.replace_counts(per_batch, ["day", "agent_ip"], "hits")
    got = {r["day"]: (r["pv"], r["pv_replace"], r["uv"]) for r in stored.groupBy("day").agg(
        F.sum("accumulate_count").alias("pv"), F.sum("replace_count").alias("pv_replace"),
        F.count(F.lit(1)).alias("uv")).collect()}
    assert got == {dt.date(2017, 9, 13): (4, 2, 2), dt.date(2017, 9, 14): (1, 1, 1)}


def test_requested_days_get_zero(spark):
    detail = traffic.visitor_day_hits(access.accepted(fixture_lines(spark)))
    days = spark.createDataFrame([(dt.date(2017, 9, 13),), (dt.date(2017, 9, 15),), (dt.date(2017, 9, 15),)], "day date")
    out = traffic.for_requested_days(traffic.daily_traffic(detail), days, ("pv", "uv"))
    assert sorted((r["day"], r["pv"], r["uv"]) for r in out.collect()) == [
        (dt.date(2017, 9, 13), 4, 2), (dt.date(2017, 9, 15), 0, 0)]


def test_outcome_counts_sum_to_input(spark):
    parsed = fixture_lines(spark)
    counts = {r["outcome"]: r["lines"] for r in access.outcome_counts(parsed).collect()}
    assert counts == {"accepted": 5, "empty_ip": 1, "no_match": 1, "bad_time": 1}
    assert sum(counts.values()) == parsed.count()


def test_filters_on_leading_field(spark):
    lines = ["No match!!!", "", "\tx", "plain", "No match!!!\tmore", "no match!!!", None]
    m = decode_messages(envelopes(spark, lines))
    kept_ip = sorted(r["offset"] for r in access.drop_empty_ip(m).collect())
    kept_nm = sorted(r["offset"] for r in access.drop_no_match(m).collect())
    assert kept_ip == [0, 3, 4, 5]
    assert kept_nm == [1, 2, 3, 5, 6]


def test_requested_months(spark):
    days = spark.createDataFrame([("2026-03-05",), ("2026-03-09",), (None,), ("2025-12-31",)], "day string").selectExpr("cast(day as date) as day")
    assert written_months(days) == ["/Dec/2025:", "/Mar/2026:"]
    assert written_months(days, most=1) == []
    assert written_months(days.limit(0)) == []
