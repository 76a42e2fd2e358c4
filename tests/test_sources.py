"""Topic envelopes, offset ranges, consumer positions and previews on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import EPOCH, envelopes
from webtally.sources.sinks import first_rows_per_group, to_topic_envelopes
from webtally.sources.topics import (
    consumed_offsets, decode_messages, offset_ranges_from_start, select_offset_ranges,
)


def topic(spark):
    p0 = envelopes(spark, [f"m{i}" for i in range(20)], partition=0, start_offset=100)
    p1 = envelopes(spark, [f"n{i}" for i in range(5)], partition=1, start_offset=7)
    copies = envelopes(spark, ["m3", "m4"], partition=0, start_offset=103,
                       arrivals=[EPOCH + dt.timedelta(seconds=3), EPOCH + dt.timedelta(seconds=4)])
    return p0.unionByName(p1).unionByName(copies)


def test_offset_ranges_per_partition(spark):
    m = decode_messages(topic(spark))
    ranges = offset_ranges_from_start(m, 2, 3)
    got = sorted((r["partition"], r["offset"]) for r in select_offset_ranges(m, ranges)
                 .dropDuplicates(["topic", "partition", "offset"]).collect())
    assert got == [(0, 102), (0, 103), (0, 104), (1, 9), (1, 10), (1, 11)]
    forced_shuffle = select_offset_ranges(m, ranges, max_broadcast_ranges=0)
    assert forced_shuffle.dropDuplicates(["topic", "partition", "offset"]).count() == 6


def test_consumed_offsets_are_next_positions(spark):
    got = {r["partition"]: (r["next_offset"], r["messages"])
           for r in consumed_offsets(decode_messages(topic(spark)), "g").collect()}
    assert got == {0: (120, 22), 1: (12, 5)}


def test_decode_keeps_text_and_nulls(spark):
    m = decode_messages(envelopes(spark, ["a\tb ", "", None, "é"]))
    assert [r["value"] for r in m.orderBy("offset").collect()] == ["a\tb ", "", None, "é"]


def test_first_rows_per_group(spark):
    df = spark.createDataFrame([(b, p, o) for b in range(3) for p in range(2) for o in range(8)],
                               "batch_id long, partition int, offset long")
    out = first_rows_per_group(df, ["batch_id"], ["partition", "offset"], 10)
    per = out.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("partition", "offset")).alias("m"))
    assert {(r["batch_id"], r["n"], tuple(r["m"])) for r in per.collect()} == {(b, 10, (1, 1)) for b in range(3)}


def test_topic_envelopes_are_unkeyed(spark):
    lines = spark.createDataFrame([("x,y",)], "value string")
    r = to_topic_envelopes(lines, "out").collect()[0]
    assert r["key"] is None and bytes(r["value"]) == b"x,y" and r["topic"] == "out"
