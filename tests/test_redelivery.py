"""Writes and streams that must neither lose nor repeat rows, on rows made up here."""

import datetime as dt

import pytest

from helpers import access_line, envelopes
from webtally.plans import access, tables


def batch(spark, offsets, partition=0):
    return spark.createDataFrame([("t", partition, o, "x") for o in offsets], "topic string, partition int, offset bigint, value string")


def test_writing_a_batch_again_leaves_the_others(spark, tmp_path):
    path, day = str(tmp_path / "detail"), dt.date(2026, 3, 5)
    rows = lambda *x: spark.createDataFrame([(b, day, ip, h) for b, ip, h in x], "batch_id bigint, day date, agent_ip string, hits bigint")
    access.write_batches(rows((0, "a", 1), (1, "a", 2), (1, "b", 2)), path)
    access.write_batches(rows((1, "a", 7), (90_000, "c", 1)), path)
    got = spark.read.parquet(path).select("batch_id", "agent_ip", "hits").collect()
    assert sorted(map(tuple, got)) == [(0, "a", 1), (1, "a", 7), (90_000, "c", 1)]


def test_creating_a_table_again_keeps_its_rows(spark, sf0001):
    name = "made_for_this_test"
    before = tables.table_create(spark, sf0001, name).count()
    spark.sql(f"insert into {name} partition (family = 'own') values ('k', 'q', 'v', null)")
    assert tables.table_create(spark, sf0001, name).count() == before + 1
    spark.sql(f"drop table {name}")


def test_outputs_may_be_empty_and_days_have_one_digit(spark, tmp_path):
    lines = [access_line("1.1.1.1", "5/Mar/2026:10:00:00 +0800", "v"), access_line("1.1.1.1", "05/Mar/2026:10:00:00 +0800", "v"),
             access_line("1.1.1.1", "15/Mar/2026:10:00:00 +0800", "v")]
    for name, rows in (("some", lines), ("none", ["No match!!!"])):
        envelopes(spark, rows).write.parquet(str(tmp_path / name / "access_messages.parquet"))
    found = access.filter_day(spark, str(tmp_path / "some"), "2026-03-05").collect()
    assert [(r.agent_ip, r.hits) for r in found] == [("v", 2)]
    for job in (access.visitor_day_hits, access.visitor_batch_hits, access.compact_visitor_detail, access.daily_traffic_replace):
        assert job(spark, str(tmp_path / "none")).collect() == []
