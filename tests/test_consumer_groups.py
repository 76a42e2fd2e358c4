"""Runs of a consumer group take every message once, also after a failure. All rows are made up here."""

import datetime as dt

import pytest

from helpers import EPOCH, access_line, envelopes
from webtally.plans import access
from webtally.sources.groups import ConsumerGroup, TopicArchive


def topic(spark, count, **kwargs):
    arrivals = [EPOCH + dt.timedelta(hours=6 * k) for k in range(count)]
    return envelopes(spark, [f"line {k}" for k in range(count - 1)] + [None], arrivals=arrivals, **kwargs)


def offsets(df):
    return sorted((r.topic, r.offset) for r in df.collect())


def test_each_run_takes_only_what_is_new(spark, tmp_path):
    group, archive = ConsumerGroup(str(tmp_path / "positions")), TopicArchive(str(tmp_path / "messages"))
    six, ten, other = topic(spark, 6), topic(spark, 10), topic(spark, 3, topic="other")
    assert group.run(six.union(six), archive.add) and not group.run(six, archive.add)

    def fails(new, run):
        archive.add(new, run)
        raise RuntimeError("made up for this test")

    with pytest.raises(RuntimeError):
        group.run(ten.where("offset < 8"), fails)
    assert offsets(group.waiting(ten.union(other))) == offsets(ten.where("offset >= 6").union(other))
    assert group.run(ten.union(other).union(ten), archive.add)
    assert offsets(archive.read(spark)) == offsets(ten.union(other))
    assert archive.read(spark).select("run").distinct().count() == 2
    assert group.waiting(six.limit(0)).collect() == []


def test_limited_runs_archive_everything(spark, tmp_path):
    for name, rows in (("access_messages", topic(spark, 10)), ("forum_messages", topic(spark, 3, topic="forum"))):
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path / "archive")
    got = access.topic_archive(spark, str(tmp_path), folder, most=4).collect()
    assert sum(r.messages for r in got) == 13
    assert {r.day: (r.messages, r.first_offset, r.last_offset) for r in got if r.topic == "forum"} != {}
    assert TopicArchive(f"{folder}/messages").read(spark).select("run").distinct().count() == 3
    assert sorted(access.topic_archive(spark, str(tmp_path), folder).collect()) == sorted(got)


def test_reports_parse_the_log_once(spark, tmp_path, monkeypatch):
    line = lambda day, agent: access_line("1.1.1.1", f"{day}/Mar/2026:10:00:00 +0800", agent)
    days = [dt.date(2026, 3, 5), dt.date(2026, 3, 6), dt.date(2026, 3, 7)]
    spark.createDataFrame([(d,) for d in days], "day date").write.parquet(str(tmp_path / "report_days.parquet"))
    log, detail = str(tmp_path / "access_messages.parquet"), str(tmp_path / "detail")
    first = [line(5, "v"), line(5, "v"), line(6, "w"), "No match!!!"]
    envelopes(spark, first).write.parquet(log)
    pv = lambda: [r.pv for r in access.daily_pv(spark, str(tmp_path), detail).orderBy("day").collect()]
    uv = lambda: [r.uv for r in access.daily_uv(spark, str(tmp_path), detail).orderBy("day").collect()]
    assert pv() == [2, 1, 0]
    with monkeypatch.context() as m:
        m.setattr(access.access, "parse_access_log", None)  # whoever parses now, fails
        assert (pv(), uv()) == ([2, 1, 0], [1, 1, 0])
    envelopes(spark, [line(5, "v"), line(5, "x")], start_offset=4).write.mode("append").parquet(log)
    assert (pv(), uv()) == ([4, 1, 0], [2, 1, 0])
    assert access.summary_publish(spark, str(tmp_path), detail).count() == 6
