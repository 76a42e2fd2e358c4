"""Stream results stay right however the stream is cut, and stored cells change in place. All rows are made up here."""

import datetime as dt
import pathlib

from pyspark.sql import functions as F

from helpers import EPOCH, envelopes
from webtally.operators import visits
from webtally.sources.topics import decode_messages
from webtally.streaming import latest, wide_row
from webtally.streaming.counters import delta_store
from webtally.streaming.ranges import RangeStore

CELLS = "row_key string, family string, qualifier string, value string, version struct<batch_id: bigint, offset: bigint>"


def bucket_files(path, table):
    """Names of the files in each bucket of a stored table."""
    return {int(folder.name.split("=")[1]): {f.name for f in folder.iterdir()}
            for folder in pathlib.Path(path, table).glob("*/bucket=*")}


def test_folded_batches_count_once(spark, tmp_path):
    path = str(tmp_path / "counters")
    put = lambda batch, n: delta_store(path, 2).write(
        spark.createDataFrame([("r", "q", n)], "row_key string, qualifier string, delta bigint"), batch)
    total = lambda: [r.delta for r in delta_store(path).read(spark).collect()]
    assert total() == []
    # Starts in a later era; a new store for each write stands for a restart.
    for batch, n, want in [(5, 1, 1), (5, 2, 2), (6, 10, 12), (6, 20, 22), (7, 100, 122), (12, 1000, 1122), (12, 2000, 2122)]:
        put(batch, n)
        assert total() == [want]


def test_only_touched_ranges_are_read(spark, tmp_path):
    store, at = RangeStore(str(tmp_path / "ranges"), 60), F.col("second")
    rows = lambda *seconds: spark.createDataFrame([(s,) for s in seconds], "second bigint")
    seconds = lambda df: sorted(r.second for r in df.collect())
    assert seconds(store.put(rows(0, 59, 60, 600), at, 0)) == [0, 59, 60, 600]
    near = store.put(rows(30, 31), at, 1)
    assert seconds(near) == [0, 30, 31, 59]
    assert near.inputFiles() and all("range_start=0/" in f for f in near.inputFiles())
    assert seconds(store.put(rows(61), at, 1)) == [60, 61]
    assert seconds(store.put(rows(), at, 2)) == []


def test_wide_row_keeps_the_latest_batch_in_any_order(spark, tmp_path):
    at = [EPOCH + dt.timedelta(seconds=s) for s in (0, 1, 10, 11, 12, 0)]
    messages = decode_messages(envelopes(spark, ["a\tx", "a", "a\ty", "a", "a", None], arrivals=at))
    sink = wide_row.WideRowSink(wide_row.wide_row_store(str(tmp_path), fold_every=1))
    for k, offsets in enumerate(["2", "0, 1, 5", "3, 4"]):
        sink(messages.where(f"offset in ({offsets})"), k)
    first = int(EPOCH.timestamp()) // 5
    got = {r.qualifier: (r.value, r.last_batch) for r in wide_row.read_wide_row(spark, str(tmp_path)).collect()}
    assert got == {"a": ("3", first + 2), "": ("1", first)}


def test_latest_message_ignores_late_ones(spark, tmp_path):
    messages = decode_messages(envelopes(spark, ["old", "new", None], arrivals=[EPOCH, EPOCH + dt.timedelta(seconds=9)] * 2))
    sink = latest.LatestMessageSink(latest.latest_store(str(tmp_path), fold_every=1))
    read = lambda: [(r.value, r.offset) for r in latest.read_latest_message(spark, str(tmp_path)).collect()]
    assert read() == []
    for k, (which, want) in enumerate([("offset = 0", "old"), ("offset = 1", "new"), ("offset = 0", "new"), ("offset = 9", "new")]):
        sink(messages.where(which), k)
        assert [v for v, _ in read()] == [want]
    sink(messages.where("offset = 2").withColumn("timestamp", messages.timestamp + dt.timedelta(days=1)), 4)
    assert read() == [(None, 2)]


def test_visits_end_after_more_than_thirty_minutes(spark):
    t = dt.datetime(2026, 3, 1, 23, 45)
    at = [0, 30, 60, 60, 91]
    rows = [("v", t + dt.timedelta(minutes=m), f"r{i}", "t", 0, i) for i, m in enumerate(at)]
    lines = spark.createDataFrame(rows, "agent_ip string, log_time timestamp_ntz, request string, topic string, partition int, offset bigint")
    got = sorted((r.hits, r.entry_request, r.exit_request) for r in visits.sessions(lines).collect())
    assert got == [(1, "r4", "r4"), (4, "r0", "r3")]


def test_a_visitors_lines_are_sorted_once_when_gathered(spark):
    # Each further sort would hold all lines of a task in memory once more.
    lines = spark.createDataFrame([], "agent_ip string, log_time timestamp_ntz, request string, topic string, partition int, offset bigint")
    gathered, exchange, _ = visits.sessions(lines)._jdf.queryExecution().executedPlan().toString().partition("Exchange hashpartitioning(agent_ip")
    assert exchange and gathered.count("Sort [") == 1
