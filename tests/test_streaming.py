"""Streams end with the batch result however the input is cut, and batches are replay-safe."""

import os
import tempfile

from pyspark.sql import functions as F

from oracle import assert_same, duck
from webtally.operators import access
from webtally.plans.access import VISITOR_DAY_HITS_SQL
from webtally.plans.streams import STREAM_HOURLY_TRAFFIC_SQL, STREAM_RUNNING_COUNTERS_SQL
from webtally.plans.tokens import STREAM_TUMBLING_TOKENS_SQL
from webtally.schemas import MESSAGE_ENVELOPE, TEXT_LINE
from webtally.sources.tables import read_table
from webtally.streaming import counters as cstream
from webtally.streaming import windows as wstream


def chunked_inbox(spark, data_dir, table, chunks, time_col="timestamp"):
    """Copy a table into ``chunks`` arrival-ordered files of a fresh folder."""
    df = read_table(spark, data_dir, table)
    lo, hi = df.agg(F.min(time_col), F.max(time_col)).first()
    span = (hi - lo).total_seconds() or 1.0
    pos = (F.unix_micros(time_col) - F.lit(int(lo.timestamp() * 1e6))) / F.lit(span * 1e6)
    df = df.withColumn("_chunk", F.least(F.floor(pos * chunks), F.lit(chunks - 1)))
    inbox = tempfile.mkdtemp(prefix="inbox-")
    for i in range(chunks):
        df.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(inbox)
    return inbox


def test_running_counters_stream_equals_batch_over_many_files(spark, odd):
    inbox = chunked_inbox(spark, odd, "forum_messages", 4)
    stream = spark.readStream.schema(MESSAGE_ENVELOPE).option("maxFilesPerTrigger", 1).parquet(inbox)
    root = tempfile.mkdtemp(prefix="counters-")
    cstream.run_counters_available(stream, root, cstream.token_deltas)
    assert_same(cstream.read_totals(spark, root), duck(odd), STREAM_RUNNING_COUNTERS_SQL)
    # A second run over the same folder finds nothing new and changes nothing.
    before = sorted(cstream.read_totals(spark, root).collect())
    cstream.run_counters_available(spark.readStream.schema(MESSAGE_ENVELOPE).parquet(inbox), root,
                                   cstream.token_deltas)
    assert sorted(cstream.read_totals(spark, root).collect()) == before


def test_tumbling_windows_have_one_count_per_token_across_batches(spark, odd):
    inbox = chunked_inbox(spark, odd, "token_lines", 4, time_col="arrival")
    stream = spark.readStream.schema(TEXT_LINE).option("maxFilesPerTrigger", 1).parquet(inbox)
    root = tempfile.mkdtemp(prefix="windows-")
    wstream.run_token_windows_available(stream, root, "10 seconds")
    assert_same(wstream.read_window_counts(spark, root), duck(odd), STREAM_TUMBLING_TOKENS_SQL)
    assert os.path.isdir(os.path.join(root, "checkpoint"))


def test_forum_streams_equal_batch_over_many_files(spark, odd):
    from webtally.plans.streams import STREAM_CHANNEL_DAY_COUNTERS_SQL, STREAM_USER_FIRST_SEEN_SQL
    from webtally.streaming import users as ustream

    inbox = chunked_inbox(spark, odd, "forum_messages", 4)
    con = duck(odd)

    def stream():
        return spark.readStream.schema(MESSAGE_ENVELOPE).option("maxFilesPerTrigger", 1).parquet(inbox)

    root = tempfile.mkdtemp(prefix="first-seen-")
    ustream.run_first_seen_available(stream(), root)
    assert_same(ustream.read_first_seen(spark, root), con, STREAM_USER_FIRST_SEEN_SQL)
    root = tempfile.mkdtemp(prefix="channel-days-")
    cstream.run_counters_available(stream(), root, cstream.channel_day_view_deltas)
    assert_same(cstream.read_totals(spark, root), con, STREAM_CHANNEL_DAY_COUNTERS_SQL)


def test_sliding_windows_over_many_files(spark, odd):
    from webtally.plans.tokens import STREAM_SLIDING_TOKENS_SQL

    inbox = chunked_inbox(spark, odd, "token_lines", 3, time_col="arrival")
    stream = spark.readStream.schema(TEXT_LINE).option("maxFilesPerTrigger", 1).parquet(inbox)
    root = tempfile.mkdtemp(prefix="sliding-")
    wstream.run_token_windows_available(stream, root, "3 seconds", "1 second")
    assert_same(wstream.read_window_counts(spark, root), duck(odd), STREAM_SLIDING_TOKENS_SQL)


def test_channel_view_watermark_drops_very_late_events(spark):
    from helpers import envelopes

    # Made-up forum lines. The third file brings a view two hours older than
    # everything seen before, beyond the one-hour watermark. With two stateful
    # steps Spark judges lateness against the previous batch's watermark, so
    # the late view comes two batches after the newest time is seen.
    inbox = tempfile.mkdtemp(prefix="late-views-")
    first = ["2026-03-01 12:00:05,1,1,1,Spark,View", "2026-03-01 12:00:30,2,2,1,Spark,View",
             "2026-03-01 12:01:10,3,3,1,Hive,View"]
    envelopes(spark, first, topic="forum-events").coalesce(1).write.mode("append").parquet(inbox)
    second = ["2026-03-01 12:01:20,5,5,1,Hive,View"]
    envelopes(spark, second, topic="forum-events", start_offset=10).coalesce(1).write.mode("append").parquet(inbox)
    late = ["2026-03-01 10:00:00,4,4,1,Spark,View"]
    envelopes(spark, late, topic="forum-events", start_offset=20).coalesce(1).write.mode("append").parquet(inbox)
    stream = spark.readStream.schema(MESSAGE_ENVELOPE).option("maxFilesPerTrigger", 1).parquet(inbox)
    root = tempfile.mkdtemp(prefix="late-views-out-")
    from webtally.streaming.runner import run_until_done
    run_until_done(wstream.start_channel_views(stream, root, available_now=True))
    got = {(r["window_start"].hour, r["window_start"].minute, r["channel"]): r["count"]
           for r in wstream.read_window_counts(spark, root, key_name="channel").collect()}
    # Wall times are UTC+8, so 12:00 local is 04:00 UTC.
    assert got == {(4, 0, "Spark"): 2, (4, 1, "Hive"): 2}
