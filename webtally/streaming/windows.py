"""Windowed token counts and event-time channel views.

Token windows are added up from panes. Each batch counts its tokens once per pane, the
longest stretch of time that no window's edge divides, and stores these counts by range
of arrival time. The windows that the batch touched are then added up again from the
panes of their ranges. No token is copied for overlapping windows, no line is too late,
and the stream keeps no state.

With a watermark, and for channel views, windows are stateful aggregations in update mode
instead: state older than the watermark is evicted, and rows that come later are dropped.

Either way a batch writes its updated (window, key, count) rows as cells with the batch id
as version; the current table keeps the newest version per cell, so a token has exactly
one count per window however many batches the window spans.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webtally.functions.columns import ntz_epoch_micros
from webtally.operators import forum
from webtally.operators.tokens import tokens_only
from webtally.sources.topics import decode_messages
from webtally.streaming.ranges import RangeStore
from webtally.streaming.runner import run_until_done, start_foreach_batch
from webtally.streaming.store import DEFAULT_FOLD_EVERY, BatchStore

#: Offset of the forum's wall-clock event times from UTC (UTC+8).
FORUM_UTC_OFFSET_SECONDS = 8 * 3600


WINDOW_CELL = ("row_key string, family string, qualifier string, value string, "
               "version struct<batch_id: bigint, offset: bigint>, window_start timestamp, window_end timestamp")


def newest_cells(rows: DataFrame) -> DataFrame:
    """The newest version of each (window, key) cell."""
    rest = ["row_key", "family", "value", "version", "window_end"]
    newest = F.max_by(F.struct(*rest), "version.batch_id").alias("w")
    return rows.groupBy("window_start", "qualifier").agg(newest).select(
        "w.row_key", "w.family", "qualifier", "w.value", "w.version", "window_start", "w.window_end")


def window_store(root: str, fold_every: int = DEFAULT_FOLD_EVERY) -> BatchStore:
    return BatchStore(os.path.join(root, "cells"), WINDOW_CELL, newest_cells, fold_every)


class WindowCellSink:
    """Writes updated window counts as cells (row ``window_start``, qualifier = key)."""

    def __init__(self, store: BatchStore, key_col: str, family: str):
        self.store, self.key_col, self.family = store, key_col, family

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        out = batch.select(
            F.date_format("window.start", "yyyy-MM-dd HH:mm:ss").alias("row_key"),
            F.lit(self.family).alias("family"),
            F.col(self.key_col).alias("qualifier"),
            F.col("count").cast("string").alias("value"),
            F.struct(F.lit(batch_id).cast("long").alias("batch_id"),
                     F.lit(0).cast("long").alias("offset")).alias("version"),
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"))
        self.store.write(out, batch_id)


class PaneSink:
    """``foreachBatch`` handler for token lines: counts per pane, added up into windows of ``length`` every ``slide``.

    Windows start at multiples of ``slide`` since 1970. A window is kept with the range that its start falls in,
    so panes that reach over the edge of a range are stored on both sides.
    """

    def __init__(self, panes: RangeStore, cells: WindowCellSink, length: str, slide: str | None = None):
        self.panes, self.cells, self.length, self.slide = panes, cells, length, slide or length

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        length, slide = (_micros(batch.sparkSession, x) for x in (self.length, self.slide))
        pane = math.gcd(length, slide)
        number = F.floor(F.unix_micros("arrival") / pane).cast("long")
        counts = tokens_only(batch.select(number.alias("pane"), "value"), keep=("pane",)).groupBy("pane", "token").agg(
            F.count(F.lit(1)).alias("count"))
        # Numbers of the first and last window that holds a pane.
        at = F.col("pane") * pane
        first, last = F.floor((at - length) / slide) + 1, F.floor(at / slide)
        per_range = self.panes.seconds * 1_000_000
        ranges = F.sequence(F.floor(first * slide / per_range), F.floor(last * slide / per_range))
        sides = counts.withColumn("side", F.explode(ranges))
        stored = self.panes.put(sides, F.col("side") * self.panes.seconds, batch_id)
        windows = (stored.withColumn("window", F.explode(F.sequence(first, last)))
                   .withColumn("start", F.col("window") * slide)
                   .where(F.floor(F.col("start") / per_range) == F.col("side")))
        touched = windows.where(F.col("batch_id") == batch_id).select("start", "token").distinct()
        window = F.struct(F.timestamp_micros("start").alias("start"), F.timestamp_micros(F.col("start") + length).alias("end"))
        self.cells(windows.join(touched, ["start", "token"], "left_semi").groupBy("start", "token")
                   .agg(F.sum("count").alias("count")).select(window.alias("window"), "token", "count"), batch_id)


def _micros(spark: SparkSession, length: str) -> int:
    """Microseconds of an interval such as ``10 seconds``."""
    return spark.range(1).select(F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {length}"))).first()[0]


def windowed_token_counts(lines: DataFrame, length: str, slide: str | None, watermark: str) -> DataFrame:
    """Streaming (window, token) counts over arrival time, with state up to the watermark."""
    toks = tokens_only(lines, keep=("arrival",)).withWatermark("arrival", watermark)
    w = F.window("arrival", length, slide) if slide else F.window("arrival", length)
    return toks.groupBy(w.alias("window"), "token").agg(F.count(F.lit(1)).alias("count"))


def start_token_windows(lines: DataFrame, root: str, length: str, slide: str | None = None, *,
                        watermark: str | None = None, trigger: str | None = "5 seconds",
                        available_now: bool = False, fold_every: int = DEFAULT_FOLD_EVERY) -> StreamingQuery:
    sink = WindowCellSink(window_store(root, fold_every), "token", "w")
    checkpoint = os.path.join(root, "checkpoint")
    if watermark:
        return start_foreach_batch(windowed_token_counts(lines, length, slide, watermark), sink, checkpoint,
                                   trigger=trigger, available_now=available_now, output_mode="update")
    panes = PaneSink(RangeStore(os.path.join(root, "panes")), sink, length, slide)
    return start_foreach_batch(lines, panes, checkpoint, trigger=trigger, available_now=available_now)


def run_token_windows_available(lines: DataFrame, root: str, length: str, slide: str | None = None,
                                watermark: str | None = None, fold_every: int = DEFAULT_FOLD_EVERY) -> None:
    run_until_done(start_token_windows(lines, root, length, slide, watermark=watermark, available_now=True,
                                       fold_every=fold_every))


def read_window_counts(spark: SparkSession, root: str, key_name: str = "token") -> DataFrame:
    """Current window counts: the newest written version of each (window, key) cell."""
    return window_store(root).read(spark).select("window_start", "window_end", F.col("qualifier").alias(key_name),
                                                 F.col("value").cast("long").alias("count"))


def forum_event_instant(events: DataFrame) -> DataFrame:
    """Adds ``event_ts``: the instant of the written wall time at UTC+8."""
    micros = ntz_epoch_micros("event_time") - F.lit(FORUM_UTC_OFFSET_SECONDS * 1_000_000).cast("long")
    return events.withColumn("event_ts", F.timestamp_micros(micros))


def channel_views_with_watermark(envelopes: DataFrame, length: str = "1 minute",
                                 watermark: str = "1 hour") -> DataFrame:
    """Streaming views per (event-time window, channel) with a watermark on event time.

    Events later than the watermark are dropped and windows older than it leave
    the state store, which keeps state bounded on an endless stream.
    """
    ev = forum.parse_forum_events(decode_messages(envelopes))
    views = forum_event_instant(forum.views(forum.accepted(ev)))
    # Copies share the original's event time, so the same watermark bounds the
    # de-duplication state.
    return (views.withWatermark("event_ts", watermark)
            .dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
            .groupBy(F.window("event_ts", length).alias("window"), "channel")
            .agg(F.count(F.lit(1)).alias("count")))


def start_channel_views(envelopes: DataFrame, root: str, *, length: str = "1 minute", watermark: str = "1 hour",
                        trigger: str | None = "5 seconds", available_now: bool = False) -> StreamingQuery:
    counts = channel_views_with_watermark(envelopes, length, watermark)
    sink = WindowCellSink(window_store(root), "channel", "views")
    return start_foreach_batch(counts, sink, os.path.join(root, "checkpoint"), trigger=trigger,
                               available_now=available_now, output_mode="update")
