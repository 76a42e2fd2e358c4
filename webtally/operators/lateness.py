"""Arrival lateness of access lines relative to their logged instant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.functions.columns import ntz_epoch_micros, offset_seconds


def lateness_by_day(lines: DataFrame) -> DataFrame:
    """Per written day: lines with a usable offset, how many arrived over a minute and
    over an hour late, and the largest lateness in whole seconds (rounded down).

    The logged instant is the written wall time minus its written UTC offset;
    lines whose offset is missing or malformed are skipped.
    """
    off = offset_seconds("utc_offset")
    instant_us = ntz_epoch_micros("log_time") - off.cast("long") * 1_000_000
    late = (lines.where(off.isNotNull())
            .select("day", (F.unix_micros("timestamp") - instant_us).alias("late_us")))
    return (late.groupBy("day")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("late_us") > 60_000_000).alias("late_1m"),
                 F.count_if(F.col("late_us") > 3_600_000_000).alias("late_1h"),
                 F.floor(F.max("late_us") / F.lit(1_000_000)).cast("long").alias("max_late_seconds")))
