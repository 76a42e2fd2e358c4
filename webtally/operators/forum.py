"""Forum click events: parsing with reject reasons, canonical encoding and filters.

An event line has six comma-separated fields with no quoting: event_time
(``yyyy-MM-dd`` ``HH:mm:ss`` wall time, UTC+8), epoch_ms, user_id (the text
``null`` for anonymous users), page_id, channel and action (``View`` or
``Register``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.functions.columns import decimal_long, fields, format_second, parse_event_time

#: Reject reasons, in the order they are tested.
REJECT_REASONS = ["field_count", "bad_time", "bad_number", "empty_field"]

#: Text standing for an anonymous user.
ANONYMOUS = "null"

VIEW = "View"
REGISTER = "Register"


def parse_forum_events(messages: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed forum events with ``reject_reason`` (NULL when accepted); never fails.

    The reason is the first that applies: ``field_count`` (not exactly six
    fields), ``bad_time`` (field 1 not a real date-time), ``bad_number`` (epoch or
    page not a 64-bit decimal, user neither that nor ``null``), ``empty_field``
    (channel or action empty). A NULL message reads as an empty line.
    """
    ids = [c for c in ("topic", "partition", "offset") if c in messages.columns]
    raw = F.col(value_col).cast("string")
    staged = messages.select(*ids, *keep, fields(F.coalesce(raw, F.lit("")), ",").alias("_f"))
    f = F.col("_f")
    staged = staged.select(
        *ids, *keep, "_f",
        parse_event_time(F.get(f, 0)).alias("_t"),
        decimal_long(F.get(f, 1)).alias("_epoch"),
        decimal_long(F.get(f, 2)).alias("_user"),
        decimal_long(F.get(f, 3)).alias("_page"),
    )
    user_ok = F.col("_user").isNotNull() | (F.get(f, 2) == ANONYMOUS)
    reason = (F.when(F.size(f) != 6, F.lit("field_count"))
              .when(F.col("_t").isNull(), F.lit("bad_time"))
              .when(F.col("_epoch").isNull() | F.col("_page").isNull() | ~user_ok, F.lit("bad_number"))
              .when((F.get(f, 4) == "") | (F.get(f, 5) == ""), F.lit("empty_field")))
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return staged.select(
        *ids, *keep,
        F.when(ok, F.col("_t")).alias("event_time"),
        F.when(ok, F.col("_epoch")).alias("epoch_ms"),
        F.when(ok, F.col("_user")).alias("user_id"),
        F.when(ok, F.col("_page")).alias("page_id"),
        F.when(ok, F.get(f, 4)).alias("channel"),
        F.when(ok, F.get(f, 5)).alias("action"),
        "reject_reason",
    )


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull())


def views(events: DataFrame) -> DataFrame:
    """Events whose action is exactly ``View`` (case and spaces significant)."""
    return events.where(F.col("action") == VIEW)


def registrations(events: DataFrame) -> DataFrame:
    """Events whose action is exactly ``Register``."""
    return events.where(F.col("action") == REGISTER)


def encode_forum_event(events: DataFrame) -> DataFrame:
    """Canonical event line: six fields joined by commas, ``null`` for no user, no newline."""
    user = F.coalesce(F.col("user_id").cast("string"), F.lit(ANONYMOUS))
    line = F.concat_ws(",", format_second("event_time"), F.col("epoch_ms").cast("string"), user,
                       F.col("page_id").cast("string"), F.col("channel"), F.col("action"))
    return events.withColumn("value", line)
