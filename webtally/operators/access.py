"""Access-log lines: parsing with reject reasons, filters and quarantine.

A line has eight tab-separated fields: ip_address, log_time, request, status,
bytes_sent, referer, browser, agent_ip. The visitor is ``agent_ip`` (field 8),
compared as an exact string; ``ip_address`` is the proxy or client address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.functions.columns import (
    digits_int, digits_long, fields, leading_field, parse_log_time, utc_offset_text,
)

#: Marker line written by the upstream log shipper when it could not match a line.
NO_MATCH = "No match!!!"

#: Reject reasons, in the order they are tested.
REJECT_REASONS = ["no_match", "empty_ip", "short_record", "bad_time"]

ACCESS_FIELDS = ["ip_address", "log_time", "request", "status", "bytes_sent",
                 "referer", "browser", "agent_ip"]

PARSED_COLUMNS = ["topic", "partition", "offset", "raw", "ip_address", "log_time", "day",
                  "utc_offset", "request", "status", "bytes_sent", "referer", "browser",
                  "agent_ip", "reject_reason"]


def _text(messages: DataFrame, value_col: str) -> Column:
    return F.col(value_col).cast("string")


def parse_access_log(messages: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed access records with ``reject_reason`` (NULL when accepted); never fails.

    The reason is the first that applies: ``no_match`` (field 1 is the marker),
    ``empty_ip`` (field 1 empty), ``short_record`` (fewer than 8 fields or an
    empty field 8), ``bad_time`` (field 2 before its first space is not a real
    ``d/MMM/yyyy:HH:mm:ss``). A NULL message reads as an empty line. Fields after
    the eighth are ignored; rejected rows carry only identity, ``raw`` and reason.
    """
    ids = [c for c in ("topic", "partition", "offset") if c in messages.columns]
    raw = _text(messages, value_col)
    # Split once; later projections refer to the array instead of re-splitting.
    staged = messages.select(*ids, *keep, raw.alias("raw"),
                             fields(F.coalesce(raw, F.lit("")), "\t").alias("_f"))
    f = F.col("_f")
    log_time = parse_log_time(F.get(f, 1))
    staged = staged.select(*ids, *keep, "raw", "_f", log_time.alias("_t"))
    reason = (F.when(F.get(f, 0) == NO_MATCH, F.lit("no_match"))
              .when(F.get(f, 0) == "", F.lit("empty_ip"))
              .when((F.size(f) < 8) | (F.get(f, 7) == ""), F.lit("short_record"))
              .when(F.col("_t").isNull(), F.lit("bad_time")))
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()

    def keep_if_ok(c: Column) -> Column:
        return F.when(ok, c)

    return staged.select(
        *ids, *keep, "raw",
        keep_if_ok(F.get(f, 0)).alias("ip_address"),
        keep_if_ok(F.col("_t")).alias("log_time"),
        keep_if_ok(F.to_date(F.col("_t"))).alias("day"),
        keep_if_ok(utc_offset_text(F.get(f, 1))).alias("utc_offset"),
        keep_if_ok(F.get(f, 2)).alias("request"),
        keep_if_ok(digits_int(F.get(f, 3))).alias("status"),
        keep_if_ok(digits_long(F.get(f, 4))).alias("bytes_sent"),
        keep_if_ok(F.get(f, 5)).alias("referer"),
        keep_if_ok(F.get(f, 6)).alias("browser"),
        keep_if_ok(F.get(f, 7)).alias("agent_ip"),
        "reject_reason",
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Rows that passed validation."""
    return parsed.where(F.col("reject_reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Rows that failed validation: identity, raw line and reason (the quarantine)."""
    cols = [c for c in ("topic", "partition", "offset", "timestamp", "batch_id") if c in parsed.columns]
    return parsed.where(F.col("reject_reason").isNotNull()).select(*cols, "raw", "reject_reason")


def outcome_counts(parsed: DataFrame, count_name: str = "lines") -> DataFrame:
    """Messages per validation outcome (``accepted`` or a reject reason)."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("outcome")
    return parsed.groupBy(outcome).agg(F.count(F.lit(1)).alias(count_name))


def drop_empty_ip(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Drop lines whose first tab field is empty (marker lines pass)."""
    return messages.where(leading_field(F.coalesce(F.col(value_col), F.lit(""))) != "")


def drop_no_match(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Drop lines whose first tab field is exactly the parser-failure marker."""
    return messages.where(~F.coalesce(leading_field(F.col(value_col)) == NO_MATCH, F.lit(False)))


def visitor_agent(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``agent_ip`` = the 8th tab field verbatim, NULL when it cannot be counted.

    Lines whose first field is the marker, or without a non-empty 8th field, get
    NULL. This is the visitor used by per-batch counts that skip validation.
    """
    v = F.col(value_col).cast("string")
    agent = F.get(fields(v, "\t"), 7)
    counted = (leading_field(v) != NO_MATCH) & (agent != "")
    return messages.withColumn("agent_ip", F.when(counted, agent))
