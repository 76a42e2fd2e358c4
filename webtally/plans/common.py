"""Loaders shared by the named jobs: decoded, de-duplicated and validated inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.operators import access, forum
from webtally.session import apply_job_conf
from webtally.sources.tables import read_table
from webtally.sources.topics import MESSAGE_ID, decode_messages

ACCESS_TOPIC_TABLE = "access_messages"
FORUM_TOPIC_TABLE = "forum_messages"
TOKEN_LINE_TABLE = "token_lines"


def prepare(spark: SparkSession) -> None:
    apply_job_conf(spark)


def messages(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Decoded messages of a topic table (copies still present)."""
    prepare(spark)
    return decode_messages(read_table(spark, data_dir, table))


def unique_messages(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Decoded messages, one row per (topic, partition, offset)."""
    return messages(spark, data_dir, table).dropDuplicates(MESSAGE_ID)


def parsed_access(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every access message parsed, one per message identity.

    The full output keeps the raw line, so the shuffle carries the line either
    way; de-duplicating first lets the parse run after the shuffle, spread over
    all shuffle partitions, and only once per message.
    """
    return access.parse_access_log(unique_messages(spark, data_dir, ACCESS_TOPIC_TABLE), keep=keep)


def accepted_access(spark: SparkSession, data_dir: str, columns: list[str],
                    keep: tuple[str, ...] = (), containing: Sequence[str] = ()) -> DataFrame:
    """Accepted access lines with ``columns`` (plus identity), one per message.

    With ``containing``, only lines whose raw text has one of these strings are read further.
    Envelope columns such as ``timestamp`` are carried through the parser.
    """
    keep = tuple(keep) + tuple(c for c in columns if c == "timestamp" and c not in keep)
    columns = [c for c in columns if c not in keep]
    lines = messages(spark, data_dir, ACCESS_TOPIC_TABLE)
    if containing:
        lines = lines.where(reduce(Column.__or__, (F.contains("value", F.lit(text)) for text in containing)))
    parsed = access.parse_access_log(lines, keep=keep)
    # De-duplicate before filtering: a filter on the reason would be pushed below
    # the parse and evaluate it twice, while a filter above the aggregate stays put.
    unique = parsed.select(*MESSAGE_ID, *keep, *columns, "reject_reason").dropDuplicates(MESSAGE_ID)
    return access.accepted(unique).drop("reject_reason")


def parsed_forum(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every forum message parsed, one per message identity (de-duplicated first)."""
    return forum.parse_forum_events(unique_messages(spark, data_dir, FORUM_TOPIC_TABLE), keep=keep)


def accepted_forum(spark: SparkSession, data_dir: str, columns: list[str],
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted forum events with ``columns`` (plus identity), one per message."""
    keep = tuple(keep) + tuple(c for c in columns if c == "timestamp" and c not in keep)
    columns = [c for c in columns if c not in keep]
    parsed = forum.parse_forum_events(messages(spark, data_dir, FORUM_TOPIC_TABLE), keep=keep)
    unique = parsed.select(*MESSAGE_ID, *keep, *columns, "reject_reason").dropDuplicates(MESSAGE_ID)
    return forum.accepted(unique).drop("reject_reason")


def token_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, TOKEN_LINE_TABLE).select("arrival", "value")


def report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "report_days").select(F.col("day").cast("date").alias("day"))
