"""Declared schemas of every input and result format."""

from pyspark.sql.types import (
    BinaryType, DateType, IntegerType, LongType, MapType, StringType,
    StructField, StructType, TimestampNTZType, TimestampType,
)

#: Envelope of a message topic, as Spark's Kafka source delivers it.
MESSAGE_ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

#: Decoded message: identity, arrival time and UTF-8 text.
DECODED_MESSAGE = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("value", StringType()),
])

#: A line stream: text with its arrival time.
TEXT_LINE = StructType([
    StructField("arrival", TimestampType()),
    StructField("value", StringType()),
])

#: Access-log line: eight tab-separated fields, parsed.
ACCESS_RECORD = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("raw", StringType()),
    StructField("ip_address", StringType()),
    StructField("log_time", TimestampNTZType()),
    StructField("day", DateType()),
    StructField("utc_offset", StringType()),
    StructField("request", StringType()),
    StructField("status", IntegerType()),
    StructField("bytes_sent", LongType()),
    StructField("referer", StringType()),
    StructField("browser", StringType()),
    StructField("agent_ip", StringType()),
    StructField("reject_reason", StringType()),
])

#: Forum click event: six comma-separated fields, parsed.
FORUM_EVENT = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("event_time", TimestampNTZType()),
    StructField("epoch_ms", LongType()),
    StructField("user_id", LongType()),
    StructField("page_id", LongType()),
    StructField("channel", StringType()),
    StructField("action", StringType()),
    StructField("reject_reason", StringType()),
])

VERSION = StructType([
    StructField("batch_id", LongType()),
    StructField("offset", LongType()),
])

#: Long-form cell table: one value per (row_key, family, qualifier).
CELL = StructType([
    StructField("row_key", StringType()),
    StructField("family", StringType()),
    StructField("qualifier", StringType()),
    StructField("value", StringType()),
    StructField("version", VERSION),
])

#: Running counters.
COUNTER = StructType([
    StructField("row_key", StringType()),
    StructField("qualifier", StringType()),
    StructField("value", LongType()),
])

COUNTER_DELTA = StructType([
    StructField("row_key", StringType()),
    StructField("qualifier", StringType()),
    StructField("delta", LongType()),
    StructField("batch_id", LongType()),
    StructField("attempt", IntegerType()),
])

COUNTER_KEY = StructType([
    StructField("row_key", StringType()),
    StructField("qualifier", StringType()),
])

COUNTER_ROW = StructType([
    StructField("row_key", StringType()),
    StructField("counters", MapType(StringType(), LongType())),
])

REPORT_DAY = StructType([StructField("day", DateType())])
