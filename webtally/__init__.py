"""webtally: web-traffic analytics on Spark DataFrames and Structured Streaming.

The package parses access-log and forum-event messages into typed rows, computes
page views, unique visitors, channel activity and token counts per micro-batch,
window and day, and keeps keyed result tables (cells and counters) current with
upsert and counter semantics that are safe to replay.

Layout:
    functions  column expressions (field access, time parsing, keys, codecs, tokens)
    sources    message envelopes, line streams, table readers and sinks
    operators  DataFrame -> DataFrame building blocks (parsing, metrics, tables)
    streaming  Structured Streaming jobs built on the operators
    plans      named jobs that read a folder of tables and return a DataFrame
"""

__version__ = "0.1.0"
