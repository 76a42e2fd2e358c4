"""Builders for small inputs made up inside the tests."""

from __future__ import annotations

import datetime as dt

from webtally.schemas import MESSAGE_ENVELOPE

EPOCH = dt.datetime(2017, 9, 13, tzinfo=dt.timezone.utc)


def envelopes(spark, lines, topic="web-access", partition=0, start_offset=0, arrivals=None):
    """Envelope rows for text lines; arrival i defaults to EPOCH + i seconds."""
    rows = []
    for i, line in enumerate(lines):
        ts = arrivals[i] if arrivals is not None else EPOCH + dt.timedelta(seconds=i)
        value = None if line is None else line.encode("utf-8")
        rows.append((None, value, topic, partition, start_offset + i, ts, 0))
    return spark.createDataFrame(rows, MESSAGE_ENVELOPE)


def access_line(ip, log_time, agent, request="GET / HTTP/1.1", status="200", size="512", referer="-",
                browser="Chrome"):
    return "\t".join([ip, log_time, request, status, size, referer, browser, agent])
