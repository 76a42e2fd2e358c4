import base64
import gzip
import hashlib
import os
import random

import pytest

from webtally.llm import warc


def pages():
    """Made-up pages: payloads that hold record starts and whole records, copies, nulls, a long one."""
    fake = warc.MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:77777>\r\nContent-Length: {}\r\n\r\n"
    odd = [None, "", warc.MAGIC, "a" + warc.MAGIC + "b", fake.format(5) + "hello\r\n\r\n", fake.format(3) + "12345678", fake.format(99999),
           fake.format(0) + "\r\n\r\n" + fake.format(2) + "hi\r\n\r\n", "é" * 1000, "x\r\n\r\ny", "\r\n", "x" * 300_000,
           warc.MAGIC * 5, "copy", "copy", "copy", "Content-Length: 7\r\n\r\n"]
    rnd = random.Random(2)
    html = odd + [rnd.choice(odd[2:8]) + str(i) for i in range(60)]
    return [(i * 3 + 1, None if i % 9 == 0 else f"http://h/{i}\r\nX: y", h) for i, h in enumerate(html)]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_round_trip(spark, tmp_path, compression):
    rows = pages()
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string").repartition(3)
    path = str(tmp_path / "archives")
    warc.write(df, path, compression=compression)
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")  # plain archives are read in several blocks
    try:
        records = warc.read(spark, path).collect()
        got = {r.page_id: tuple(r)[1:] for r in warc.contents(warc.read(spark, path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    first = {}
    for page, _, html in rows:
        first.setdefault(html or "", page)
    assert len(records) == len(rows)
    assert {r.record_id: bytes(r.payload).decode() for r in records if r.record_type == "response"} == {p: h for h, p in first.items()}
    for page, _, html in rows:
        raw = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        to = first[html or ""]
        assert got[page] == (len(raw), digest, "response" if to == page else "revisit", None if to == page else to)


def test_records_are_well_formed(spark, tmp_path):
    path = str(tmp_path / "one")
    warc.write(spark.createDataFrame([(5, "http://h/", "<p>")], "page_id bigint, url string, html string").coalesce(1), path)
    name, = [f for f in os.listdir(path) if f.endswith(".gz") and not f.startswith(".")]
    head, http, body = gzip.open(f"{path}/{name}").read().split(b"\r\n\r\n", 2)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert f"Content-Length: {len(http) + 4 + 3}".encode() in head
    assert body == b"<p>\r\n\r\n"


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "none")
    warc.write(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert warc.read(spark, path).collect() == []


def test_repeated_and_missing_ids(spark, tmp_path):
    """Pages without an id, and different pages with the same one, keep their payloads."""
    rows = [(None, "x"), (1, "x"), (2, "x"), (2, "y"), (2, "y"), (None, None), (3, "y"), (4, "zz")]
    path = str(tmp_path / "odd")
    warc.write(spark.createDataFrame([(i, None, h) for i, h in rows], "page_id bigint, url string, html string").coalesce(1), path)
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.contents(warc.read(spark, path)).collect()]
    assert sorted(got, key=str) == sorted([
        (None, 1, "response", None), (1, 1, "response", None), (2, 1, "revisit", 1), (2, 1, "response", None), (2, 1, "response", None),
        (None, 0, "response", None), (3, 1, "revisit", 2), (4, 2, "response", None)], key=str)
