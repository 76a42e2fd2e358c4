"""Write web pages to WARC archives and read archives back, with SQL functions only.

Writing: of pages with equal payloads, the one with the smallest page_id is stored as a
response and the others as revisits that refer to it. Spark's text writer puts the records
into compressed archives, one for each partition of the pages.

Reading: a record begins with the line ``WARC/1.1``, but a payload may hold that line too, even
with a whole record after it. So every such place is only a candidate. Its header gives the
offset where its successor should begin. Candidates that lead straight to the next one form a
chain; a chain leaves at its last successor into another chain. Pointer jumping over the chains
from the start of each file doubles the distance covered in every round, and what it doesn't
reach stands inside a payload. There are few chains beside the records, and few rounds.

Defined results: a null payload is empty; a null url leaves its header out; a page without page_id
is a response that no revisit refers to; an archive that
doesn't begin with a record, and whatever follows a broken header, gives no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webtally.session import checkpoint_root

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
#: Rows of the small sides that are broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 500_000


def base32_sha1(text: Column) -> Column:
    """SHA-1 of the text in base 32: five bytes, ten hexadecimal digits, make eight letters."""
    digest = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(digest, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _small(df: DataFrame) -> DataFrame:
    """``df``, stored, and broadcast if its rows are few."""
    df = df.checkpoint(eager=True)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def write(pages: DataFrame, path: str, min_bytes: int = 0, compression: str = "gzip") -> None:
    """Archives of ``pages`` (page_id, url, html) in the new folder ``path``.

    Only payloads of at least ``min_bytes`` become revisits.
    """
    checkpoint_root(pages.sparkSession)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("digest", base32_sha1(F.col("html")))
    long_enough = pages.where(F.octet_length("html") >= min_bytes).select("page_id", "digest")
    first = long_enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    repeats = _small(long_enough.join(first, "digest").where("page_id > first").select("page_id", "digest", "first").distinct())
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    urn = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    again = F.col("first").isNotNull()
    block = F.concat(F.lit(HTTP + END), F.when(again, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(MAGIC), header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn(F.coalesce(F.col("page_id").cast("string"), F.lit("")))), header("WARC-Date", F.lit("2000-01-01T00:00:00Z")),
        F.coalesce(header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.coalesce(header("WARC-Refers-To", urn(F.col("first"))), F.lit("")),
        F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n").otherwise(""),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)
    pages.join(repeats, ["page_id", "digest"], "left").select(record.alias("value")) \
        .write.option("lineSep", END).option("compression", compression).text(path)


def _field(name: str) -> Column:
    return F.regexp_extract("header", rf"(?im)^{name}: *([^\r\n]*)", 1)


_ORDER = "partition by file order by block, line"


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """(file, at, next, chain, header, value): every place with a record's first line, by offset.

    ``value`` is what follows that line up to the next such place; ``next`` is the offset where the
    record's successor should begin, null for a broken header.
    """
    lines = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value")
    size = len(MAGIC)
    placed = lines.withColumn("at", F.expr(
        f"sum(octet_length(value) + {size}) over ({_ORDER} rows between unbounded preceding and 1 preceding) - {size}"))
    parsed = placed.withColumn("header", F.substring_index("value", END, 1)).withColumn("next", F.expr(
        f"at + {size} + octet_length(header) + 8") + _field("Content-Length").try_cast("bigint"))
    return (parsed.withColumn("starts", F.expr(f"cast(not (lag(next) over ({_ORDER}) <=> at) as int)"))
            .withColumn("chain", F.expr(f"sum(starts) over ({_ORDER})")).where("at is not null"))


def _reached(found: DataFrame) -> DataFrame:
    """(file, chain, entry): chains that the start of their file leads to, and where they are entered."""
    found = found.select("file", "at", "next", "chain").checkpoint(eager=True)
    leaves = found.groupBy("file", "chain").agg(F.max_by("next", "at").alias("at"))
    links = leaves.join(found.select("file", "at", F.col("chain").alias("to")), ["file", "at"]) \
        .select("file", "chain", "to", F.col("at").alias("entry")).checkpoint(eager=True)
    start = found.where("at = 0").select("file", "chain", F.lit(0).cast("bigint").alias("entry"))
    reached, jumps = start.select("file", "chain"), links.select("file", "chain", "to")
    size, before = reached.count(), -1
    while size > before:
        ahead = reached.join(jumps, ["file", "chain"]).select("file", F.col("to").alias("chain"))
        reached = reached.union(ahead).distinct().checkpoint(eager=True)
        further = jumps.select("file", F.col("chain").alias("to"), F.col("to").alias("end"))
        jumps = jumps.join(further, ["file", "to"]).select("file", "chain", F.col("end").alias("to")).checkpoint(eager=True)
        before, size = size, reached.count()
    entered = links.join(reached, ["file", "chain"]).select("file", F.col("to").alias("chain"), "entry")
    return entered.union(start).groupBy("file", "chain").agg(F.min("entry").alias("entry"))


def read(spark: SparkSession, path: str) -> DataFrame:
    """(file, at, record_type, record_id, url, digest, refers_to, payload): every record of the archives in ``path``.

    ``payload`` is binary, without the HTTP header; that of a revisit is empty.
    """
    checkpoint_root(spark)
    reached = _small(_reached(candidates(spark, path)))
    order = Window.partitionBy("file").orderBy("at")
    # What isn't a record's start belongs to the record before it.
    parts = (candidates(spark, path).join(reached, ["file", "chain"], "left")
             .withColumn("own", F.when(F.col("at") >= F.col("entry"), F.col("at")))
             .withColumn("record", F.last("own", ignorenulls=True).over(order)).where("record is not null"))
    whole = parts.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts")) \
        .select("file", F.col("record").alias("at"), F.concat_ws(MAGIC, F.col("parts.value")).alias("value")) \
        .withColumn("header", F.substring_index("value", END, 1))
    block = F.expr("substring(cast(value as binary), octet_length(header) + 5, length)")
    name = lambda field: F.regexp_extract(_field(field), r"^<urn:page:(.*)>$", 1).try_cast("bigint")
    return (whole.withColumn("length", _field("Content-Length").try_cast("int")).withColumn("block", block)
            .withColumn("http", F.octet_length(F.substring_index(F.col("block").cast("string"), END, 1)))
            .select("file", "at", _field("WARC-Type").alias("record_type"), name("WARC-Record-ID").alias("record_id"),
                    F.nullif(_field("WARC-Target-URI"), F.lit("")).alias("url"),
                    F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
                    name("WARC-Refers-To").alias("refers_to"), F.expr("substring(block, http + 5)").alias("payload")))


def contents(records: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of each record, revisits resolved.

    The digest of a response is computed from its payload, not taken from its header.
    """
    checkpoint_root(records.sparkSession)
    seen = records.select(
        F.col("record_id").alias("page_id"), F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("digest")).otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        "record_type", "refers_to").checkpoint(eager=True)
    full = seen.where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("full")).distinct()
    return seen.join(full, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("full", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
