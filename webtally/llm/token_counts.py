"""Token counts of texts, from a cache of what was counted before.

A text is known by the digest of its content, a tokenizer by the digest of its file. The
cache is a Parquet table of (content digest, token count) with a folder for each tokenizer
digest. ``count`` looks up all texts, encodes each distinct text that the cache lacks once,
appends those counts, and joins the counts to the rows. A changed tokenizer file has a new
digest, so its counts never mix with older ones.

Defined results: a null text counts as an empty one, which has no tokens. Repeated rows all
get the count. Two runs that append the same text at once do no harm: the cache may hold a
digest twice. A run that fails while it appends leaves the cache as it was.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache as remember

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.llm import text as tx
from webtally.sources.sinks import read_written

#: Most digests of missing texts that are broadcast (about 100 bytes each).
MAX_BROADCAST = 200_000


@remember
def _counter(model: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts with the library that belongs to the tokenizer file."""
    if kind == "model":
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def content_digest(text: str = "text") -> Column:
    """SHA-256 of a text's UTF-8 bytes; null reads as empty. Nothing else is normalised, as it could change the count."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """(content, n_tokens) of every text counted with the tokenizer of digest ``version``."""
    rows = read_written(spark, f"{cache}/tokenizer={version}", "content binary, n_tokens bigint")
    return rows.dropDuplicates(["content"])


def missing_texts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(content, text) of each distinct text of ``docs`` that isn't ``known``.

    Copies are dropped before and after the shuffle. If few texts are missing, their digests
    go to the tasks and only these texts are shuffled.
    """
    texts = docs.select(content_digest().alias("content"), F.coalesce("text", F.lit("")).alias("text"))
    if known.isEmpty():
        return texts.dropDuplicates(["content"])
    missing = texts.select("content").distinct().join(known, "content", "left_anti").persist()
    if missing.count() <= MAX_BROADCAST:
        return texts.join(F.broadcast(missing), "content", "left_semi").dropDuplicates(["content"])
    return texts.dropDuplicates(["content"]).join(missing, "content", "left_semi")


def count(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``n_tokens`` bigint: the tokens of the whole ``text``.

    tokenizer: path of a ``.json`` file of the tokenizers library or a ``.model`` file of
    sentencepiece; no begin, end or other special tokens are added. cache: folder of the
    cache, shared by all executors; it is made when first needed. A column ``n_tokens`` of
    docs is replaced.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        model = f.read()
    version, kind = hashlib.sha256(model).hexdigest(), tokenizer.rsplit(".", 1)[-1]
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _counter(shared.value, kind)
        for batch, _, _ in tx.slices(batches):
            counts = tokens(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())],
                                             ["content", "n_tokens"])

    missing = missing_texts(docs, cached_counts(spark, cache, version))
    (missing.mapInArrow(run, "content binary, n_tokens bigint")
     .write.mode("append").parquet(f"{cache}/tokenizer={version}"))
    known = cached_counts(spark, cache, version).withColumnRenamed("content", "_content")
    rows = docs.withColumn("_content", content_digest()).drop("text", "n_tokens")
    return rows.join(known, "_content").drop("_content")
