"""The corpus operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)``. Results that hold texts, ids or other long
values are digested to fixed-size columns here; the operators return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.llm import (
    bpe, contamination, licenses, nearest, ngrams, quality, repeats, simhash, token_counts, warc, whitening,
)
from webtally.session import work_dir
from webtally.sources.tables import read_table


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sha256(column: str | Column) -> Column:
    return F.sha2(F.col(column) if isinstance(column, str) else column, 256)


def token_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for each document."""
    path = tokenizer or default_tokenizer()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, path).drop("text"), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        sha256(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
                        sha256("decoded").alias("decoded_sha256"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the benchmark items met."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.scan(docs, read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        sha256(F.concat_ws(",", "items")).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest doc_id of its near-duplicate group."""
    found = simhash.groups(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that repeat earlier text, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                               sha256("kept").alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labels outside fold 0."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.score(docs, quality.fit(docs, labels.where(quality.fold() != 0))).select(
        "doc_id", (quality.fold() == 0).alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives of all pages hold, written to the shared work folder and read back."""
    path = f"{work_dir(spark, 'archives')}/warc"
    warc.write(read_table(spark, data_dir, "pages"), path)
    return warc.contents(warc.read(spark, path))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a model of the documents outside fold 1."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = ngrams.learn(docs.where(quality.fold() != 1))
    return ngrams.score(docs, model).select(
        "doc_id", (quality.fold() == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licenses.scan(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest.search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, data_dir: str, components: int = 16) -> DataFrame:
    """Every vector, in steps of 1/64, on each of the main components, scaled to unit variance."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", whitening.to_integers("embedding", scale=64, offset=1_000_000).alias("x"))
    model = whitening.fit(vectors, components)
    shares = [] if model is None else [float(v / model.total_variance) for v in model.variances]
    return (whitening.transform(vectors, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model and model.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(F.lit(shares).cast("array<double>"), F.col("at")).alias("explained"),
                    F.lit(model and model.identity_error).cast("double").alias("identity_error")))


def token_numbers(spark: SparkSession, data_dir: str, tokenizer: str | None = None,
                  cache: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens.

    ``cache`` is the folder that keeps counts from run to run; by default each run starts a new one.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts.count(docs, path, cache or work_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
