"""From raw documents to token ids: the stages that make a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the
columns of ``documents``; the last one returns token ids. ``run`` writes every stage's
result as Parquet to the shared work folder and reads it back, so a later stage never
repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.llm import bpe, contamination, quality, repeats, simhash
from webtally.llm.queries import default_tokenizer
from webtally.session import work_dir
from webtally.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.keep_good(docs, labels)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes passages out of the texts that an earlier document has already."""
    return repeats.trim_texts(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that hold passages of the benchmark."""
    return contamination.remove_documents(docs, read_table(spark, data_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text."""
    coded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), default_tokenizer())
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_documents),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``data_dir``."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
