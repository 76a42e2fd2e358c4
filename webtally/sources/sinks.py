"""Outputs: topic publishing, previews, idempotent partition writes, fan-out.

Every write that a micro-batch makes replaces whole partitions (dynamic
partition overwrite), so re-running a batch after a crash rewrites the same
partitions instead of appending a second copy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: An output of a micro-batch: called with the batch frame and its id.
BatchOutput = Callable[[DataFrame, int], None]


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write (or replace) a whole table."""
    df.write.mode("overwrite").format(fmt).save(path)


def to_topic_envelopes(values: DataFrame, topic: str, value_col: str = "value",
                       extra: Sequence[str] = ()) -> DataFrame:
    """Unkeyed messages ready to publish: key NULL, value as UTF-8 bytes."""
    return values.select(F.lit(None).cast("binary").alias("key"),
                         F.col(value_col).cast("binary").alias("value"),
                         F.lit(topic).alias("topic"), *extra)


def publish_to_topic(messages: DataFrame, topic: str, *, path: str | None = None,
                     bootstrap_servers: str | None = None) -> None:
    """Publish envelope rows to a Kafka topic, or to a Parquet folder standing in for it."""
    if bootstrap_servers:
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
    elif path:
        messages.write.mode("append").parquet(path)
    else:
        raise ValueError("give a Kafka bootstrap address or an output path")


def first_rows_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (a per-batch preview).

    ``row_number`` with a rank filter is planned with a group limit applied
    before the shuffle, so a huge group costs no more than ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def console_preview(stream: DataFrame, rows: int = 10, trigger: str | None = None, checkpoint: str | None = None):
    """Print the first rows of every micro-batch, as a monitoring sink."""
    writer = stream.writeStream.format("console").option("numRows", rows).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def fan_out(outputs: Sequence[BatchOutput]) -> BatchOutput:
    """One ``foreachBatch`` handler that feeds several outputs from one computed batch.

    The batch is persisted once so every output reads the same rows without
    recomputing the source; each output must be idempotent per batch id.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        if batch.isEmpty():
            batch.unpersist()
            return
        try:
            for output in outputs:
                output(batch, batch_id)
        finally:
            batch.unpersist()
    return handle


def batch_partition_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                           partition_by: Sequence[str] = ("batch_id",)) -> BatchOutput:
    """An output that writes ``transform(batch)`` under ``batch_id=<id>`` (replace on re-run)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out = out.withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_partitions(out, path, partition_by)
    return write


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by these sinks; a table never written (no batch had
    rows yet) reads as empty with ``schema`` (a DDL string)."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
