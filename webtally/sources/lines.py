"""Line streams: text lines with their arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.schemas import TEXT_LINE
from webtally.sources.tables import read_table, read_table_stream


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, stamped with their arrival time."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", "true").load()
            .select(F.col("timestamp").alias("arrival"), "value"))


def read_text_lines(spark: SparkSession, path: str, *, stream: bool = False) -> DataFrame:
    """Newline-delimited text files; a line arrives with its file's modification time."""
    reader = spark.readStream if stream else spark.read
    df = reader.format("text").load(path)
    return df.select(F.col("_metadata.file_modification_time").alias("arrival"), "value")


def read_line_table(spark: SparkSession, data_dir: str, table: str, *, stream: bool = False,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines stored as a table of (arrival, value); lines are passed through unchanged."""
    df = (read_table_stream(spark, data_dir, table, TEXT_LINE, max_files_per_trigger)
          if stream else read_table(spark, data_dir, table))
    return df.select("arrival", "value")
