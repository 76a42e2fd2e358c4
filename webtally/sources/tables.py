"""Reading the named input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``.

    The table may be a single Parquet file or a folder of files; new files are
    picked up as they appear. File streams need a declared schema.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        # A file stream watches a folder; select the one file by name.
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path) or ".")
    return reader.load(path)
