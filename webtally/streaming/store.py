"""Results of micro-batches: one update per batch, folded from time to time.

A batch writes its rows under ``updates/era=E/batch_id=N`` and replaces them if it
runs again. ``fold_every`` batches make an era. The first batch of a new era folds
all rows before it into ``base/era=E``. Readers take the newest base and the updates
since, so they read the folded rows and at most ``fold_every`` updates however long
the stream has run. A base appears by the rename of one folder and has the totals of
the rows that it stands for. Older bases and the updates of folded eras are not read
again and may be deleted by the storage's retention rules.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.sources.sinks import read_written, write_partitions

#: Batches in an era (720 five-second batches are one hour).
DEFAULT_FOLD_EVERY = 720


class BatchStore:
    """Updates with the columns of ``schema`` (a DDL string), combined by ``fold``.

    ``fold`` takes rows and returns rows of the same columns; folding folded rows
    with newer ones must equal folding all of them. Keep ``fold_every`` the same for
    the life of a stream. Readers don't need it.
    """

    def __init__(self, path: str, schema: str, fold: Callable[[DataFrame], DataFrame],
                 fold_every: int = DEFAULT_FOLD_EVERY):
        self.updates = os.path.join(path, "updates")
        self.base = os.path.join(path, "base")
        self.schema, self.fold, self.fold_every = schema, fold, fold_every
        self.era = 0

    def newest_base(self, spark: SparkSession) -> int | None:
        return read_written(spark, self.base, f"{self.schema}, era bigint").agg(F.max("era")).first()[0]

    def rows(self, spark: SparkSession, before_era: int | None = None) -> DataFrame:
        """The newest base and the updates since, not yet folded together."""
        newest = self.newest_base(spark)
        if newest is None:
            updates = read_written(spark, self.updates, f"{self.schema}, era bigint, batch_id bigint")
            if before_era is not None:
                updates = updates.where(F.col("era") < before_era)
            return updates.drop("era", "batch_id")
        folded = spark.read.parquet(self.base).where(F.col("era") == newest).drop("era")
        updates = read_written(spark, os.path.join(self.updates, f"era={newest}"), f"{self.schema}, batch_id bigint")
        return folded.unionByName(updates.drop("batch_id"))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of batch ``batch_id`` in place of what it wrote before."""
        spark, era = rows.sparkSession, batch_id // self.fold_every
        if era > self.era:
            if (self.newest_base(spark) or 0) < era:
                before = self.fold(self.rows(spark, era))
                write_partitions(before.withColumn("era", F.lit(era).cast("long")), self.base, ["era"])
            self.era = era
        write_partitions(rows.withColumn("era", F.lit(era).cast("long"))
                         .withColumn("batch_id", F.lit(batch_id).cast("long")), self.updates, ["era", "batch_id"])

    def read(self, spark: SparkSession) -> DataFrame:
        """The current result."""
        return self.fold(self.rows(spark))
