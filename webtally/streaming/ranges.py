"""Rows of micro-batches laid out by short ranges of time.

A micro-batch that has to look again at what came in close to its own rows reads only
the ranges they fall in. Ranges that no batch touches any more are never read; delete
them by retention rules.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.sources.sinks import write_partitions

#: Length of a range: one hour, or 720 five-second batches.
RANGE_SECONDS = 3600


class RangeStore:
    """Rows under ``path``, in folders by range (its first second) and batch."""

    def __init__(self, path: str, seconds: int = RANGE_SECONDS):
        self.path, self.seconds = path, seconds

    def put(self, rows: DataFrame, second: Column, batch_id: int) -> DataFrame:
        """Store the rows of a batch in place of what it wrote before; returns all that their ranges hold by now.

        ``second`` is the time of a row in seconds since 1970. The result has the column ``batch_id`` too.
        """
        start = (F.floor(second / self.seconds) * self.seconds).cast("long")
        laid_out = (rows.withColumn("range_start", start).withColumn("batch_id", F.lit(batch_id).cast("long"))
                    .hint("rebalance", "range_start").persist())
        try:
            write_partitions(laid_out, self.path, ["range_start", "batch_id"])
            touched = [r[0] for r in laid_out.select("range_start").distinct().collect()]
        finally:
            laid_out.unpersist()
        if not touched:
            return laid_out.drop("range_start").limit(0)
        folders = [os.path.join(self.path, f"range_start={s}") for s in touched]
        schema = laid_out.schema
        return (rows.sparkSession.read.schema(schema).option("basePath", self.path).parquet(*folders)
                .where(F.col("batch_id") <= batch_id).drop("range_start"))
