"""Stored daily figures checked against the traffic itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.functions.columns import format_day, parse_day


def check_summary(daily: DataFrame, cells: DataFrame) -> DataFrame:
    """Two rows, ``PV`` and ``UV``, for each day with traffic or a stored figure.

    ``daily`` has (day, pv, uv); stored figures are the cells ``info:PV`` and ``info:UV`` of
    rows named by a real date. A figure is correct if its text is exactly the actual number.
    """
    def stored(metric):
        return F.max(F.when(F.col("qualifier") == metric, F.struct("value", "version")))

    figures = (cells.where((F.col("family") == "info") & F.col("qualifier").isin("PV", "UV"))
               .withColumn("day", parse_day("row_key")).where(F.col("day").isNotNull())
               .groupBy("day").agg(stored("PV").alias("stored_pv"), stored("UV").alias("stored_uv")))

    def row(metric, actual, cell):
        return F.struct(F.lit(metric).alias("metric"), F.col(f"{cell}.value").alias("stored"),
                        F.coalesce(actual, F.lit(0).cast("long")).alias("actual"),
                        F.col(f"{cell}.version").alias("version"))

    both = daily.join(figures, "day", "full_outer")
    rows = both.select("day", F.inline(F.array(row("PV", F.col("pv"), "stored_pv"), row("UV", F.col("uv"), "stored_uv"))))
    return rows.withColumn("correct", F.coalesce(F.col("stored") == F.col("actual").cast("string"), F.lit(False)))


def corrections(checked: DataFrame) -> DataFrame:
    """A cell with the actual figure for each row that is not correct, newer than the stored one."""
    newer = F.struct((F.coalesce("version.batch_id", F.lit(0)) + 1).cast("long").alias("batch_id"),
                     F.lit(0).cast("long").alias("offset"))
    return checked.where(~F.col("correct")).select(
        format_day("day").alias("row_key"), F.lit("info").alias("family"), F.col("metric").alias("qualifier"),
        F.col("actual").cast("string").alias("value"), newer.alias("version"))
