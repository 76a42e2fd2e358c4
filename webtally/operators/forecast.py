"""Next-day forecasts of daily traffic from its own history.

For every day the forecast of the following day is a least-squares linear
trend over the trailing ``window`` days (a flat mean when only one day is
known), clipped at zero. The daily series has one row per calendar day, so the
ordered window runs over a small, bounded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_calendar(daily: DataFrame, value_cols: list[str]) -> DataFrame:
    """Every day between the first and last day of ``daily``, zeros where missing."""
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    out = days.join(daily, "day", "left")
    for c in value_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return out


def linear_trend_forecast(daily: DataFrame, value_cols: list[str], window: int = 7) -> DataFrame:
    """Per target day: the forecast of each value from the ``window`` days before it."""
    w = Window.orderBy("x").rowsBetween(-(window - 1), 0)
    s = fill_calendar(daily, value_cols).withColumn("x", F.unix_date("day").cast("double"))
    cols = [F.count(F.lit(1)).over(w).alias("n"), F.sum("x").over(w).alias("sx"),
            F.sum(F.col("x") * F.col("x")).over(w).alias("sxx")]
    for c in value_cols:
        cols += [F.sum(c).over(w).alias(f"sy_{c}"), F.sum(F.col("x") * F.col(c)).over(w).alias(f"sxy_{c}")]
    stats = s.select("day", "x", *cols)
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    out = [F.date_add("day", 1).alias("day"), F.col("n").alias("history_days")]
    for c in value_cols:
        slope = F.when(denom != 0, (F.col("n") * F.col(f"sxy_{c}") - F.col("sx") * F.col(f"sy_{c}")) / denom) \
            .otherwise(F.lit(0.0))
        intercept = (F.col(f"sy_{c}") - slope * F.col("sx")) / F.col("n")
        pred = intercept + slope * (F.col("x") + 1.0)
        out.append(F.greatest(pred, F.lit(0.0)).alias(f"{c}_forecast"))
    return stats.select(*out)
