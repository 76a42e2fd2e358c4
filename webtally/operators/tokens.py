"""Token streams: splitting lines into tokens and counting them per bucket or window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.functions.tokens import token_array


def tokenize(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("arrival",)) -> DataFrame:
    """One row per token occurrence with its 1-based position in the line."""
    return lines.select(*keep, F.posexplode(token_array(value_col)).alias("pos", "token")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("position"), "token")


def tokens_only(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence (no position)."""
    return lines.select(*keep, F.explode(token_array(value_col)).alias("token"))


def token_counts(tokens: DataFrame, keys: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Occurrences of each token per key (partial-aggregated before the shuffle)."""
    return tokens.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("count"))
