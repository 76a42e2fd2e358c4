"""Approximate distinct counts and frequent items with bounded memory.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each group keeps
a fixed-size sketch, sketches of different batches or files merge with
``hll_union_agg``, and the estimate does not depend on how the input was split.
Frequent tokens use Spark's sketch of frequent items.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default HLL size: 2^14 registers, about 0.8% relative standard error.
DEFAULT_LG_K = 14


def distinct_sketches(df: DataFrame, keys: list[str], value: str, lg_config_k: int = DEFAULT_LG_K,
                      count_name: str = "n") -> DataFrame:
    """One HLL sketch of ``value`` and an exact row count per group."""
    return df.groupBy(*keys).agg(F.hll_sketch_agg(F.col(value), lg_config_k).alias("sketch"),
                                 F.count(F.lit(1)).alias(count_name))


def merge_sketches(sketches: DataFrame, keys: list[str], count_name: str = "n") -> DataFrame:
    """Union sketches per group; adds ``estimate`` and the summed count."""
    return (sketches.groupBy(*keys)
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias("estimate"),
                 F.sum(count_name).cast("long").alias(count_name)))


def daily_uv_estimate(lines: DataFrame, lg_config_k: int = DEFAULT_LG_K, by_batch: bool = False) -> DataFrame:
    """Exact PV and estimated UV per day.

    The sketch aggregate is partial: every task builds one sketch per day and
    the shuffle carries only those sketches, which are then unioned. With
    ``by_batch`` the sketches are first kept per (batch, day), the form a stream
    stores batch by batch, and unioned per day; the union does not depend on the
    split.
    """
    if not by_batch:
        return (lines.groupBy("day")
                .agg(F.count(F.lit(1)).alias("pv"),
                     F.hll_sketch_estimate(F.hll_sketch_agg(F.col("agent_ip"), lg_config_k))
                     .cast("double").alias("uv_estimate")))
    per_batch = distinct_sketches(lines, ["batch_id", "day"], "agent_ip", lg_config_k, "pv")
    merged = merge_sketches(per_batch, ["day"], "pv")
    return merged.select("day", "pv", F.col("estimate").alias("uv_estimate"))


def frequent_tokens(tokens: DataFrame, support: float, error: float) -> DataFrame:
    """Tokens whose share of all tokens may reach ``support``, with estimated counts.

    Each task keeps a sketch of the most frequent tokens, and only sketches are shuffled.
    With ``4 / error`` tracked tokens an estimate is within ``error`` of all tokens of the
    true count. A token is reported when its estimate is at least ``support - error`` of all
    tokens, so every token at ``support`` or above is reported.
    """
    tracked, most = math.ceil(4 / error), math.ceil(1 / (support - 2 * error)) + 1
    found = tokens.agg(F.expr(f"approx_top_k(token, {most}, {tracked})").alias("top"), F.count("token").alias("total"))
    return (found.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * (support - error))
            .select(F.col("item").alias("token"), F.col("count").cast("double").alias("est_count")))
