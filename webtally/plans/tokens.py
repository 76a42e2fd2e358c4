"""Jobs over the token line stream: lines, tokens and their counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from webtally.functions.columns import batch_of
from webtally.operators import cells
from webtally.operators import tokens as tok
from webtally.plans.common import TOKEN_LINE_TABLE, prepare, token_lines
from webtally.schemas import TEXT_LINE
from webtally.session import work_dir
from webtally.sources.lines import read_line_table
from webtally.streaming.runner import run_until_done

# Check SQL (DuckDB). TOKEN_CTE splits lines like Java's String.split(","):
# trailing empty tokens dropped, an empty line is one empty token.
TOKEN_CTE = r"""
lines AS (
  SELECT arrival, value, CAST(floor(epoch_us(arrival) / 5000000) AS BIGINT) AS batch_id,
         regexp_replace(value, ',+$', '') AS trimmed
  FROM token_lines
),
arr AS (
  SELECT *, CASE WHEN value = '' THEN [''] WHEN trimmed = '' THEN []::VARCHAR[]
                 ELSE string_split(trimmed, ',') END AS toks
  FROM lines
),
tokens AS (
  SELECT arrival, batch_id, unnest(toks) AS token, generate_subscripts(toks, 1) AS position FROM arr
)
"""

SOURCE_LINES_SQL = "SELECT arrival, value FROM token_lines"

TOKENIZE_SQL = "WITH" + TOKEN_CTE + "SELECT arrival, CAST(position AS INT) AS position, token FROM tokens"

TOKEN_COUNTS_SQL = "WITH" + TOKEN_CTE + """
SELECT batch_id, token, count(*)::BIGINT AS count FROM tokens GROUP BY ALL
"""

COUNTS_UPSERT_TALL_SQL = "WITH" + TOKEN_CTE + """,
per_batch AS (SELECT batch_id, token, count(*) AS n FROM tokens GROUP BY ALL)
SELECT token, arg_max(n, batch_id)::BIGINT AS replace_count, sum(n)::BIGINT AS accumulate_count,
       max(batch_id)::BIGINT AS last_batch
FROM per_batch GROUP BY token
"""

STREAM_TUMBLING_TOKENS_SQL = "WITH" + TOKEN_CTE + """
SELECT time_bucket(INTERVAL 10 SECOND, arrival, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 10 SECOND, arrival, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 10 SECOND AS window_end,
       token, count(*)::BIGINT AS count
FROM tokens GROUP BY ALL
"""

STREAM_SLIDING_TOKENS_SQL = "WITH" + TOKEN_CTE + """,
shifted AS (
  SELECT date_trunc('second', arrival) - to_seconds(k) AS window_start, token
  FROM tokens, range(3) r(k)
)
SELECT window_start, window_start + INTERVAL 3 SECOND AS window_end, token, count(*)::BIGINT AS count
FROM shifted GROUP BY ALL
"""


def source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines read as a stream, with their arrival time, unchanged (empty and repeated lines kept)."""
    prepare(spark)
    root = work_dir(spark, "lines")
    out = os.path.join(root, "lines")
    lines = read_line_table(spark, data_dir, TOKEN_LINE_TABLE, stream=True)
    run_until_done(lines.writeStream.format("parquet").option("checkpointLocation", os.path.join(root, "checkpoint"))
                   .trigger(availableNow=True).start(out))
    return spark.read.schema(TEXT_LINE).parquet(out)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with arrival and 1-based position."""
    return tok.tokenize(token_lines(spark, data_dir))


def _batch_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = token_lines(spark, data_dir).withColumn("batch_id", batch_of("arrival"))
    return tok.tokens_only(lines, keep=("batch_id",))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences per 5-second batch of arrival time."""
    return tok.token_counts(_batch_tokens(spark, data_dir))


def counts_upsert_tall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token: latest batch count (replace mode), total (accumulate mode) and last batch."""
    per_batch = tok.token_counts(_batch_tokens(spark, data_dir))
    return cells.replace_counts(per_batch, ["token"], "count")


def approx_top_tokens(spark: SparkSession, data_dir: str, support: float = 0.01,
                      error: float = 0.0005) -> DataFrame:
    """Frequent tokens from a sketch of bounded size per task.

    Every token with at least ``support`` of all tokens is reported; estimates
    are within ``error`` of all tokens of the true count, and nothing below
    ``support - 2 * error`` can be reported.
    """
    from webtally.operators.sketches import frequent_tokens

    return frequent_tokens(tok.tokens_only(token_lines(spark, data_dir)), support, error)
