"""Keyed result tables held as long-form cells: (row_key, family, qualifier, value, version).

Cell tables replace a wide-column store. Writes are rows; the current table is
resolved from the stored rows and the new writes by keeping, per cell, the row
with the greatest version. Resolution is a single grouped aggregate with
``max_by``, so it is partial-aggregated before the shuffle and a hot row key
does not concentrate raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.functions.columns import compose_key, format_day

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]

#: Stands for a missing part of a version.
OLDEST = -(1 << 63)


def version_order(version: str | Column = "version") -> Column:
    """Sort key of a version: NULL is older than any version, and a NULL part older than any number."""
    v = F.col(version) if isinstance(version, str) else version
    return F.struct(v.isNotNull().alias("known"),
                    F.coalesce(v["batch_id"], F.lit(OLDEST)).alias("batch_id"),
                    F.coalesce(v["offset"], F.lit(OLDEST)).alias("offset"))


def merge_cells(store: DataFrame, puts: DataFrame) -> DataFrame:
    """Upsert ``puts`` into ``store``: per cell the greatest version wins.

    Ties on version go to the greatest value in UTF-8 byte order, so the result
    does not depend on row order. Cells without puts keep their stored row, and
    late puts (older versions) do not replace newer values.
    """
    both = store.select(*CELL_COLUMNS).unionByName(puts.select(*CELL_COLUMNS))
    order = F.struct(version_order("version").alias("v"), F.col("value").cast("binary").alias("b"))
    winner = F.max_by(F.struct("value", "version"), order)
    return (both.groupBy(*CELL_KEY).agg(winner.alias("w"))
            .select(*CELL_KEY, F.col("w.value").alias("value"), F.col("w.version").alias("version")))


def latest_cell(messages: DataFrame, row_key: str, family: str, qualifier: str,
                order: Sequence[str] = ("timestamp", "partition", "offset"),
                group: Sequence[str] = ()) -> DataFrame:
    """Write every message to one cell (per group) and keep the latest by ``order``.

    Exact replays carry the same order key and value, so they do not matter.
    """
    key = F.struct(*[F.col(c) for c in order])
    picked = F.max_by(F.struct("value", "partition", "offset"), key)
    out = messages.groupBy(*group).agg(picked.alias("w"))
    return out.select(*group, F.lit(row_key).alias("row_key"), F.lit(family).alias("family"),
                      F.lit(qualifier).alias("qualifier"), F.col("w.value").alias("value"),
                      F.col("w.partition").alias("partition"), F.col("w.offset").alias("offset"))


def get_rows(table: DataFrame, row_keys: DataFrame) -> DataFrame:
    """All cells of the requested rows (a semi join; repeated requests give one copy)."""
    return table.join(row_keys.select("row_key").distinct(), "row_key", "left_semi")


def first_cell_per_row(table: DataFrame) -> DataFrame:
    """Each row's first cell by (family, qualifier) in UTF-8 byte order."""
    order = F.struct(F.col("family").cast("binary"), F.col("qualifier").cast("binary"))
    w = F.min_by(F.struct("family", "qualifier", "value"), order)
    return (table.groupBy("row_key").agg(w.alias("c"))
            .select("row_key", "c.family", "c.qualifier", "c.value"))


def replace_counts(per_batch: DataFrame, keys: Sequence[str], count_col: str,
                   batch_col: str = "batch_id") -> DataFrame:
    """Per key: the count of its latest batch (replace mode), the total (accumulate
    mode) and that batch number. Batches without the key leave it unchanged."""
    return (per_batch.groupBy(*keys)
            .agg(F.max_by(F.col(count_col), F.col(batch_col)).cast("long").alias("replace_count"),
                 F.sum(count_col).cast("long").alias("accumulate_count"),
                 F.max(batch_col).alias("last_batch")))


def detail_cells(detail: DataFrame) -> DataFrame:
    """Visitor detail as cells: row ``yyyy-MM-dd+agent``, family ``timeIp``, decimal hits."""
    key = compose_key(format_day("day"), "agent_ip")
    return detail.select(key.alias("row_key"), F.lit("timeIp").alias("family"),
                         key.alias("qualifier"), F.col("hits").cast("string").alias("value"))


def summary_cells(days: DataFrame) -> DataFrame:
    """Daily (day, pv, uv) as two independent cells per day row: ``info:PV`` and ``info:UV``."""
    row = format_day("day")
    return days.select(row.alias("row_key"), F.lit("info").alias("family"),
                       F.explode(F.array(
                           F.struct(F.lit("PV").alias("q"), F.col("pv").cast("string").alias("v")),
                           F.struct(F.lit("UV").alias("q"), F.col("uv").cast("string").alias("v")))).alias("c")
                       ).select("row_key", "family", F.col("c.q").alias("qualifier"), F.col("c.v").alias("value"))


def create_cell_table(spark: SparkSession, name: str, families: Sequence[str], location: str) -> DataFrame:
    """Create a cell table with its column families unless it already exists.

    The table is a Parquet table partitioned by family; an existing table is
    left alone. The families are recorded as a table property. Returns the
    catalog's description of the table.
    """
    fams = ",".join(families)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (row_key STRING, qualifier STRING, value STRING, "
        f"version STRUCT<batch_id: BIGINT, offset: BIGINT>, family STRING) USING parquet "
        f"PARTITIONED BY (family) LOCATION '{location}' TBLPROPERTIES ('families' = '{fams}')"
    )
    return spark.sql(f"SHOW TBLPROPERTIES {name}")
