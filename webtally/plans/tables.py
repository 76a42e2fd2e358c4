"""Jobs over the keyed result tables: cells and running counters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.functions.codec import counter_hex_to_long, counter_text_to_long, long_to_counter_hex
from webtally.functions.columns import format_day, parse_day, split_key as split_key_col
from webtally.operators import cells, counters
from webtally.operators.stored_cells import read_cells, read_rows, update_cells
from webtally.operators.stored_counters import add_deltas, create_counters, read_counters
from webtally.plans.common import prepare, report_days
from webtally.session import work_dir
from webtally.sources.sinks import write_table
from webtally.sources.tables import read_table

#: Rows fetched by the row lookup when no keys are given.
DEFAULT_ROW_KEYS = ["Counter", "test", "2026-03-13", "no-such-row"]

# ---------------------------------------------------------------------------
# Check SQL (DuckDB)
# ---------------------------------------------------------------------------
MERGED_CELLS_CTE = r"""
cand AS (
  SELECT row_key, family, qualifier, value, version FROM cell_store
  UNION ALL SELECT row_key, family, qualifier, value, version FROM cell_puts
),
merged AS (
  SELECT row_key, family, qualifier,
    arg_max(value, (version IS NOT NULL, coalesce(version.batch_id, -9223372036854775808), coalesce(version."offset", -9223372036854775808), encode(value))) AS value,
    arg_max(version, (version IS NOT NULL, coalesce(version.batch_id, -9223372036854775808), coalesce(version."offset", -9223372036854775808), encode(value))) AS version
  FROM cand GROUP BY row_key, family, qualifier
)
"""

CELL_MERGE_SQL = "WITH" + MERGED_CELLS_CTE + "SELECT * FROM merged"

CELL_TABLE_UPDATE_SQL = CELL_MERGE_SQL

SUMMARY_ROWS_FOR_DAYS_SQL = "WITH" + MERGED_CELLS_CTE + """
SELECT * FROM merged WHERE row_key IN (SELECT strftime(day, '%Y-%m-%d') FROM report_days)
"""

ROW_GET_SQL = """
SELECT row_key, family, qualifier, value, version FROM cell_store
WHERE row_key IN ('Counter', 'test', '2026-03-13', 'no-such-row')
"""

CELL_TABLE_LOOKUP_SQL = "WITH" + MERGED_CELLS_CTE + """
SELECT * FROM merged WHERE row_key IN ('Counter', 'test', '2026-03-13', 'no-such-row')
"""

SCAN_FIRST_CELL_SQL = """
SELECT row_key, arg_min(family, (encode(family), encode(qualifier))) AS family,
       arg_min(qualifier, (encode(family), encode(qualifier))) AS qualifier,
       arg_min(value, (encode(family), encode(qualifier))) AS value
FROM cell_store GROUP BY row_key
"""

SPLIT_KEY_SQL = """
WITH k AS (SELECT DISTINCT row_key FROM cell_store),
p AS (SELECT row_key, regexp_extract(row_key, '^([^+_]*)', 1) AS day_part FROM k)
SELECT row_key, day_part,
  coalesce(regexp_full_match(day_part, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(day_part, '%Y-%m-%d') IS NOT NULL, false) AS is_day
FROM p
"""

CELL_VALUE_CODEC_SQL = """
WITH n AS (
  SELECT row_key, family, qualifier, CAST(value AS BIGINT) AS number FROM cell_store
  WHERE regexp_full_match(value, '-?[0-9]{1,18}')
)
SELECT row_key, family, qualifier, number, upper(lpad(to_hex(number), 16, '0')) AS encoded, number AS decoded FROM n
"""

COUNTED_CTE = r"""
last AS (SELECT batch_id, max(attempt) AS attempt FROM counter_deltas GROUP BY batch_id),
counted AS (SELECT d.* FROM counter_deltas d JOIN last USING (batch_id, attempt)),
merged AS (
  SELECT row_key, qualifier, sum(value)::BIGINT AS value FROM (
    SELECT row_key, qualifier, value FROM counter_store
    UNION ALL SELECT row_key, qualifier, delta FROM counted
    UNION ALL SELECT row_key, qualifier, 0 FROM counter_deltas) GROUP BY row_key, qualifier
)
"""

COLLAPSE_COUNTER_DELTAS_SQL = "WITH" + COUNTED_CTE + """
SELECT batch_id, row_key, qualifier, sum(delta)::BIGINT AS delta, count(*)::BIGINT AS increments
FROM counted GROUP BY ALL
"""

COUNTER_MERGE_SQL = "WITH" + COUNTED_CTE + "SELECT * FROM merged"

COUNTER_LOOKUP_SQL = """
WITH req AS (SELECT DISTINCT row_key, qualifier FROM counter_keys WHERE qualifier IS NOT NULL)
SELECT r.row_key, r.qualifier, coalesce(s.value, 0)::BIGINT AS value, s.value IS NOT NULL AS found
FROM req r LEFT JOIN counter_store s ON r.row_key = s.row_key AND r.qualifier = s.qualifier
"""

COUNTER_REPORT_SQL = "WITH" + COUNTED_CTE + """,
req AS (SELECT DISTINCT row_key, qualifier FROM counter_keys WHERE qualifier IS NOT NULL)
SELECT r.row_key, r.qualifier, coalesce(m.value, 0)::BIGINT AS value, m.value IS NOT NULL AS known
FROM req r LEFT JOIN merged m ON r.row_key = m.row_key AND r.qualifier = m.qualifier
"""

COUNTER_TABLE_UPDATE_SQL = COUNTER_MERGE_SQL

COUNTER_ROW_MAP_SQL = """
SELECT row_key, map_from_entries(list(struct_pack(k := qualifier, v := value))) AS counters
FROM counter_store GROUP BY row_key
"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


def cell_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the written cells into the cell table; the merged table is written out."""
    merged = cells.merge_cells(_table(spark, data_dir, "cell_store"), _table(spark, data_dir, "cell_puts"))
    out = work_dir(spark, "cells-merged")
    write_table(merged, out)
    return spark.read.parquet(out)


def cell_table_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the written cells into a stored cell table in place; only the buckets they fall in are rewritten."""
    return read_cells(spark, _updated_table(spark, data_dir))


def cell_table_lookup(spark: SparkSession, data_dir: str, row_keys: list[str] | None = None) -> DataFrame:
    """Cells of the given rows from a stored, updated cell table, reading only the parts of files that may hold them."""
    return read_rows(spark, _updated_table(spark, data_dir), DEFAULT_ROW_KEYS if row_keys is None else row_keys)


def _updated_table(spark: SparkSession, data_dir: str) -> str:
    path = os.path.join(work_dir(spark, "stored-cells"), "table")
    update_cells(_table(spark, data_dir, "cell_store"), path)
    update_cells(_table(spark, data_dir, "cell_puts"), path)
    return path


def summary_rows_for_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged cells of the rows named by requested days (``yyyy-MM-dd``)."""
    merged = cells.merge_cells(_table(spark, data_dir, "cell_store"), _table(spark, data_dir, "cell_puts"))
    keys = report_days(spark, data_dir).select(format_day("day").alias("row_key"))
    return cells.get_rows(merged, keys)


def row_get(spark: SparkSession, data_dir: str, row_keys: list[str] | None = None) -> DataFrame:
    """All cells of the given rows, unchanged."""
    keys = row_keys if row_keys is not None else DEFAULT_ROW_KEYS
    return _table(spark, data_dir, "cell_store").where(F.col("row_key").isin(keys)).select(*cells.CELL_COLUMNS)


def scan_first_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's first cell in (family, qualifier) byte order."""
    return cells.first_cell_per_row(_table(spark, data_dir, "cell_store"))


def split_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading day part of every composite row key, and whether it is a real date."""
    keys = _table(spark, data_dir, "cell_store").select("row_key").distinct()
    part = split_key_col("row_key")
    return keys.select("row_key", part.alias("day_part"),
                       parse_day(part).isNotNull().alias("is_day"))


def cell_value_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decimal counter cells converted to the 8-byte counter encoding and back."""
    n = counter_text_to_long("value")
    t = _table(spark, data_dir, "cell_store").select("row_key", "family", "qualifier", n.alias("number"))
    enc = t.where(F.col("number").isNotNull()).withColumn("encoded", long_to_counter_hex("number"))
    return enc.withColumn("decoded", counter_hex_to_long("encoded"))


def table_create(spark: SparkSession, data_dir: str, name: str = "webtally_cells",
                 families: tuple[str, ...] = ("timeIp", "info", "c1", "f")) -> DataFrame:
    """Create the cell table with its column families and load the stored cells into
    it, unless it exists; return its contents per family.

    An existing table keeps its rows.
    """
    if spark.catalog.tableExists(name):
        return spark.table(name).groupBy("family").agg(F.count(F.lit(1)).alias("cells"))
    location = os.path.join(work_dir(spark, "cell-table"), name)
    cells.create_cell_table(spark, name, families, location)
    store = _table(spark, data_dir, "cell_store").select("row_key", "qualifier", "value", "version", "family")
    store.write.mode("overwrite").insertInto(name)
    return spark.table(name).groupBy("family").agg(F.count(F.lit(1)).alias("cells"))


def collapse_counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """One delta per (batch, counter) over the counted attempt of each batch."""
    return counters.collapse_deltas(_table(spark, data_dir, "counter_deltas"))


def counter_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored counters plus the counted deltas, written as the merged counter table."""
    merged = counters.apply_deltas(_table(spark, data_dir, "counter_store"),
                                   _table(spark, data_dir, "counter_deltas"))
    out = work_dir(spark, "counters-merged")
    write_table(merged, out)
    return spark.read.parquet(out)


def counter_table_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the counted deltas to a stored counter table in place; a batch that comes again changes nothing."""
    path = os.path.join(work_dir(spark, "stored-counters"), "table")
    create_counters(_table(spark, data_dir, "counter_store"), path)
    add_deltas(_table(spark, data_dir, "counter_deltas"), path)
    return read_counters(spark, path)


def counter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested counters from the stored table; unknown keys read 0."""
    return counters.lookup(_table(spark, data_dir, "counter_keys"), _table(spark, data_dir, "counter_store"))


def counter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested counters after applying all counted increments."""
    merged = counters.apply_deltas(_table(spark, data_dir, "counter_store"),
                                   _table(spark, data_dir, "counter_deltas"))
    return counters.lookup(_table(spark, data_dir, "counter_keys"), merged, found_name="known")


def counter_row_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counter row as a map of qualifier to value."""
    return counters.row_maps(_table(spark, data_dir, "counter_store"))
