"""Cell and counter table semantics on rows built here."""

from pyspark.sql import functions as F

from webtally.operators import cells, counters
from webtally.schemas import CELL, COUNTER, COUNTER_DELTA, COUNTER_KEY


def cell_rows(spark, rows):
    return spark.createDataFrame(rows, CELL)


def test_last_write_wins_and_other_cells_stay(spark):
    store = cell_rows(spark, [("test", "f", "f", "100", (0, 1)), ("test", "f", "g", "keep", (0, 2))])
    puts = cell_rows(spark, [("test", "f", "f", "200", (1, 0))])
    got = {(r["qualifier"], r["value"]) for r in cells.merge_cells(store, puts).collect()}
    assert got == {("f", "200"), ("g", "keep")}


def test_version_order_null_oldest_and_ties_by_bytes(spark):
    store = cell_rows(spark, [("r", "f", "a", "old", None), ("r", "f", "b", "x", (1, 1))])
    puts = cell_rows(spark, [("r", "f", "a", "x", (0, 9)), ("r", "f", "a", "y", (1, 0)), ("r", "f", "a", "z", (1, 1)),
                             ("r", "f", "b", "late", (0, 5)), ("r", "f", "b", "y", (1, 1)), ("r", "f", "b", "é", (1, 1))])
    got = {r["qualifier"]: r["value"] for r in cells.merge_cells(store, puts).collect()}
    assert got == {"a": "z", "b": "é"}


def test_counters_add_deltas_and_skip_lower_attempts(spark):
    store = spark.createDataFrame([("Counter", "a", 1)], COUNTER)
    deltas = spark.createDataFrame([("Counter", "a", 2, 0, 0), ("Counter", "a", 3, 0, 0), ("Counter", "a", -1, 0, 0),
                                    ("Counter", "b", 5, 1, 0), ("Counter", "b", 7, 1, 1), ("Counter", "b", 7, 1, 1),
                                    ("Counter", "partial", 9, 1, 0)],
                                   COUNTER_DELTA)
    merged = {r["qualifier"]: r["value"] for r in counters.apply_deltas(store, deltas).collect()}
    assert merged == {"a": 5, "b": 14, "partial": 0}
    keys = spark.createDataFrame([("Counter", "a"), ("Counter", "zz"), ("counter", "a"), ("Counter", None),
                                  ("Counter", "a")], COUNTER_KEY)
    got = {(r["row_key"], r["qualifier"]): (r["value"], r["found"]) for r in
           counters.lookup(keys, counters.apply_deltas(store, deltas)).collect()}
    assert got == {("Counter", "a"): (5, True), ("Counter", "zz"): (0, False), ("counter", "a"): (0, False)}


def test_collapse_counts_identical_rows(spark):
    deltas = spark.createDataFrame([("C", "a", 2, 0, 0), ("C", "a", 2, 0, 0), ("C", "a", -4, 0, 0)], COUNTER_DELTA)
    r = counters.collapse_deltas(deltas).collect()[0]
    assert (r["delta"], r["increments"]) == (0, 3)


def test_first_cell_per_row_in_byte_order(spark):
    t = cell_rows(spark, [("d", "info", "UV", "2", None), ("d", "info", "PV", "4", None), ("d", "c1", "z", "1", None)])
    r = cells.first_cell_per_row(t).collect()[0]
    assert (r["family"], r["qualifier"], r["value"]) == ("c1", "z", "1")


def test_summary_cells(spark):
    import datetime as dt
    days = spark.createDataFrame([(dt.date(2017, 9, 13), 4, 2)], "day date, pv long, uv long")
    got = sorted(tuple(r) for r in cells.summary_cells(days).collect())
    assert got == [("2017-09-13", "info", "PV", "4"), ("2017-09-13", "info", "UV", "2")]


def test_row_maps(spark):
    c = spark.createDataFrame([("Counter", "spark", 3), ("Counter", " spark", 1), ("d", "Hive", 2)], COUNTER)
    got = {r["row_key"]: r["counters"] for r in counters.row_maps(c).collect()}
    assert got == {"Counter": {"spark": 3, " spark": 1}, "d": {"Hive": 2}}


def test_latest_cell_ignores_row_order(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    m = spark.createDataFrame([("a", 0, 5, t0), ("b", 1, 2, t0), ("c", 0, 1, t0 - dt.timedelta(seconds=1))],
                              "value string, partition int, offset long, timestamp timestamp")
    r = cells.latest_cell(m.orderBy(F.rand(7)), "test", "f", "cid").collect()[0]
    assert (r["value"], r["partition"], r["offset"]) == ("b", 1, 2)
