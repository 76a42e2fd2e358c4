"""Counters change in place, once for each batch, whatever comes again or fails. All rows are made up here."""

import random

import pytest

from test_batch_store import bucket_files
from webtally.operators.stored_counters import add_deltas, create_counters, read_counters


def deltas(spark, rows):
    return spark.createDataFrame(rows, "batch_id bigint, attempt int, row_key string, qualifier string, delta bigint")


def table(spark, path):
    rows = read_counters(spark, path).collect()
    assert len({(r.row_key, r.qualifier) for r in rows}) == len(rows)
    return {r.qualifier: r.value for r in rows}


@pytest.fixture
def path(spark, tmp_path):
    path = str(tmp_path / "counters")
    create_counters(spark.createDataFrame([("r", q, 10) for q in "abcdef"], "row_key string, qualifier string, value bigint"),
                    path, buckets=16)
    return path


def test_a_repeated_batch_changes_nothing(spark, path):
    batch = deltas(spark, [(5, 0, "r", "a", 1), (5, 0, "r", "a", 1), (5, 0, "r", "new", 3)])
    before = bucket_files(path, "totals")
    touched = add_deltas(batch, path)
    after = bucket_files(path, "totals")
    assert {b for b in after if after[b] != before.get(b)} == set(touched) and 1 <= len(touched) <= 2
    assert table(spark, path) == {"a": 12, "new": 3, **{q: 10 for q in "bcdef"}}
    assert add_deltas(batch, path) == [] and bucket_files(path, "totals") == after
    assert table(spark, path)["a"] == 12


def test_attempts_in_any_order_and_cut(spark, path):
    first, second = [(1, 0, "r", "a", 5), (1, 0, "r", "gone", 7)], [(1, 1, "r", "a", 6), (1, 1, "r", "b", 1)]
    other = [(2001, 3, "r", "a", 100), (2001, 3, "r", "c", -10)]
    want = {"a": 116, "b": 11, "c": 0, "d": 10, "e": 10, "f": 10, "gone": 0}
    rnd = random.Random(4)
    for part in [first, second, first, other, second]:
        rnd.shuffle(part)
        add_deltas(deltas(spark, part), path)
    assert table(spark, path) == want
    add_deltas(deltas(spark, first + second + other), path)
    assert table(spark, path) == want


def test_no_deltas(spark, path):
    assert add_deltas(deltas(spark, []), path) == []
    assert len(table(spark, path)) == 6
