"""Column expressions on small rows built here, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from webtally.functions import (
    batch_of, counter_hex_to_long, counter_text_to_long, decimal_long, field_at, leading_field,
    long_to_counter_hex, offset_seconds, parse_day, parse_event_time, parse_log_time, split_key,
    token_array, utc_offset_text,
)


def one_col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_token_array_follows_java_split(spark):
    lines = ["a,b,a", "", ",,", ",a", "a, b", "a,,b,,", "b,,b,", "x"]
    got = one_col(spark, lines, token_array("v"))
    assert got == [["a", "b", "a"], [""], [], ["", "a"], ["a", " b"], ["a", "", "b"], ["b", "", "b"], ["x"]]


def test_token_array_keeps_case_width_and_accents(spark):
    lines = ["Spark,SPARK,ｓｐａｒｋ", "café,café"]
    got = one_col(spark, lines, token_array("v"))
    assert got == [["Spark", "SPARK", "ｓｐａｒｋ"], ["café", "café"]]


def test_parse_log_time_rules(spark):
    values = ["13/Sep/2017:07:04:59 +0800", "5/Mar/2026:10:41:14 +0800", "05/March/2026:10:41:14 +0800",
              "31/Feb/2026:10:00:00 +0800", "bad-time +0800", "-", "13/sep/2017:07:04:59 +0800",
              "13/Sep/2017:24:00:00 +0800", "13/Sep/2017:07:04:59", None]
    got = one_col(spark, values, parse_log_time("v"))
    assert got == [dt.datetime(2017, 9, 13, 7, 4, 59), dt.datetime(2026, 3, 5, 10, 41, 14), None, None,
                   None, None, None, None, dt.datetime(2017, 9, 13, 7, 4, 59), None]


def test_utc_offset_and_seconds(spark):
    values = ["13/Sep/2017:07:04:59 +0800", "13/Sep/2017:07:04:59", "x -0130", "x +08"]
    assert one_col(spark, values, utc_offset_text("v")) == ["+0800", None, "-0130", "+08"]
    assert one_col(spark, values, offset_seconds(utc_offset_text("v"))) == [28800, None, -5400, None]


def test_parse_event_time_and_day(spark):
    values = ["2017-09-21 08:42:49", "2026-03-32 10:00:00", "2026-3-01 10:00:00", "2026-03-01", None]
    assert one_col(spark, values, parse_event_time("v")) == [dt.datetime(2017, 9, 21, 8, 42, 49), None, None,
                                                             None, None]
    assert one_col(spark, values, parse_day("v")) == [None, None, None, dt.date(2026, 3, 1), None]


def test_fields_and_leading_field(spark):
    values = ["a\tb\tc", "", "\tx", "no tab", None]
    assert one_col(spark, values, field_at("v", 1, "\t")) == ["b", None, "x", None, None]
    assert one_col(spark, values, leading_field("v")) == ["a", "", "", "no tab", None]


def test_split_key(spark):
    values = ["2017-09-13+192.0.2.1", "2026-03-01 14:00:00_Hive", "Counter", "a_b+c", "+x", ""]
    assert one_col(spark, values, split_key("v")) == ["2017-09-13", "2026-03-01 14:00:00", "Counter", "a", "", ""]


def test_counter_codec(spark):
    values = ["300", "12", "-1", "0", "abc", "1234567890123456789", "9223372036854775807"]
    n = counter_text_to_long("v")
    got = one_col(spark, values, F.struct(n, long_to_counter_hex(n), counter_hex_to_long(long_to_counter_hex(n))))
    assert got[0] == (300, "000000000000012C", 300)
    assert got[1] == (12, "000000000000000C", 12)
    assert got[2] == (-1, "FFFFFFFFFFFFFFFF", -1)
    assert got[3] == (0, "0000000000000000", 0)
    assert got[4] == (None, None, None)
    assert got[5] == (None, None, None)
    assert got[6] == (None, None, None)


def test_decimal_long_bounds(spark):
    values = ["9223372036854775807", "9223372036854775808", "-5", "+5", "", "1e3", "007"]
    assert one_col(spark, values, decimal_long("v")) == [9223372036854775807, None, -5, None, None, None, 7]


def test_batch_of_is_floor_of_five_seconds(spark):
    rows = [(dt.datetime(1970, 1, 1, 0, 0, 4, 999999, tzinfo=dt.timezone.utc),),
            (dt.datetime(1970, 1, 1, 0, 0, 5, tzinfo=dt.timezone.utc),),
            (dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    assert [r[0] for r in df.select(batch_of("ts")).collect()] == [0, 1, -1]
