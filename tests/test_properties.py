"""Property checks against plain-Python statements of the same rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import envelopes
from webtally.functions import token_array
from webtally.operators import forum
from webtally.sources.topics import decode_messages


def java_split_tokens(line: str) -> list[str]:
    """Comma split that drops trailing empty tokens; an empty line is one empty token."""
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


token_text = st.text(alphabet=st.sampled_from(list("ab ,,Éé́ｓ😀\t")), max_size=30)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(token_text, min_size=1, max_size=200))
def test_token_array_matches_python_rule(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    got = [r[0] for r in df.select(token_array("v")).collect()]
    assert got == [java_split_tokens(v) for v in lines]


events = st.tuples(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(
        lambda d: d.replace(microsecond=0)),
    st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1),
    st.one_of(st.none(), st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1)),
    st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1),
    st.text(alphabet=st.sampled_from(list("SparkHive MLé")), min_size=1, max_size=8),
    st.sampled_from(["View", "Register", "view", " View"]),
)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(events, min_size=1, max_size=100))
def test_encode_then_parse_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "event_time timestamp_ntz, epoch_ms long, user_id long, page_id long, "
                                     "channel string, action string")
    lines = [r["value"] for r in forum.encode_forum_event(df).collect()]
    parsed = forum.parse_forum_events(decode_messages(envelopes(spark, lines, topic="forum-events")))
    back = sorted((tuple(r) for r in forum.accepted(parsed).select(
        "event_time", "epoch_ms", "user_id", "page_id", "channel", "action").collect()), key=repr)
    assert back == sorted(rows, key=repr)
