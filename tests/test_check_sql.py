"""Every job that has check SQL beside it agrees with that SQL.

A job ``name`` in a plan module is compared with the constant ``NAME_SQL`` of
the same module, run in DuckDB over the same tables. The odd tables carry
NULL messages, repeated deliveries and repeated keys.
"""

import os

import pytest

from oracle import assert_same, duck
from webtally.plans import access, analytics, fields, forum, streams, tables, tokens

MODULES = [access, forum, tokens, tables, analytics, streams, fields]


def pairs():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if not attr.endswith("_SQL") or attr.endswith("_CTE_SQL"):
                continue
            fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
            if callable(fn) and fn.__module__ == mod.__name__:
                out.append((fn.__name__, fn, getattr(mod, attr)))
    return sorted(out, key=lambda p: p[0])


CASES = pairs()


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck(odd)


def test_cases_cover_most_jobs():
    assert len(CASES) >= 55


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_check_sql_on_odd_tables(spark, odd, odd_duck, name, fn, sql):
    assert_same(fn(spark, odd), odd_duck, sql)


SAMPLE = ["daily_pv", "daily_uv", "visitor_day_hits", "parse_forum_events", "cell_merge", "counter_report",
          "stream_daily_traffic", "stream_running_counters", "stream_tumbling_tokens", "top_visitors_daily"]


@pytest.mark.parametrize("name", SAMPLE)
def test_job_matches_check_sql_at_sf001(spark, sf001, name):
    fn, sql = next((f, s) for n, f, s in CASES if n == name)
    assert_same(fn(spark, sf001), duck(sf001), sql)


def test_data_folder_layout(sf001):
    assert os.path.exists(os.path.join(sf001, "access_messages.parquet"))
