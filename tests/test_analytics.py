"""Graph, approximate, forecast and bot jobs checked against brute force on small inputs."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from helpers import access_line, envelopes
from oracle import duck
from webtally.operators import bots, forecast, graph
from webtally.plans import access as access_plans
from webtally.plans import analytics, forum as forum_plans, tokens as token_plans
from webtally.plans.access import ACCESS_CTE


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(("L", a)), find(("R", b))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        agents = sorted((n[1] for n in members if n[0] == "L"), key=lambda s: s.encode("utf-8"))
        addresses = sum(1 for n in members if n[0] == "R")
        for a in agents:
            out[a] = (agents[0], len(agents), addresses)
    return out


def test_components_on_a_built_graph(spark):
    # Made-up visitors and proxies: A-B share p1, B-C share p2, D alone, the
    # string "p1" is also a visitor (a different node than the address p1).
    edges = [("A", "p1"), ("B", "p1"), ("B", "p2"), ("C", "p2"), ("D", "p3"), ("p1", "p4"), ("E", "p4"),
             ("é", "p5"), ("e", "p5")]
    df = spark.createDataFrame(edges, "agent_ip string, ip_address string")
    left, right = graph.bipartite_components(df, "agent_ip", "ip_address")
    got = {r["agent_ip"]: (r["component"], r["agents"], r["addresses"])
           for r in graph.component_sizes(left, right, "agent_ip").collect()}
    assert got == union_find_components(edges)


def test_components_on_odd_tables(spark, odd):
    con = duck(odd)
    edges = con.sql("WITH" + ACCESS_CTE + "SELECT DISTINCT agent_ip, ip_address FROM acc").fetchall()
    got = {r["agent_ip"]: (r["component"], r["agents"], r["addresses"])
           for r in analytics.visitor_proxy_components(spark, odd).collect()}
    assert got == union_find_components(edges)


def dense_pagerank(edges, d=0.85):
    nodes = sorted({u for e in edges for u in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for u, v in edges:
        out.setdefault(u, []).append(v)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[u]] for u in nodes if u not in out)
        new += d * dangling / n
        for u, vs in out.items():
            for v in vs:
                new[idx[v]] += d * r[idx[u]] / len(vs)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return {u: r[idx[u]] for u in nodes}


def test_pagerank_matches_dense_solution(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 4), (6, 5), (4, 7)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["rank"] for r in graph.pagerank(df).collect()}
    want = dense_pagerank(edges)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_referer_page_rank_on_odd_tables(spark, odd):
    out = analytics.referer_page_rank(spark, odd).collect()
    edges = analytics.page_links(
        access_plans.accepted_access(spark, odd, ["referer", "request"])).collect()
    want = dense_pagerank([(e["src"], e["dst"]) for e in edges])
    got = {r["page_id"]: r["rank"] for r in out}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8
    ins = pd.Series([e["dst"] for e in edges]).value_counts()
    assert all(r["in_links"] == ins.get(r["page_id"], 0) for r in out)


def test_page_links_rules(spark):
    rows = [("https://x.invalid/p/5", "GET /p/7?a=1 HTTP/1.1"), ("-", "GET /p/7 HTTP/1.1"),
            ("https://x.invalid/p/5x", "GET /p/7 HTTP/1.1"), ("https://x.invalid/p/7", "GET /p/7 HTTP/1.1"),
            ("https://x.invalid/p/9?q=1", "POST /p/3 HTTP/1.1"), ("https://x.invalid/q/9", "GET /p/3 HTTP/1.1")]
    df = spark.createDataFrame(rows, "referer string, request string")
    assert sorted(tuple(r) for r in analytics.page_links(df).collect()) == [(5, 7), (9, 3)]


def test_approx_top_tokens_meets_its_bounds(spark, sf001):
    from webtally.operators.tokens import tokens_only
    from webtally.plans.common import token_lines
    counts = {r["token"]: r["n"] for r in tokens_only(token_lines(spark, sf001)).groupBy("token")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r["token"]: r["est_count"] for r in token_plans.approx_top_tokens(spark, sf001).collect()}
    for tok, f in counts.items():
        if f >= 0.01 * total:
            assert tok in got
        if f < 0.005 * total:
            assert tok not in got
    for tok, est in got.items():
        assert abs(est - counts[tok]) <= 0.001 * total


def test_approx_daily_uv_within_five_percent(spark, sf001):
    exact = {r["day"]: r["uv"] for r in access_plans.daily_traffic(spark, sf001).collect()}
    got = access_plans.approx_daily_uv(spark, sf001).collect()
    assert {r["day"] for r in got} == set(exact)
    assert all(abs(r["uv_estimate"] - exact[r["day"]]) <= 0.05 * exact[r["day"]] for r in got)


def test_approx_channel_users_within_five_percent(spark, odd):
    from webtally.plans.forum import FORUM_CTE
    con = duck(odd)
    exact = {(h, c): (v, u) for h, c, v, u in con.sql(
        "WITH" + FORUM_CTE + "SELECT hour_start, channel, count(*), count(DISTINCT user_id) FROM views "
        "WHERE user_id IS NOT NULL GROUP BY ALL").fetchall()}
    got = forum_plans.approx_channel_users_hourly(spark, odd).collect()
    assert len(got) == len(exact)
    for r in got:
        views, users = exact[(r["hour_start"], r["channel"])]
        assert r["views"] == views
        assert abs(r["users_estimate"] - users) <= 0.05 * users


def test_linear_trend_forecast(spark):
    days = [(dt.date(2026, 3, 1) + dt.timedelta(days=i), 10 + 2 * i, 5) for i in range(10) if i != 4]
    daily = spark.createDataFrame(days, "day date, pv long, uv long")
    got = {r["day"]: r for r in forecast.linear_trend_forecast(daily, ["pv", "uv"], window=3).collect()}
    # Day 4 is missing and counts as zero; day 10 is forecast from days 7, 8, 9.
    nxt = got[dt.date(2026, 3, 11)]
    assert abs(nxt["pv_forecast"] - 30.0) < 1e-9 and abs(nxt["uv_forecast"] - 5.0) < 1e-9
    assert got[dt.date(2026, 3, 2)]["history_days"] == 1
    assert abs(got[dt.date(2026, 3, 2)]["pv_forecast"] - 10.0) < 1e-9


def test_bot_flags(spark):
    # Made-up traffic: H sends half of all hits in one minute, K uses curl, N is ordinary.
    lines = [access_line("10.0.0.1", f"13/Sep/2017:07:04:{i % 60:02d} +0800", "H") for i in range(70)]
    lines += [access_line("10.0.0.2", f"13/Sep/2017:0{h}:00:00 +0800", "K", browser="curl/8.4.0") for h in range(5)]
    lines += [access_line(f"10.0.1.{i}", f"13/Sep/2017:{10 + i % 10}:00:00 +0800", f"N{i}") for i in range(65)]
    from webtally.operators import access
    from webtally.sources.topics import decode_messages
    parsed = access.accepted(access.parse_access_log(decode_messages(envelopes(spark, lines))))
    out = {r["agent_ip"]: r for r in bots.flag_bots(bots.visitor_features(parsed), parsed.count()).collect()}
    assert out["H"]["is_bot"] and "heavy_share" in out["H"]["reasons"] and "burst_rate" in out["H"]["reasons"]
    assert out["K"]["is_bot"] and out["K"]["reasons"] == ["bot_user_agent"]
    assert not out["N3"]["is_bot"]


def test_daily_sketches_do_not_depend_on_batches(spark, sf001):
    from webtally.functions.columns import batch_of
    from webtally.operators.sketches import daily_uv_estimate
    lines = access_plans.accepted_access(spark, sf001, ["day", "agent_ip", "timestamp"])
    direct = {r["day"]: (r["pv"], r["uv_estimate"]) for r in daily_uv_estimate(lines).collect()}
    batched = {r["day"]: (r["pv"], r["uv_estimate"]) for r in
               daily_uv_estimate(lines.withColumn("batch_id", batch_of("timestamp")), by_batch=True).collect()}
    assert direct.keys() == batched.keys()
    for d in direct:
        assert direct[d][0] == batched[d][0]
        assert abs(direct[d][1] - batched[d][1]) <= 0.02 * direct[d][1]
