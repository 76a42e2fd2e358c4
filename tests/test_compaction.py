"""Compaction of per-batch visitor detail keeps readers' totals unchanged."""

import datetime as dt
import tempfile

from webtally.operators import compaction, traffic


def test_compacted_and_open_days_give_the_same_totals(spark):
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    rows = [(0, d1, "A", 2), (1, d1, "A", 3), (1, d1, "B", 1), (2, d2, "A", 4), (3, d2, "C", 1)]
    per_batch = spark.createDataFrame(rows, "batch_id long, day date, agent_ip string, hits long")
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame([(d1, t0), (d2, t0 + dt.timedelta(days=3))], "day date, timestamp timestamp")
    closed = compaction.closed_days(lines, 48)
    assert [r["day"] for r in closed.collect()] == [d1]
    compacted = compaction.compact_detail(spark, per_batch, closed, tempfile.mkdtemp(prefix="compact-"))
    assert sorted(tuple(r) for r in compacted.collect()) == [(d1, "A", 5), (d1, "B", 1)]
    before = sorted(tuple(r) for r in traffic.fold_detail(per_batch).collect())
    after = sorted(tuple(r) for r in compaction.current_detail(per_batch, compacted).collect())
    assert before == after
