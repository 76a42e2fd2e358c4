import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from webtally.llm import mapped, quality
from webtally.sources.tables import read_table


def stored(vectors):
    """Every token's sum, as the files hold it."""
    tokens = [mapped.unpack(path)[1]["tokens"] for path in vectors.files.paths()]
    assert all((np.diff(t) > 0).all() for t in tokens)
    tokens = np.sort(np.concatenate(tokens))
    return dict(zip(tokens.tolist(), vectors.sums(tokens).tolist(), strict=True))


def test_tells_held_out_documents_apart(spark, sf001):
    docs, labels = (read_table(spark, sf001, t) for t in ("documents", "labels"))
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs, labels.where(quality.fold() != 0))
    scores = quality.score(docs, model)
    assert scores.count() == docs.count()
    held = scores.join(labels.where(quality.fold() == 0), "doc_id").select("label", "score").toPandas()
    right = (held.score >= quality.THRESHOLD) == (held.label == 1)
    assert right[held.label == 1].mean() > 0.95
    assert right[held.label == 0].mean() > 0.7


def test_every_word_has_its_own_vector(spark, monkeypatch):
    """More words than fit a small table, each between two neighbours of its own."""
    monkeypatch.setattr(quality, "HELD", 5000)
    df = spark.createDataFrame([(i, f"a{i} w{i} b{i}") for i in range(20_000)], "doc_id bigint, text string")
    vectors = stored(quality.word_vectors(df))
    assert len(vectors) == 60_000
    alone = stored(quality.word_vectors(df.where("doc_id = 7")))
    assert len(alone) == 3 and alone.items() <= vectors.items()


def test_sums_are_packed_exactly():
    rnd = np.random.default_rng(3)
    rows = [np.zeros(quality.WIDTH), np.full(quality.WIDTH, -1), np.eye(quality.WIDTH)[31] * -31, np.eye(quality.WIDTH)[0] * 32_768]
    rows += [rnd.integers(-k, k + 1, quality.WIDTH) * (rnd.random(quality.WIDTH) < 0.3) for k in (1, 1, 2, 9, 127, 128, 40_000, 1 << 40)]
    sums = np.array(rows, np.int64)
    length, data = quality._packed(sums)
    assert (quality._unpacked(length, data) == sums).all() and length[2] == 31
    assert quality._unpacked(*quality._packed(sums[:0])).shape == (0, quality.WIDTH)


def test_vectors_like_a_plain_count(spark, monkeypatch):
    """Made-up texts; every token's sum is worked out again from the tokens two places around it."""
    monkeypatch.setattr(quality, "HELD", 50)
    monkeypatch.setattr(quality, "PART", 7)
    monkeypatch.setattr(mapped, "SHARD", 300)
    rnd = random.Random(5)
    texts = [" ".join(rnd.choice("a b c d e f ! g1 é".split()) for _ in range(rnd.randint(0, 60))) for _ in range(40)] + [None, "", "a"]
    want = {}
    for text in texts:
        raw = np.frombuffer((text or "").encode(), np.uint8)
        tokens = quality._tokens(raw, np.array([0, len(raw)]))[0].tolist()
        for i, token in enumerate(tokens):
            total = want.setdefault(token, [0] * quality.WIDTH)
            for j in range(max(0, i - 2), min(len(tokens), i + 3)):
                for shift in (40, 50) if j != i else ():
                    total[(tokens[j] >> shift) % quality.WIDTH] += 1 - 2 * (tokens[j] >> (shift + 8) & 1)
    assert stored(quality.word_vectors(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))) == want


def test_features_like_a_plain_mean(spark, monkeypatch):
    """Made-up texts, one of them long; the pooled part is worked out again from the tokens' unit vectors."""
    monkeypatch.setattr(quality, "PART", 50)
    texts = ["a b c a", "", "c! " * 400, "a unknown b"]
    vectors = quality.word_vectors(spark.createDataFrame([(t,) for t in texts[:3]], "text string"))
    sums, raw = stored(vectors), np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    got = quality.features(raw, offsets, vectors)[:, :quality.WIDTH]
    for text, row in zip(texts, got, strict=True):
        tokens = quality._tokens(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))[0].tolist()
        units = [np.array(v) / max(np.linalg.norm(v), 1e-9) for v in (sums.get(t, [0] * quality.WIDTH) for t in tokens)]
        assert row == pytest.approx(np.mean(units, axis=0) if units else np.zeros(quality.WIDTH), abs=1e-5)


def test_shards_do_not_change_scores(spark, sf001, monkeypatch):
    docs, labels = (read_table(spark, sf001, t) for t in ("documents", "labels"))
    docs, labels = docs.withColumn("x", F.lit("own")), labels.select("doc_id", F.col("quality").alias("label"))
    whole = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels)).select("doc_id", "score").collect()}
    monkeypatch.setattr(mapped, "SHARD", 50_000)
    again = quality.score(docs, quality.fit(docs, labels))
    assert again.columns == [*docs.columns, "score"]
    rows = again.collect()
    assert {r.doc_id: r.score for r in rows} == pytest.approx(whole, abs=1e-5) and {r.x for r in rows} == {"own"}


def test_odd_rows_and_columns(spark):
    """Made-up good and bad texts beside nulls, empties, repeated rows and a column named score."""
    rnd = random.Random(1)
    prose = lambda: " ".join(rnd.choice("the of and words run on here".split()) for _ in range(60))
    rows = [(i, prose() if i % 2 else "spam!! " * 50, "s") for i in range(200)] + [(900, None, None), (901, "", "s"), (1, prose(), "s"), (None, "x", "s")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (5, None), (7, 1)], "doc_id bigint, label int")
    kept = quality.keep_good(df, labels)
    assert kept.columns == df.columns
    ids = {r.doc_id for r in kept.where("doc_id < 200").collect()}
    assert ids == set(range(1, 200, 2))
    assert quality.keep_good(df.limit(0), labels).collect() == []


@pytest.mark.parametrize("rows,expected", [([], 0.5), ([(1, 1), (2, 1)], 1.0)])
def test_without_two_kinds_of_labels(spark, rows, expected):
    df = spark.createDataFrame([(1, "some text"), (2, "more")], "doc_id bigint, text string")
    labels = spark.createDataFrame(rows, "doc_id bigint, label int")
    assert all(abs(r.score - expected) < 1e-5 for r in quality.score(df, quality.fit(df, labels)).collect())
