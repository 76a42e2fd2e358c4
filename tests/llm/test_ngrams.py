import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from webtally.llm import mapped, ngrams


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def by_hand(train, texts):
    """Counts in dictionaries; the same smoothing."""
    words, pairs = Counter(), Counter()
    for t in train:
        w = tokens(t)
        words.update(w)
        pairs.update(zip([None, *w], w, strict=False))
    size, distinct = sum(words.values()), len(words)
    kept = {p: (n - ngrams.DISCOUNT) / words[p[0]] for p, n in pairs.items()}
    taken = Counter()
    for (a, _), p in kept.items():
        taken[a] += p
    out = []
    for t in texts:
        w = tokens(t)
        single = [(words[x] + 0.5) / (size + 0.5 * (distinct + 1)) for x in w]
        out.append((len(w), sum(words[x] > 0 for x in w), sum(map(log10, single)),
                    sum(log10(kept.get((a, b), 0) + (1 - taken[a]) * p) for a, b, p in zip([None, *w], w, single, strict=False))))
    return out


@pytest.mark.parametrize("shard,held,in_place", [(400, 300, True), (mapped.SHARD, ngrams.HELD, True), (4000, ngrams.HELD, False)])
def test_scores(spark, monkeypatch, shard, held, in_place):
    """Made-up texts whose words follow each other in habits, with odd rows between; files in place or fetched."""
    monkeypatch.setattr(mapped, "SHARD", shard)
    monkeypatch.setattr(ngrams, "HELD", held)
    monkeypatch.setattr(mapped, "_can_be_mapped", lambda path: in_place)
    rnd = random.Random(1)
    vocabulary = [f"w{i}é" for i in range(80)]
    texts = [None, "", " \n", "ONE one One", "never-seen words"]
    for _ in range(150):
        at, w = rnd.randrange(80), []
        for _ in range(rnd.randint(1, 80)):
            at = (at * 7 + rnd.choice([0, 0, 0, 1, 5])) % 80
            w.append(vocabulary[at])
        texts.append(rnd.choice([" ", "\t\n"]).join(w))
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, score string").repartition(4)
    model = ngrams.learn(df.where("doc_id % 5 != 4"))
    got = {r.doc_id: (r.n_tokens, r.n_known, r.base_score, r.score) for r in ngrams.score(df, model).collect()}
    want = by_hand([t for i, t in enumerate(texts) if i % 5 != 4], texts)
    for i, row in enumerate(want):
        assert got[i][:2] == row[:2]
        assert got[i][2] == pytest.approx(row[2], rel=1e-12)
        assert got[i][3] == pytest.approx(row[3], rel=1e-9)
    held = [i for i in got if i % 5 == 4 and i > 4]
    assert sum(got[i][3] for i in held) > 0.8 * sum(got[i][2] for i in held)


def test_word_pairs_seen_once_count(spark):
    df = spark.createDataFrame([(1, "a b c d"), (2, "b a d c")], "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in ngrams.score(df, ngrams.learn(df.where("doc_id = 1"))).collect()}
    want = by_hand(["a b c d"], ["a b c d", "b a d c"])
    assert [got[1], got[2]] == pytest.approx([w[3] for w in want], rel=1e-9)
    assert got[1] > got[2] + 1


def test_probabilities_after_a_very_common_word(tmp_path):
    """Counts as a large corpus gives them: rare and frequent successors of one word keep their shares."""
    texts = ["the", "a", "b", "c", "d"]
    raw = np.frombuffer("".join(texts).encode(), np.uint8)
    at = np.cumsum([0, *map(len, texts)])
    the, *others = ngrams.tx.span_hashes(ngrams.tx.prefix_hashes(raw), at[:-1], at[1:])
    seen = dict(zip(others, [2, 40, 254, 99_999_704], strict=True))
    counts = seen | {the: sum(seen.values())}
    words = np.sort(np.array([*counts], np.uint64))
    names = ngrams._pair(np.full(4, the), np.array(others))
    order = np.argsort(names)
    shards = {}
    for k in (0, 1):
        mine, pairs = words[words >> np.uint64(63) == k], names[order] if the >> np.uint64(63) == k else names[:0]
        blob = ngrams.Shard.build(k, 1, mine, np.array([counts[w] for w in mine], np.int64), pairs,
                                  np.array([*seen.values()])[order][:len(pairs)])
        (tmp_path / str(k)).write_bytes(blob)
        shards[k] = ngrams.Shard(str(tmp_path / str(k)))
    total, size = counts[the], sum(counts.values())
    model = ngrams.Model(mapped.Files(), 1, size, len(words))
    for word, n in zip("abcd", seen.values(), strict=True):
        text = np.frombuffer(f"the {word}".encode(), np.uint8)
        score = ngrams.score_texts(model, shards, text, np.array([0, len(text)]))[3][0]
        single = lambda c: (c + 0.5) / (size + 0.5 * (len(words) + 1))
        want = single(total) * ((n - 0.75) / total + 4 * 0.75 / total * single(n)) * single(0)
        assert score == pytest.approx(np.log10(want), rel=1e-9)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    got = ngrams.score(df, ngrams.learn(df.where(F.lit(False)))).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.score) for r in got] == [(3, 0, 0.0), (1, 0, 0.0)]


def test_monotone_sequence():
    rng = np.random.default_rng(4)
    keys = np.unique(rng.integers(0, 1 << 40, 5000, np.uint64))
    seq = ngrams.Monotone(**ngrams.Monotone.build(keys, 29, 1 << 11))
    high = np.arange(1 << 11)
    assert (seq.first(high) == np.searchsorted(keys >> np.uint64(29), high)).all()
    asked = np.concatenate([keys, rng.integers(0, 1 << 40, 5000, np.uint64)])
    h = (asked >> np.uint64(29)).astype(np.int64)
    found = seq.find(asked & np.uint64((1 << 29) - 1), seq.first(h), seq.first(h + 1))
    assert (found[:len(keys)] == np.arange(len(keys))).all()
    assert (found[len(keys):] >= 0).tolist() == np.isin(asked[len(keys):], keys).tolist()
