import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from webtally.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts: dict[str, int]) -> dict:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


def words_of(spark, counts):
    return spark.createDataFrame(list(counts.items()), "word string, n bigint")


def found(df):
    rows = df.collect()
    out = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("leaf, cell, sample", [(64, 20_000, 200_000), (4, 12, 150)])
def test_same_as_comparing_all_words(spark, monkeypatch, leaf, cell, sample):
    """Words made up from few letters, so that many are near or anagrams of each other."""
    for name, value in (("LEAF", leaf), ("CELL", cell), ("SAMPLE", sample)):
        monkeypatch.setattr(spelling, name, value)
    rnd = random.Random(3)
    words = {"".join(rnd.choice("abbbeéßz") for _ in range(rnd.randint(4, 8))) for _ in range(700)}
    words |= {"a" * k for k in (254, 255, 256, 257)} | {"b" + "a" * 255, "ab" * 150, "ba" * 150}
    counts = {w: rnd.choice([3, 4, 5, 6, 7, 20, 40, 41, 900]) for w in sorted(words)}
    assert found(spelling.variants(words_of(spark, counts))) == expected(counts)


def test_long_chains_of_forms(spark):
    """A made-up chain: each word is near the next, which is twice as frequent."""
    chain = ["x" * k + "y" * (30 - k) for k in range(31)]
    counts = {w: 3 << k for k, w in enumerate(chain)}
    rows = found(spelling.variants(words_of(spark, counts)))
    assert {r[-1] for r in rows.values()} == {chain[-1]}
    assert rows == expected(counts)


def test_word_counts(spark):
    """Made-up texts with accents, signs and digits between letters, and runs at the ends of texts."""
    texts = [None, "", "hello", "hello", "Hello,hello", "ÉCOLE école École", "école×école", "naïve1naïve", "naïve€naïve",
             "日本hello語", "HELLO" * 40_000, "four Four four", "žhello"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    runs = collections.Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), w)
                               for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert ({r.word: r.n for r in spelling.word_counts(docs, 5, 1).collect()}
            == {w: n for w, n in runs.items() if len(w) >= 5})
    assert {r.word for r in spelling.word_counts(docs).collect()} == {w for w, n in runs.items() if len(w) >= 5 and n >= 3}


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string")
    rows = spelling.variants(spelling.word_counts(empty))
    assert rows.columns == ["word", "n", "n_near", "form", "form_n", "root"]
    assert rows.collect() == []
    assert spelling.word_counts(empty.select("text", F.lit(1).alias("word"))).collect() == []
