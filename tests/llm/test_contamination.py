import random
import re

import pytest

from webtally.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, n=10):
    w, hit, found = words(text), set(), set()
    for item, item_text in items:
        v = words(item_text)
        size = min(n, len(v))
        for i in range(len(v) - size + 1 if size else 0):
            for j in range(len(w) - size + 1):
                if w[j:j + size] == v[i:i + size]:
                    hit.update(range(j, j + size))
                    found.update([] if item is None else [str(item)])
    return len(w), sorted(hit), sorted(found)


def tables():
    """Made-up items and documents: overlapping passages, short items, case, signs and letters beyond ASCII."""
    rnd = random.Random(2)
    prose = lambda n: " ".join(rnd.choice(["the", "Éa", "of", "K", "tion", "x1", "and", "-", "re\nst"]) for _ in range(n))
    items = [(i, prose(rnd.randint(8, 40))) for i in range(12)] + [(3, "short One"), (20, None), (21, "..."), (None, prose(15)), (22, "zebra")]
    docs = [None, "", "short, one!", "SHORTKone short one", "a zebra", "Zebra" * 2]
    for _ in range(60):
        parts = [prose(rnd.randint(0, 30)) for _ in range(3)]
        source = rnd.choice(items)[1] or ""
        cut = rnd.randint(0, len(source) // 2)
        docs.append(f"{parts[0]} {source[cut:]} {parts[1]} {(rnd.choice(items)[1] or '').upper()} {parts[2]}")
    return items, list(enumerate(docs))


def check(spark, **options):
    items, docs = tables()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, hits int")
    got = {r.doc_id: (r.n_words, [k for s in r.hits for k in range(s.start, s.end)], r["items"])
           for r in contamination.scan(df, benchmark, **options).collect()}
    assert got == {i: by_hand(t, items) for i, t in docs}


def test_hits_and_items(spark):
    check(spark)


def test_benchmark_in_blocks(spark):
    check(spark, block_bytes=500)


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 500])
def test_removal(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    items, docs = tables()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    clean = {i for i, t in docs if not by_hand(t, items)[1]}
    assert {r.doc_id for r in contamination.remove_documents(df, benchmark).collect()} == clean
    cut = {r.doc_id: r.text for r in contamination.remove_spans(df, benchmark).collect()}
    for i, text in docs:
        n, hit, _ = by_hand(text, items)
        assert len(words(cut[i])) == n - len(hit)
    assert contamination.remove_spans(df.limit(0), benchmark).collect() == []
    assert contamination.scan(df, benchmark.limit(0)).where("size(hits) > 0").count() == 0


def test_very_long_texts(spark):
    """A made-up item a million words long, and a document that holds its end after as many other words."""
    item = " ".join(f"w{i}" for i in range(1_000_000))
    doc = "other " * 1_000_000 + item[-200:].split(" ", 1)[1]
    n = len(item[-200:].split(" ", 1)[1].split())
    found = contamination.scan(spark.createDataFrame([(1, doc)], "doc_id int, text string"),
                               spark.createDataFrame([(5, item)], "item_id int, text string")).first()
    assert [tuple(s) for s in found.hits] == [(1_000_000, 1_000_000 + n)] and found["items"] == ["5"]
