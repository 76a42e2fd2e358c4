import hashlib
import random

import numpy as np
import pytest

from webtally.llm import repeats


def removed_by_hand(docs, length):
    """Marks each byte of each text that a string starting earlier covers, string by string."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(raw[i:i + length])
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out[doc_id] = (len(raw), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).hexdigest())
    return out


def texts(seed):
    """Made-up texts: copies, shared passages with odd neighbours, periodic and very long runs, short ones."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(rnd.randint(14, 60)) for _ in range(6)]
    docs = []
    for _ in range(60):
        parts = [rnd.choice(shared) if rnd.random() < 0.5 else prose(rnd.randint(0, 40)) for _ in range(rnd.randint(0, 6))]
        docs.append(rnd.choice(["", " ", "x"]).join(parts))
    docs += docs[:5] + ["a" * 350, "b" + "a" * 150, "ab" * 200, None, "", "x" * 99, "x" * 100, "x" * 101, prose(3000)]
    docs.append(docs[-1][:7000] + "!" + docs[-1][7000:])
    rnd.shuffle(docs)
    return [(i * 3 - 50, t) for i, t in enumerate(docs)]


@pytest.mark.parametrize("bucket", [7, repeats.BUCKET])
def test_removes_the_bytes_that_repeat(spark, monkeypatch, bucket):
    monkeypatch.setattr(repeats, "BUCKET", bucket)
    docs = texts(bucket)
    df = spark.createDataFrame([(i, t, "kept as it is") for i, t in docs], "doc_id bigint, text string, spans string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
           for r in repeats.remove_repeats(df).collect()}
    assert got == removed_by_hand(docs, 100)


def test_other_length_and_no_rows(spark):
    docs = texts(1)
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = {r.doc_id: r.n_removed for r in repeats.remove_repeats(df, 60).collect()}
    assert got == {k: v[1] for k, v in removed_by_hand(docs, 60).items()}
    assert repeats.remove_repeats(df.limit(0)).collect() == []


def test_multikey_order():
    keys = [bytes(random.Random(i).choices(b"ab", k=32)) if i % 3 else b"a" * 32 for i in range(200)]
    order, new = repeats.multikey_order(keys)
    ordered = [keys[i] for i in order]
    assert ordered == sorted(keys)
    assert new.tolist() == [True, *(a != b for a, b in zip(ordered, ordered[1:], strict=False))]


def test_repeated_and_missing_ids(spark):
    """Copies of a row lose the same bytes; other texts under the same id are judged apart."""
    first, second = ("".join(random.Random(k).choices("abcdefgh ", k=400)) for k in (1, 2))
    rows = [(1, first), (1, first), (2, first[:200] + second), (2, None), (2, "short"), (3, second), (None, second), (None, None)]
    df = spark.createDataFrame([(i, t, 7, 8) for i, t in rows], "doc_id bigint, text string, version int, number int").repartition(3)
    got = sorted((r.doc_id, r.n_bytes, r.n_removed) for r in repeats.remove_repeats(df).collect() if r.doc_id)
    assert got == sorted([(1, 400, 0), (1, 400, 0), (2, 600, 200), (2, 0, 0), (2, 5, 0), (3, 400, 400)])
    trimmed = repeats.trim_texts(df)
    assert trimmed.columns == df.columns
    assert sorted(r.text or "" for r in trimmed.collect()) == sorted([first, first, second, "", "short", "", second, ""])
