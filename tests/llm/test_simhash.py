import random
import re

import numpy as np
import pytest
import xxhash

from webtally.llm import simhash


def print_by_hand(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints):
    """Smallest id reachable over links of at most two bits."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            best = min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed |= best < label[i]
            label[i] = min(best, label[i])
    return label


@pytest.mark.parametrize("block", [5, simhash.BLOCK])
def test_groups(spark, monkeypatch, block):
    """Made-up texts with small edits; small blocks split the buckets."""
    monkeypatch.setattr(simhash.links, "__defaults__", (2, block))
    rnd = random.Random(8)
    prose = [" ".join(rnd.choice(["Ab", "é", "the", "of", "x", "tion"]) + str(rnd.randint(0, 40)) for _ in range(300)) for _ in range(8)]
    texts = [None, "", " \t\n", "one", "One  two", "one two", "one two three", "one\x85two"]
    for _ in range(90):
        w = rnd.choice(prose).split(" ")
        for _ in range(rnd.randint(0, 3)):
            w[rnd.randrange(len(w))] = "edit"
        texts.append(rnd.choice([" ", "\n "]).join(w))
    docs = {i * 7 - 40: t for i, t in enumerate(texts)}
    df = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id bigint, text string, fp int")
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.groups(df).collect()}
    prints = {i: print_by_hand(t) for i, t in docs.items()}
    labels = groups_by_hand(prints)
    assert got == {i: (prints[i], labels[i]) for i in docs}
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(labels.values()))


def test_no_rows(spark):
    assert simhash.drop_near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@pytest.mark.parametrize("split", [0, 40])
def test_close_pairs(split):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 20, np.uint64)
    fps = [int(rng.choice(base)) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False)) for _ in range(90)]
    got = {(int(a), int(b)) for x in simhash.close_pairs(np.array(fps, np.uint64), 2, split) for a, b in zip(*x, strict=True)}
    assert got == {(i, j) for i in range(90) for j in range(i + 1, 90)
                   if (fps[i] ^ fps[j]).bit_count() <= 2 and (not split or i < split <= j)}


def test_repeated_and_missing_ids(spark):
    """Made-up groups of equal texts: one row of each stays."""
    a, b, c, d = "one two three four", "five six seven eight", "nine ten eleven", "twelve thirteen fourteen"
    rows = [(None, a), (None, a), (3, a), (5, a), (5, b), (7, b), (7, b), (None, c), (None, c), (8, d), (8, d), (9, None), (9, None), (9, "")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, digest string")
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    kept = [(r.doc_id, r.text or "") for r in kept.collect()]
    assert sorted(kept, key=str) == sorted([(3, a), (5, b), (None, c), (8, d), (9, "")], key=str)
