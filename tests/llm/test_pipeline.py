"""Every stage of the corpus pipeline on documents with repeated and missing ids, one after the other."""

import random

import corpus_pipeline

PROSE = "the of and water runs over stones in green valleys where nobody has ever built a house".split()


def test_stages_in_a_chain(spark, tmp_path):
    """Made-up documents: good prose, spam, copies, a shared passage and a benchmark text."""
    rnd = random.Random(3)
    prose = lambda n: " ".join(rnd.choice(PROSE) + str(rnd.randrange(50)) * (rnd.random() < 0.3) for _ in range(n))
    rows = [(i, prose(120) if i % 2 else "BUY!! $$$ now!! " * 30 + str(i), "en", "web", 0) for i in range(400)]
    passage, item = prose(60), prose(15)
    rows += [(1001, f"{prose(80)} {passage}", "en", "a", 0), (1003, f"{passage} {prose(80)}", "en", "a", 0), (1005, f"{prose(60)} {item} {prose(40)}", "en", "a", 0)]
    copy = prose(150)
    rows += [(2001, copy, "en", "b", 0), (2003, copy, None, "b", 0), (2003, copy, None, "b", 0), (None, copy, "en", None, 0), (None, prose(90), "en", "b", 0), (None, None, None, None, None)]
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    folder = str(tmp_path)
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(300)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
        assert k == 4 or docs.columns == before, name
        kept[k] = docs.collect()
    ids = [sorted(r.doc_id for r in kept[k] if r.doc_id is not None) for k in range(5)]
    good = [*range(1, 400, 2), 1001, 1003, 1005]
    assert ids[0] == [*good, 2001, 2003, 2003]
    assert ids[1] == ids[2] == [*good, 2001]
    assert sum(r.text == copy for r in kept[1]) == 1
    texts = {r.doc_id: r.text for r in kept[2]}
    assert passage in texts[1001] and passage[5:-5] not in texts[1003]
    assert all(r.n_chars == len(r.text or "") for r in kept[2])
    assert ids[3] == ids[4] == [i for i in ids[2] if i != 1005]
    assert all(r.n_tokens == len(r.ids) for r in kept[4])
