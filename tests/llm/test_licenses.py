import random
import re

from webtally.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_hand(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(w))
              if w[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


def test_phrases_like_a_plain_search(spark):
    rnd = random.Random(4)
    pieces = ["MIT", "License", "license,", "Apache", "general", "public", "GNU", "the", "\n", "é", "mit license"]
    texts = [None, "", "--", "mit", "MIT License", " mit\tlicense", "mit license mit license", "General Public. License", "MİT license", "MIT LICENSE"]
    texts += [" ".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 30))) for _ in range(200)]
    df = spark.createDataFrame([*enumerate(texts), (4, "MIT License"), *[(None, "mit license")] * 3], "doc_id bigint, text string")
    got = licenses.scan(df).collect()
    assert len(got) == len(texts) + 4
    for r in got:
        text = "mit license" if r.doc_id is None else texts[r.doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == by_hand(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1
    assert licenses.scan(df.limit(0)).collect() == []


def test_notices_with_changed_words(spark):
    texts = ["Permission is hereby granted, free of charge, to any other person obtaining a copy of this software",
             "permission is granted to all", "x " * 50 + "Licensed under CC BY-NC 4.0."]
    df = spark.createDataFrame(enumerate(texts), "doc_id bigint, text string")
    got = {r.doc_id: (r.labels, r.score) for r in licenses.scan(df).collect()}
    assert got[0][0] == "mit-text" and 0.8 < got[0][1] < 1
    assert got[1] == ("", 0.0)
    assert got[2] == ("cc-by-nc", 1.0)


def test_short_notices_with_a_word_left_out(spark):
    wanted = {"Licensed under the Apache License 2.0": "apache,apache-2.0",
              "Licensed under Apache License, Version 2.0": "apache,apache-2.0",
              "Licensed under Apache 2.0": "apache-2.0",
              "Licensed under CC BY-NC.": "cc-by-nc",
              "Licensed under CC BY 4.0": "",
              "Licensed under the Apache License, Version 1.1": "apache",
              "Licensed under the Apache License; needs Python 2.0": "apache"}
    df = spark.createDataFrame(enumerate(wanted), "doc_id bigint, text string")
    got = {r.doc_id: r.labels for r in licenses.scan(df).collect()}
    assert [got[i] for i in range(len(wanted))] == [*wanted.values()]


def test_spans_are_compared_in_order(spark):
    """Made-up texts that hold a notice's word pairs, but not the notice."""
    wanted = {"You keep all rights; seats and rights reserved online": "",
              "rights reserved for members; now all rights": "",
              "Licensed under Apache; needs Apache 2.0 httpd": "",
              "Redistribution and use in source and binary forms, with or without changes, are permitted": "bsd-text",
              "This program is free software: you may redistribute it and/or modify it": "gpl-text",
              "or modify it. You can redistribute it and. This program is free software": "",
              "All rights reserved. " * 40: "reserved",
              "x, " * 200_000 + "all rights reserved": "reserved"}
    df = spark.createDataFrame(enumerate(wanted), "doc_id bigint, text string")
    got = {r.doc_id: r.labels for r in licenses.scan(df).collect()}
    assert [got[i] for i in range(len(wanted))] == [*wanted.values()]


def test_spans_of_own_templates(spark):
    df = spark.createDataFrame([(1, "so one two three. One two, three four five six seven nine ten")], "doc_id int, text string")
    got = licenses.find(df, {"one two three": "a"}, {"one two three four five six seven eight nine ten": "b"}).collect()
    assert {(r.label, r.start, r.end, round(r.score, 6)) for r in got if r.exact} == {("a", 1, 4, 1.0), ("a", 4, 7, 1.0)}
    assert ("b", 4, 13, 0.9) in {(r.label, r.start, r.end, round(r.score, 6)) for r in got}
