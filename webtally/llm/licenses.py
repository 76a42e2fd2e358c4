"""Find licence phrases and notices in documents by diagonal voting, with SQL functions only.

Texts and templates are cut into lower-case words. Every run of ``K`` words of every document
is hashed and joined to the places where the templates have it. A hit votes for a diagonal:
the document position at which the template would start. A phrase or a short wording needs all its votes
on one diagonal. A notice may have words inserted, left out or changed, which moves the rest to a
neighbouring diagonal. So diagonals at most ``GAP`` words apart are looked at together; where they
hold ``COVERAGE`` of the notice's runs, the span from the first to the last is compared
with the notice word by word, in order. The notice is found if at most a quarter as many words as it has
(1 - ``COVERAGE``) must be inserted, left out or changed to get from one to the other. In a notice of up to
eight words a single word left out costs too many runs, so its usual shorter wordings are templates of their own.

The templates are this module's constants, a few hundred runs of words, so they are broadcast. The
documents are read and split once; only hits and one row for each document are shuffled.

Defined results: a null or empty text has no words and no licence; rows that repeat a doc_id
are told apart by their texts, and equal rows each get a row of the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

K = 2
GAP = 8
COVERAGE = 0.75

#: Phrases that name a licence, and its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Longer notices, found also when a few words differ, and their labels.
NOTICES = {
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu lesser general public license version 3": "lgpl-3.0",
    "licensed under the mozilla public license version 2 0": "mpl-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
    "this program is free software you can redistribute it and or modify it": "gpl-text",
    "all rights reserved": "reserved",
}
#: Usual shorter wordings of the short notices, found only in full, and their labels.
WORDINGS = {
    "licensed under cc by nc": "cc-by-nc",
    "licensed cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed cc by sa": "cc-by-sa",
    "licensed under the apache license 2 0": "apache-2.0",
    "licensed under the apache version 2 0": "apache-2.0",
    "licensed under the apache 2 0": "apache-2.0",
    "licensed under apache license version 2 0": "apache-2.0",
    "licensed under apache license 2 0": "apache-2.0",
    "licensed under apache version 2 0": "apache-2.0",
    "licensed under apache 2 0": "apache-2.0",
}


def words(text: str) -> Column:
    """The text's words: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    # A leading separator would leave an empty first word; array_remove drops it and that of an empty text.
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _pairs(array: str, first: str, second: str) -> Column:
    """Each word beside the next one, null after the last."""
    return F.arrays_zip(F.col(array).alias(first), F.expr(f"slice({array}, 2, greatest(size({array}) - 1, 0))").alias(second))


def templates(spark: SparkSession, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """(gram, a, b, template, place, size, label, exact, merged, code, a_code, b_code): each pair of words of each template.

    A code has one character for each word, the same for equal words. ``merged`` tells whether votes of
    neighbouring diagonals count together. Template -1 is a pair of empty words.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES | WORDINGS if notices is None else notices
    rows = [(-1, "", "", 0, 2, None, False, False, "", "", "")]
    for template, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        parts, exact = text.split(), template < len(phrases)
        code = "".join(chr(0x4E00 + parts.index(word)) for word in parts)
        rows += [(template, parts[i], parts[i + 1], i, len(parts), label, exact, not exact and text not in WORDINGS, code, code[i], code[i + 1])
                 for i in range(len(parts) - 1)]
    return spark.createDataFrame(rows, "template int, a string, b string, place int, size int, label string, exact boolean, "
                                       "merged boolean, code string, a_code string, b_code string").withColumn("gram", F.xxhash64("a", "b"))


#: What tells documents apart. Equal rows of one input partition share a key and are counted.
_KEY = ["doc_id", "text_key", "part"]


def _spans(docs: DataFrame, phrases: dict[str, str] | None, notices: dict[str, str] | None) -> DataFrame:
    """Every verified span, and a row with template -1 for each document, with its ``n_words`` and number of ``hits``."""
    # A pair of empty words, which no text has, keeps documents without hits.
    pairs = F.concat(F.array(F.struct(F.lit("").alias("x"), F.lit("").alias("y"))), _pairs("w", "x", "y"))
    grams = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.spark_partition_id().alias("part"), words("text").alias("w"))
             .select(*_KEY, F.size("w").cast("long").alias("n_words"), F.posexplode(pairs))
             .select(*_KEY, "n_words", (F.col("pos") - 1).alias("pos"), "col.x", "col.y"))
    # The join finds equal hashes; comparing the words themselves verifies each hit. One shuffle serves all that follows.
    hits = (grams.join(F.broadcast(templates(docs.sparkSession, phrases, notices)), F.xxhash64("x", "y") == F.col("gram"))
            .where("x = a and y = b").withColumn("diagonal", F.col("pos") - F.col("place")).repartition(*_KEY))
    votes = hits.groupBy(*_KEY, "n_words", "template", "label", "exact", "merged", "size", "code", "diagonal").agg(
        F.count("*").alias("hits"), F.collect_set("place").alias("places"), F.min("pos").alias("start"), (F.max("pos") + K).alias("end"),
        F.flatten(F.collect_set(F.expr("array(struct(pos as at, a_code as code), struct(pos + 1 as at, b_code as code))"))).alias("seen"))
    near = f"over (partition by {', '.join(_KEY)}, template order by diagonal range between {GAP} preceding and {GAP} following)"
    found = f"""
        case when size(places) = size - {K - 1} then struct(1D as score, end)
        when merged and size(array_distinct(flatten(near_places))) >= {COVERAGE} * (size - {K - 1}) then array_max(transform(
            filter(near_ends, e -> e > start and e <= start + 2 * size),
            e -> struct(1 - levenshtein(code, array_join(transform(sequence(start, e - 1), p -> coalesce(known[p], '-')), '')) / size as score, e as end)))
        end"""
    return (votes.withColumns({"near_places": F.expr(f"collect_list(places) {near}"), "near_ends": F.expr(f"collect_list(end) {near}"),
                               "near_seen": F.expr(f"collect_list(seen) {near}")})
            .withColumn("known", F.map_from_entries(F.array_distinct(F.flatten("near_seen"))))
            .withColumn("found", F.expr(found)).withColumns({"end": F.col("found.end"), "score": F.col("found.score")})
            .where(F.col("score") >= COVERAGE))


def find(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """(doc_id, label, exact, start, end, score): every verified span, in word positions from 0.

    Equal rows share their spans. A changed notice may be found from more than one of its words on.
    """
    return _spans(docs, phrases, notices).where("template >= 0").select("doc_id", "label", "exact", "start", "end", "score")
def scan(docs: DataFrame) -> DataFrame:
    """One row for each document: word count, phrases found and where, labels, and a score.

    (doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score). The score is the best
    share of a template that was found, 0 without any.
    """
    base = lambda column: F.when(F.col("exact"), F.col(column))
    named = F.col("template") >= 0
    labels = lambda column: F.concat_ws(",", F.array_sort(F.collect_set(column)))
    return (_spans(docs, None, None).groupBy(*_KEY).agg(
        F.max("n_words").alias("n_words"), F.count(base("start")).alias("n_base"), F.min(base("start")).cast("long").alias("first_word"),
        F.max(base("start")).cast("long").alias("last_word"), labels(base("label")).alias("base_labels"), labels("label").alias("labels"),
        F.coalesce(F.max(F.when(named, F.col("score"))), F.lit(0.0)).alias("score"), F.max(F.when(~named, F.col("hits"))).alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("text_key", "part", "copy", "copies"))
