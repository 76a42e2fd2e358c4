"""Remove passages that stand earlier in the corpus, to the byte.

A byte is removed if a string of ``length`` bytes that covers it also starts earlier: in
a document with a smaller doc_id, or further ahead in the same one.

Sorting the suffixes at every byte would move the corpus a hundred times over. Each string
therefore hangs on one anchor inside it: the place whose next ``SEED`` bytes have the least
hash. Equal strings have equal anchors, whatever surrounds them, and neighbouring strings
mostly share theirs, so about one suffix in 35 is left to compare.

1. Tasks list every anchor with the hash of its seed and of all text that its strings cover.
   Where both are equal, the strings are, and the later anchors' strings go at once. This
   settles the inside of long copies, first in each task and then after one shuffle.
2. Anchors with equal seeds in different surroundings remain, as at the edges of copies. Their
   suffixes are range-partitioned at sampled splitters by leading bytes. Each bucket sorts its
   suffixes by multikey quicksort and compares strings among neighbours with equal seeds. No
   splitter falls between equal seeds, so nothing is left to compare across bucket boundaries.
3. A seed with more suffixes than a bucket should hold is dealt out by the hashes of its strings
   instead, and the first of equal hashes is found by an aggregate.

Texts are joined twice, to read suffixes and to cut; they are compressed before the shuffles.

Defined results: null and short texts keep all bytes; rows without doc_id stay as they are and
remove nothing; rows that repeat a doc_id and its text are one document and lose the same bytes;
different texts under one doc_id are documents of their own, in the order of their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm import text as tx
from webtally.session import checkpoint_root

LENGTH = 100
SEED = 32
#: Anchors that a task compares among themselves before it sends the rest on.
HELD = 1 << 20
#: Suffixes in a bucket.
BUCKET = 50_000

Columns = dict[str, np.ndarray]


def _batch(columns: Columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})


def _read(batch: pa.RecordBatch) -> Columns:
    return {k: batch.column(k).to_numpy(zero_copy_only=False) for k in batch.schema.names}


def merge_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> Columns:
    """Overlapping and touching spans of each document made one."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if len(doc):
        # Documents are numbered in the upper bits, so that one running maximum serves all of them.
        base = np.concatenate([[0], np.cumsum(doc[1:] != doc[:-1])]) << 40
        reach = np.maximum.accumulate(base + end)
        first = np.concatenate([[True], base[1:] + start[1:] > reach[:-1]])
        last = np.concatenate([first[1:], [True]])
        doc, start, end = doc[first], start[first], (reach - base)[last]
    return {"doc_id": doc, "start": start, "end": end}


def anchors(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> Columns:
    """Every anchor of the texts: seed and cover hashes, text number, first string's start, anchor's place in it, strings."""
    n, spread = len(data), length - SEED + 1
    if n < length:
        return {k: np.zeros(0, np.int64) for k in ("seed", "cover", "text", "start", "lead", "strings")}
    sums = tx.prefix_hashes(data)
    seeds = tx.rolling_hashes(sums, SEED)
    low = np.uint64((1 << n.bit_length()) - 1)
    least = seeds & ~low | np.arange(len(seeds), dtype=np.uint64)  # of equal hashes the first
    width = 1
    while 2 * width <= spread:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (spread - width)], least[spread - width:])
    inside = np.flatnonzero(np.arange(len(least)) + length <= np.repeat(offsets[1:], np.diff(offsets))[:len(least)])
    anchor = (least[inside] & low).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])) if len(anchor) else anchor
    first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1] if len(new) else new
    text = np.searchsorted(offsets, first, "right") - 1
    return {"seed": seeds[anchor[new]].view(np.int64), "cover": tx.span_hashes(sums, first, last + length).view(np.int64),
            "text": text, "start": first - offsets[text], "lead": anchor[new] - first, "strings": last - first + 1}


def _list_anchors(length: int):
    def settle(held: list[Columns]) -> Iterator[pa.RecordBatch]:
        x = {k: np.concatenate([h[k] for h in held]) for k in held[0]}
        order = np.lexsort((x["start"], x["doc_id"], x["cover"], x["seed"]))
        x = {k: v[order] for k, v in x.items()}
        again = np.concatenate([[False], (x["seed"][1:] == x["seed"][:-1]) & (x["cover"][1:] == x["cover"][:-1])])
        gone = merge_spans(x["doc_id"][again], x["start"][again], (x["start"] + x["strings"] - 1 + length)[again])
        # Settled spans travel in the same rows: place below zero, end in the cover's column.
        yield _batch({"seed": tx.mix(gone["start"].view(np.uint64) + gone["doc_id"].view(np.uint64)).view(np.int64),
                      "cover": gone["end"], "doc_id": gone["doc_id"], "place": ~gone["start"]})
        x = {k: v[~again] for k, v in x.items()}
        yield _batch({k: x[k] for k in ("seed", "cover", "doc_id")}
                     | {"place": x["start"] << 20 | x["lead"] << 10 | x["strings"]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch, data, offsets in tx.slices(batches):
            found = anchors(data, offsets, length)
            found["doc_id"] = batch.column("doc_id").to_numpy()[found.pop("text")]
            held.append(found)
            n += len(found["seed"])
            if n >= HELD:
                yield from settle(held)
                held, n = [], 0
        if held:
            yield from settle(held)
    return run


def _settle_sorted(length: int):
    """Reads anchors in order of seed, cover, document and place; keeps one row between batches."""
    def told(x: Columns, gone: np.ndarray, open_: np.ndarray) -> Iterator[pa.RecordBatch]:
        start, strings = x["place"] >> 20, x["place"] & 1023
        pick = gone | open_
        yield _batch({"doc_id": x["doc_id"][pick], "start": start[pick], "end": (start + strings - 1 + length)[pick],
                      "lead": np.where(open_, x["place"] >> 10 & 1023, -1)[pick]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_shares = None, False  # the newest cover's first anchor; whether its seed had another cover before
        for batch in batches:
            x = _read(batch)
            done = x["place"] < 0
            if done.any():
                yield _batch({"doc_id": x["doc_id"][done], "start": ~x["place"][done], "end": x["cover"][done],
                              "lead": np.full(done.sum(), -1)})
                x = {k: v[~done] for k, v in x.items()}
            if last is not None:
                x = {k: np.concatenate([last[k], v]) for k, v in x.items()}
            if not len(x["seed"]):
                continue
            same_seed = np.concatenate([[last_shares], x["seed"][1:] == x["seed"][:-1]])
            again = same_seed & np.concatenate([[False], x["cover"][1:] == x["cover"][:-1]])
            firsts = np.flatnonzero(~again)
            shares = same_seed[firsts]
            shares[:-1] |= x["seed"][firsts[1:]] == x["seed"][firsts[:-1]]
            open_ = np.zeros(len(again), bool)
            open_[firsts[:-1][shares[:-1]]] = True
            yield from told(x, again, open_)
            last, last_shares = {k: v[firsts[-1:]] for k, v in x.items()}, bool(shares[-1])
        if last is not None and last_shares:
            yield from told(last, np.zeros(1, bool), np.ones(1, bool))
    return run


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` compressed to binary, for a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            text = pa.array([None if t is None else pack(t.encode()) for t in batch.column("text").to_pylist()], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", text)

    return docs.mapInArrow(run, tx.schema_of(docs.withColumn("text", F.col("text").cast("binary"))))


def _unpacked(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for whole in batches:
        for batch in (whole.slice(at, rows) for at in range(0, whole.num_rows, rows)):
            text = pa.array([None if t is None else unpack(t).decode() for t in batch.column("text").to_pylist()], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", text)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seed and the covered text of each open anchor, read from its document."""
    for batch in _unpacked(batches):
        rows = []
        for doc, text, places in zip(*(batch.column(k) for k in ("doc_id", "text", "places")), strict=True):
            raw, doc = (text.as_py() or "").encode(), doc.as_py()
            for p in places.as_py():
                at = p["start"] + p["lead"]
                rows.append((raw[at:at + SEED], doc, p["start"], p["lead"], raw[p["start"]:p["end"]]))
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
            zip(*rows, strict=True) if rows else [()] * 5,
            (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
            ["seed", "doc_id", "start", "lead", "cover"])


def multikey_order(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(order of equally long keys, whether each in that order differs from the one before).

    Sorts by the first eight bytes, then only those still tied by the next eight, and so on.
    """
    words = np.frombuffer(b"".join(keys), ">u8").reshape(len(keys), -1).astype(np.uint64)
    order = np.argsort(words[:, 0], kind="stable")
    new = np.concatenate([[True], words[order[1:], 0] != words[order[:-1], 0]])
    for k in range(1, words.shape[1]):
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        group, rows = np.cumsum(new)[at], order[at]
        by = np.lexsort((words[rows, k], group))
        order[at] = rows = rows[by]
        new[at[1:]] |= (words[rows[1:], k] != words[rows[:-1], k]) & (group[1:] == group[:-1])
    return order, new


def _strings(table: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """(row of ``table``, hash, document, start) of every string that the rows' texts cover."""
    covers = table["cover"].to_pylist()
    sizes = np.array([len(c) for c in covers])
    sums = tx.prefix_hashes(np.frombuffer(b"".join(covers), np.uint8))
    strings = sizes - length + 1
    row = np.repeat(np.arange(len(covers)), strings)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    at = (np.cumsum(sizes) - sizes)[row] + nth
    return row, tx.span_hashes(sums, at, at + length), table["doc_id"].to_numpy()[row], table["start"].to_numpy()[row] + nth


def _compare_bucket(length: int):
    """Spans of later copies of strings among suffixes with equal seeds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        order, new = multikey_order(table["seed"].to_pylist())
        row, hashes, doc, start = _strings(table.take(order), length)
        group = np.cumsum(new)[row]
        by = np.lexsort((start, doc, hashes, group))
        hashes, doc, start, group = hashes[by], doc[by], start[by], group[by]
        again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (group[1:] == group[:-1])])
        yield _batch(merge_spans(doc[again], start[again], start[again] + length))
    return run


def _compare_frequent(suffixes: DataFrame, length: int) -> DataFrame:
    """The same for seeds with any number of suffixes, dealt out by string."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, hashes, doc, start = _strings(pa.Table.from_batches([batch]), length)
                yield _batch({"string": hashes.view(np.int64), "doc_id": doc, "start": start})

    strings = suffixes.mapInArrow(run, "string bigint, doc_id bigint, start bigint")
    first = strings.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    return (strings.join(first, "string").where(F.struct("doc_id", "start") > F.col("first"))
            .select("doc_id", "start", (F.col("start") + length).alias("end")))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, end): byte ranges that repeat earlier text; ranges of a document may overlap.

    Each doc_id must stand in one row only.
    """
    if not SEED < length < 1000:
        raise ValueError(f"length must be over {SEED} and under 1000")
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    found = (docs.mapInArrow(_list_anchors(length), "seed bigint, cover bigint, doc_id bigint, place bigint")
             .repartition("seed").sortWithinPartitions("seed", "cover", "doc_id", "place")
             .mapInArrow(_settle_sorted(length), "doc_id bigint, start bigint, end bigint, lead bigint")
             .checkpoint(eager=True))
    places = found.where("lead >= 0").groupBy("doc_id").agg(F.collect_list(F.struct("start", "lead", "end")).alias("places"))
    suffixes = (packed(docs).join(places, "doc_id")
                .mapInArrow(_suffixes, "seed binary, doc_id bigint, start bigint, lead bigint, cover binary")
                .checkpoint(eager=True))
    by_seed = suffixes.groupBy("seed").agg(F.count(F.lit(1)).alias("n"))
    total, most = by_seed.agg(F.sum("n"), F.max("n")).first()
    spans = found.where("lead < 0").select("doc_id", "start", "end")
    if (most or 0) > BUCKET:
        frequent = by_seed.where(F.col("n") > BUCKET).select("seed").checkpoint(eager=True)
        spans = spans.union(_compare_frequent(suffixes.join(frequent, "seed", "left_semi"), length))
        suffixes = suffixes.join(frequent, "seed", "left_anti")
    return spans.union(suffixes.repartitionByRange((total or 0) // BUCKET + 1, "seed")
                       .mapInArrow(_compare_bucket(length), "doc_id bigint, start bigint, end bigint"))


def _cut(as_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tx.slices(_unpacked(batches)):
            kept, removed, runs = [], [], []
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                raw = data[offsets[i]:offsets[i + 1]]
                x = np.array([(s["start"], s["end"]) for s in spans or ()], np.int64).reshape(-1, 2)
                merged = merge_spans(np.zeros(len(x), np.int64), x[:, 0], x[:, 1])
                if spans:
                    keep = np.ones(len(raw), bool)
                    for a, b in zip(merged["start"].tolist(), merged["end"].tolist(), strict=True):
                        keep[a:b] = False
                    removed.append(int((~keep).sum()))
                    raw = raw[keep]
                else:
                    removed.append(0)
                kept.append(raw.tobytes())
                runs.append(len(merged["start"]))
            columns = {n: batch.column(n) for n in batch.schema.names if n != "spans"}
            if as_text:
                text = columns["text"]
                columns["text"] = pa.array([k.decode("utf-8", "ignore") if r else t.as_py()
                                            for k, r, t in zip(kept, removed, text, strict=True)], text.type)
            else:
                columns |= {"kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(np.diff(offsets)),
                            "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    checkpoint_root(docs.sparkSession)
    in_lists = lambda spans: spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    named = docs.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        return packed(docs).join(in_lists(repeated_spans(docs, length)), "doc_id", "left").select(*docs.columns, "spans")
    # Ids repeat: number the different texts in the order of their ids, and find each by id and hash.
    version = F.xxhash64("text").alias("version")
    numbers = (named.select("doc_id", version).distinct().orderBy("doc_id", "version")
               .withColumn("number", F.monotonically_increasing_id()).checkpoint(eager=True))
    once = (named.select("doc_id", "text", version).join(numbers, ["doc_id", "version"])
            .select(F.col("number").alias("doc_id"), "text").dropDuplicates(["doc_id"]).checkpoint(eager=True))
    spans = (in_lists(repeated_spans(once, length)).withColumnRenamed("doc_id", "number").join(numbers, "number")
             .select("doc_id", "version", "spans"))
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    return packed(docs.select("doc_id", "text", version, others)).join(spans, ["doc_id", "version"], "left").select(
        *(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns), "spans")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept`` binary (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed).

    Columns of docs with these names, or named ``spans``, are replaced.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "spans")
    return _with_spans(docs, length).mapInArrow(
        _cut(False), f"{tx.schema_of(docs)}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def trim_texts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``; a character that a cut goes through goes too."""
    return _with_spans(docs.drop("spans"), length).mapInArrow(_cut(True), tx.schema_of(docs.drop("spans")))
