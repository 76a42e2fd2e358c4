"""Find and remove benchmark passages in training documents.

Texts are compared as words: ASCII letters are lower-cased, and a word is a run of
ASCII letters, digits and non-ASCII characters. Every run of ``n`` consecutive
words of a benchmark item is a window (a shorter item is one window). The windows'
hashes go to all tasks; each task slides over its documents, looks every run of
words up, and compares the words themselves before it counts a hit.

The windows are broadcast in blocks of at most ``BLOCK_BYTES`` of benchmark text.
A benchmark within that size, the usual case, takes one pass without a shuffle; a
larger one takes a pass for each block, which adds to what the last one found.

Defined results: a null or empty text has no words and no hits; null items and
items without words match nothing; copies of an item count as one item; a null
item id marks its words as hit but isn't listed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm import text as tx
from webtally.session import checkpoint_root

BLOCK_BYTES = 16 << 20
_FOUND = ", n_words bigint, hits array<struct<start:int,end:int>>, items array<string>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


class _Windows:
    """Windows of one length, told by an item and the place of their first word in it.

    A bitmap turns most lookups away, sorted hashes answer the rest.
    """

    def __init__(self, items: _Items, length: int, at: np.ndarray):
        self.items, self.length = items, length
        hashes = _window_hashes(items.hashes, length)[at]
        order = np.lexsort((items.owner[at], hashes))
        hashes, at = hashes[order], at[order]
        # An item that repeats a window needs it once.
        new = np.ones(len(at), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (items.owner[at[1:]] != items.owner[at[:-1]])
        self.hashes, self.at = hashes[new], at[new]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hashes >> np.uint64(42)] = True

    def found(self, hashes: np.ndarray, owner: np.ndarray, words: Callable[[int, int], bytes]) -> Iterator[tuple[int, list[str]]]:
        """(first word, item ids) of every run of words that is a window. ``words`` gives some words of the texts."""
        w = _window_hashes(hashes, self.length)
        at = np.flatnonzero(self.seen[w >> np.uint64(42)])
        at = at[owner[at] == owner[at + self.length - 1]]
        first, last = (np.searchsorted(self.hashes, w[at], side) for side in ("left", "right"))
        for k in np.flatnonzero(last > first).tolist():
            i = int(at[k])
            run = words(i, i + self.length)
            same = [j for j in self.at[first[k]:last[k]].tolist() if self.items.words(j, j + self.length) == run]
            if same:
                yield i, [x for x in {self.items.ids[self.items.owner[j]] for j in same} if x is not None]


class _Items:
    """The words of all items in one run of bytes."""

    def __init__(self, items: pa.Table):
        self.ids = items["item_id"].to_pylist()
        parts, row, at = [], 0, 0
        for batch, raw, offsets in tx.slices(items.to_batches()):
            data = tx.LOWER[raw]
            start, end, owner = tx.word_spans(data, offsets, tx.ALPHANUMERIC)
            parts.append((data, tx.span_hashes(tx.prefix_hashes(data), start, end),
                          *(x.astype(np.int32) for x in (start + at, end + at, owner + row))))
            row, at = row + batch.num_rows, at + len(data)
        none = np.zeros(0, np.int32)
        self.data, self.hashes, self.start, self.end, self.owner = (
            np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (none.astype(np.uint8), none.astype(np.uint64), none, none, none)

    def words(self, first: int, last: int) -> bytes:
        return _joined(self.data, self.start[first:last], self.end[first:last])

    def windows(self, n: int) -> list[_Windows]:
        """The items' windows by length: ``n`` words, or all words of a shorter item."""
        size = np.bincount(self.owner, minlength=len(self.ids))
        length = np.minimum(size, n)[self.owner]
        left = np.cumsum(size)[self.owner] - np.arange(len(self.owner))
        starts = left >= length
        windows = [_Windows(self, int(k), np.flatnonzero(starts & (length == k)).astype(np.int32)) for k in np.unique(length)]
        self.hashes = None
        return windows


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> bytes:
    return b" ".join(data[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist(), strict=True))


def _window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    total = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[k:k + len(total)]
    return tx.mix(total)


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def _scanner(index, first: bool, cut: bool) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = index.value
        for batch, raw, offsets in tx.slices(batches):
            data = tx.LOWER[raw]
            start, end, owner = tx.word_spans(data, offsets, tx.ALPHANUMERIC)
            hashes = tx.span_hashes(tx.prefix_hashes(data), start, end)
            base = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            spans, items = defaultdict(list), defaultdict(set)
            if not first:
                for i, (s, x) in enumerate(zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist(),
                                               strict=True)):
                    if s:
                        spans[i], items[i] = [(base[i] + y["start"], base[i] + y["end"]) for y in s], set(x)
            for windows in lengths:
                for i, ids in windows.found(hashes, owner, lambda a, b: _joined(data, start[a:b], end[a:b])):
                    spans[owner[i]].append((i, i + windows.length))
                    items[owner[i]].update(ids)
            merged = {i: _merge(x) for i, x in spans.items()}
            columns = {c: batch.column(c) for c in batch.schema.names if c not in ("n_words", "hits", "items")}
            if cut:
                columns["text"] = _cut(columns["text"], raw, offsets, start, end, merged)
            columns |= {
                "n_words": pa.array(np.diff(base), pa.int64()),
                "hits": pa.array([[{"start": a - base[i], "end": b - base[i]} for a, b in merged.get(i, ())]
                                  for i in range(batch.num_rows)], _SPANS),
                "items": pa.array([sorted(items.get(i, ())) for i in range(batch.num_rows)], pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_pydict(columns)
    return scan


def _cut(text: pa.Array, raw, offsets, start, end, merged) -> pa.Array:
    """The texts without the bytes from each hit's first word to its last."""
    if not merged:
        return text
    out = text.to_pylist()
    for i, spans in merged.items():
        keep, at = [], offsets[i]
        for a, b in spans:
            keep.append(raw[at:start[a]].tobytes())
            at = end[b - 1]
        out[i] = b"".join([*keep, raw[at:offsets[i + 1]].tobytes()]).decode()
    return pa.array(out, text.type)


def scan(docs: DataFrame, benchmark: DataFrame, n: int = 10, cut: bool = False,
         block_bytes: int | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (merged [start, end) word ranges) and ``items`` (ids, sorted).

    docs: a column ``text`` and any others, which pass through (columns of docs named like the three
    new ones are replaced). benchmark: ``item_id``, ``text``. With ``cut`` the hit spans are taken out
    of ``text``, once all blocks are through.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "hits", "items")
    schema = tx.schema_of(docs) + _FOUND
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // (block_bytes or BLOCK_BYTES) + 1
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        index = spark.sparkContext.broadcast(_Items(block).windows(n))
        docs = docs.mapInArrow(_scanner(index, k == 0, cut and k == blocks - 1), schema)
        if k < blocks - 1:
            checkpoint_root(spark)
            docs = docs.checkpoint(eager=True)
    return docs


def remove_documents(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """The documents without any benchmark window, columns unchanged."""
    return scan(docs, benchmark, n).where(F.size("hits") == 0).select(*docs.columns)


def remove_spans(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """All documents, with benchmark windows cut out of their texts."""
    return scan(docs, benchmark, n, cut=True).select(*docs.columns)
