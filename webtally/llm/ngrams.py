"""A bigram language model in a compact Elias-Fano trie, learned and applied on Spark.

Counts come from all training texts. The trie has two levels. The first holds every word, as a
hash, with its exact count. Under each word stand all words seen after it, with their exact
counts: one byte each, and a list of the few counts that don't fit; unary-coded monotone
pointers lead from a word to its range of successors, and a successor is searched for in that
range alone. What discounting takes away goes to the words' own probabilities, so each word's
successors still add up to one.

The trie is split by word hash into shards. Tasks build them from one shuffle of counts, and Spark
writes each to its own file in the shared folder. Workers map these files into memory and read
the pages that their texts need; nothing is copied, and no shard passes through the driver. Where the
shared folder is storage that can't be mapped, such as an object store, executors fetch the files first.

Words are runs of anything but white space, A-Z lower-cased; one end token closes each text and
stands before its first word. Defined results: a null or empty text is an end token alone;
without training texts every token gets the same probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from webtally.llm import mapped
from webtally.llm import text as tx

END = np.uint64(0x5851F42D4C957F2D)
DISCOUNT = 0.75
#: Keys a task counts before it passes them on.
HELD = 2_000_000
#: Counts from here on stand in the list of large counts.
LARGE = 255
_SCHEMA = "shard bigint, level int, keys binary, n binary"


class Monotone:
    """A rising sequence of integers in Elias-Fano form: upper parts unary, lower parts in an array."""

    @staticmethod
    def build(keys: np.ndarray, low: int, highs: int) -> dict[str, np.ndarray]:
        """low: bits of the lower part. highs: number of upper parts there may be."""
        at = (keys >> np.uint64(low)).astype(np.int64) + np.arange(len(keys))
        bits = np.zeros((len(keys) + highs) // 64 * 64 + 64, np.uint8)
        bits[at] = 1
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(words).astype(np.int64))[:-1]]).astype(np.uint32)
        kind = np.uint32 if low <= 32 else np.uint64
        return {"bits": words, "zeros": zeros, "lows": (keys & np.uint64((1 << low) - 1)).astype(kind)}

    def __init__(self, bits: np.ndarray, zeros: np.ndarray, lows: np.ndarray):
        self.bits, self.zeros, self.lows = bits, zeros, lows

    def first(self, high: np.ndarray) -> np.ndarray:
        """Place of the first entry whose upper part is ``high`` or more: what stands before its pointer's zero."""
        k = np.maximum(high - 1, 0)
        at = np.searchsorted(self.zeros, k, "right") - 1
        word, left, place = ~self.bits[at], k - self.zeros[at], at * 64
        for step in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(word & np.uint64((1 << step) - 1)).astype(np.int64)
            go = left >= below
            left, place = left - below * go, place + step * go
            word = np.where(go, word >> np.uint64(step), word)
        return np.where(high > 0, place + 1 - high, 0)

    def find(self, low: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Place of each lower part in its range, -1 where it isn't there."""
        a, b = begin.copy(), end.copy()
        top = max(len(self.lows) - 1, 0)
        for _ in range(int((b - a).max(initial=0)).bit_length()):
            middle = (a + b) >> 1
            less = (a < b) & (self.lows[np.minimum(middle, top)] < low)
            a, b = np.where(less, middle + 1, a), np.where(less, b, middle)
        if not len(self.lows):
            return np.full(len(low), -1)
        return np.where((a < end) & (self.lows[np.minimum(a, top)] == low), a, -1)


class Shard:
    """One mapped file of the trie."""

    def __init__(self, path: str):
        head, part = mapped.unpack(path)
        self.number, self.low = head["shard"], head["low"]
        self.words = Monotone(*(part[f"word_{k}"] for k in ("bits", "zeros", "lows")))
        self.next = Monotone(*(part[f"next_{k}"] for k in ("bits", "zeros", "lows")))
        self.counts, self.rest = part["counts"], part["rest"]
        self.seen, self.large_at, self.large = part["seen"], part["large_at"], part["large"]

    @staticmethod
    def build(number: int, bits: int, words: np.ndarray, counts: np.ndarray, pairs: np.ndarray, seen: np.ndarray) -> bytes:
        """words: sorted hashes. pairs: sorted, upper half of the first word's hash and of the second's."""
        inside = np.uint64((1 << (64 - bits)) - 1)
        wide = max(1, len(words).bit_length() - 1)
        low = 64 - bits - wide
        # A word's place is that of the first word with its upper half; words that share it share successors.
        upper = words >> np.uint64(32)
        owner = np.searchsorted(upper, pairs >> np.uint64(32))
        first = np.searchsorted(upper, upper)
        taken = np.bincount(owner, weights=seen - DISCOUNT, minlength=len(words))[first]
        total = np.bincount(first, weights=counts, minlength=len(words))[first]
        large = np.flatnonzero(seen >= LARGE)
        follows = Monotone.build((owner.astype(np.uint64) << np.uint64(32)) | (pairs & np.uint64(0xFFFFFFFF)), 32, len(words) + 1)
        known = Monotone.build(words & inside, low, (1 << wide) + 1)
        return mapped.pack({f"word_{k}": v for k, v in known.items()} | {f"next_{k}": v for k, v in follows.items()}
                           | {"counts": counts.astype(np.int64), "seen": np.minimum(seen, LARGE).astype(np.uint8),
                              "large_at": large, "large": seen[large].astype(np.int64),
                              "rest": np.stack([(total - taken) / total, total, first], 1).ravel()}, shard=number, low=low)

    def look_up(self, hashes: np.ndarray, bits: int) -> tuple[np.ndarray, ...]:
        """(count, share left to single words, count as a context, range of successors) of each word."""
        key = hashes & np.uint64((1 << (64 - bits)) - 1)
        high = (key >> np.uint64(self.low)).astype(np.int64)
        at = self.words.find(key & np.uint64((1 << self.low) - 1), self.words.first(high), self.words.first(high + 1))
        found = at >= 0
        rest = self.rest.reshape(-1, 3)[np.maximum(at, 0)]
        owner = rest[:, 2].astype(np.int64)
        begin = self.next.first(owner)
        return (np.where(found, self.counts[np.maximum(at, 0)], 0), np.where(found, rest[:, 0], 1.0), rest[:, 1],
                begin, np.where(found, self.next.first(owner + 1), begin))

    def times(self, at: np.ndarray) -> np.ndarray:
        """How often each successor, given by its place, was seen."""
        n = self.seen[at].astype(np.int64)
        large = n == LARGE
        n[large] = self.large[np.searchsorted(self.large_at, at[large])]
        return n


def _token_stream(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, hash of the token before, text) of all tokens, ends included."""
    data = tx.LOWER[raw]
    start, end, owner = tx.word_spans(data, offsets, tx.NOT_SPACE)
    n = len(offsets) - 1
    hashes = np.concatenate([tx.span_hashes(tx.prefix_hashes(data), start, end), np.full(n, END)])
    owner = np.concatenate([owner, np.arange(n)])
    order = np.argsort(owner, kind="stable")
    hashes = hashes[order]
    return hashes, np.concatenate([[END], hashes[:-1]]), owner[order]


def _pair(before: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (before & np.uint64(0xFFFFFFFF00000000)) | (hashes >> np.uint64(32))


def _count(bits: int):
    """Counts of words (level 0) and word pairs (level 1): sorted keys and their numbers, a row for each shard they belong to."""
    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for level, parts in enumerate(zip(*held, strict=True)):
            keys, n = np.unique(np.concatenate(parts), return_counts=True)
            shard, edges = mapped.shard_edges(keys, bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard), pa.array(np.full(len(shard), level, np.int32)), mapped.stretches(keys, edges),
                 mapped.stretches(n.astype(np.int32), edges)], ["shard", "level", "keys", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, raw, offsets in tx.slices(batches):
            hashes, before, _ = _token_stream(raw, offsets)
            held.append((hashes, _pair(before, hashes)))
            size += len(hashes)
            if size >= HELD:
                yield from counted(held)
                held, size = [], 0
        if held:
            yield from counted(held)
    return run


def _build(bits: int):
    """The file of each shard, with its distinct words and its tokens, from rows sorted by shard."""
    def built(number: int, levels: tuple[mapped.Totals, mapped.Totals]) -> pa.RecordBatch:
        (words, n), pairs = levels[0].total(), levels[1].total()
        blob = Shard.build(number, bits, words, n, *pairs)
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([len(words)]), pa.array([int(n.sum())]), pa.array([blob], pa.binary())],
                                          ["shard", "words", "tokens", "blob"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, levels = None, ()
        for batch in batches:
            for shard, level, keys, n in zip(*batch.columns, strict=True):
                if shard.as_py() != number:
                    if levels:
                        yield built(number, levels)
                    number, levels = shard.as_py(), (mapped.Totals(HELD), mapped.Totals(HELD))
                levels[level.as_py()].add(np.frombuffer(keys.as_py(), np.uint64), np.frombuffer(n.as_py(), np.int32).astype(np.int64))
        if levels:
            yield built(number, levels)
    return run


@cache
def _open(files: mapped.Files) -> dict[int, Shard]:
    return {s.number: s for s in map(Shard, files.paths())}


class Model:
    """The trie's files and the totals: tokens, distinct tokens."""

    def __init__(self, files: mapped.Files, bits: int, tokens: int, distinct: int):
        self.files, self.bits, self.tokens, self.distinct = files, bits, tokens, distinct


def learn(docs: DataFrame) -> Model:
    """The model of all ``text`` in ``docs``."""
    bits = mapped.shard_bits(docs)
    if bits is None:
        return Model(mapped.Files(), 1, 0, 0)
    shards = (docs.select("text").mapInArrow(_count(bits), _SCHEMA).repartition("shard").sortWithinPartitions("shard")
              .mapInArrow(_build(bits), "shard bigint, words bigint, tokens bigint, blob binary"))
    files, rows = mapped.store(shards, "ngrams")
    return Model(files, bits, sum(r.tokens for r in rows), sum(r.words for r in rows))


def score_texts(model: Model, shards: dict[int, Shard], raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(tokens, known tokens, score of single words, score of the model) of each text."""
    hashes, before, owner = _token_stream(raw, offsets)
    n = len(offsets) - 1
    words, which = np.unique(np.concatenate([hashes, [END]]), return_inverse=True)
    count, rest, context = np.zeros(len(words), np.int64), np.ones(len(words)), np.ones(len(words))
    begin, end = np.zeros((2, len(words)), np.int64)
    place = (words >> np.uint64(64 - model.bits)).astype(np.int64)
    previous = np.concatenate([which[-1:], which[:-2]])
    which = which[:-1]
    term = np.zeros(len(hashes))
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    ends = np.searchsorted(place, np.arange((1 << model.bits) + 1))
    by_shard = np.argsort(place[previous], kind="stable")
    pair_ends = np.searchsorted(place[previous][by_shard], np.arange((1 << model.bits) + 1))
    for number, shard in shards.items():
        own = slice(ends[number], ends[number + 1])
        count[own], rest[own], context[own], begin[own], end[own] = shard.look_up(words[own], model.bits)
        pairs = by_shard[pair_ends[number]:pair_ends[number + 1]]
        at = shard.next.find(low[pairs], begin[previous[pairs]], end[previous[pairs]])
        hit = pairs[at >= 0]
        term[hit] = (shard.times(at[at >= 0]) - DISCOUNT) / context[previous[hit]]
    single = (count + 0.5) / (model.tokens + 0.5 * (model.distinct + 1))
    single = single[which]
    total = lambda x: np.bincount(owner, weights=x, minlength=n)
    return (np.bincount(owner, minlength=n), total(count[which] > 0).astype(np.int64), total(np.log10(single)),
            total(np.log10(term + rest[previous] * single)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with n_tokens, n_known, base_score and score (log10 probabilities of the text); such columns are replaced."""
    names = ("n_tokens", "n_known", "base_score", "score")
    docs = docs.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, offsets in tx.slices(batches):
            found = score_texts(model, _open(model.files), raw, offsets)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], [*batch.schema.names, *names])

    return docs.mapInArrow(run, f"{tx.schema_of(docs)}, n_tokens bigint, n_known bigint, base_score double, score double")
