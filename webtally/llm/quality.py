"""A quality classifier: random-indexing word vectors and a small neural network.

Random indexing gives every token a fixed sparse random vector, its index, and adds to a
token's meaning the indexes of its neighbours wherever it occurs. Tokens that keep the
same company end up with similar vectors, without a matrix of all pairs of tokens. All
documents take part and every token has a vector of its own, in a table that Spark sums up and
keeps in files of the shared folder. Workers map these files and look up the tokens of the texts
at hand, so no task or driver holds the whole table.

A document is the mean of its tokens' vectors, with a few shares of the text beside them:
how often a token repeats the one before, how many are signs or capitals, and the like. A
network with two layers, trained on labelled documents, turns that into a score; one
temperature, fitted on documents kept out of training, makes the score a probability.

Labelled documents in training are at most about ``SAMPLE``, chosen by a hash of their ids;
the word vectors and the scores cover every document and every whole text.

Defined results: a null or empty text is scored as a text without tokens; without two kinds
of labels to learn from, every score is the share of label 1 (0.5 without labels).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.llm import mapped
from webtally.llm import text as tx

WIDTH = 32
NEIGHBOURS = 2
SAMPLE = 50_000
THRESHOLD = 0.3
#: Tokens a task takes together before it passes their sums on.
HELD = 1_000_000
#: Vectors that are packed, unpacked or added up at a time.
PART = 50_000

_UPPER = np.zeros(256, bool)
_UPPER[0x41:0x5B] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[0x30:0x3A] = True
_SIGN = ~(tx.ALPHANUMERIC | ~tx.NOT_SPACE)
FEATURES = WIDTH + 9


def _tokens(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(hash, start, end, text) of every token: runs of letters and digits, and runs of signs."""
    data = tx.LOWER[raw]
    sums = tx.prefix_hashes(data)
    parts = [tx.word_spans(data, offsets, kind) for kind in (tx.ALPHANUMERIC, _SIGN)]
    start, end, text = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(start, kind="stable")
    start, end, text = start[order], end[order], text[order]
    return tx.span_hashes(sums, start, end), start, end, text


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hash, number of the text) of the tokens of many texts at a time."""
    held, size, texts = [], 0, 0
    for batch, raw, offsets in tx.slices(batches):
        hashes, _, _, text = _tokens(raw, offsets)
        held.append((hashes, text + texts))
        size, texts = size + len(hashes), texts + batch.num_rows
        if size >= HELD:
            yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
            held, size = [], 0
    if size:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def _packed(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of WIDTH integers in few bytes: the length of each row, and the bytes of all.

    Entries that add up to less than WIDTH, signs aside, are listed as single steps: a byte with the place, plus WIDTH for
    -1. Others are written as integers of one, two or eight bytes. The length of a row tells which it is.
    """
    size = np.abs(sums)
    steps, most = size.sum(axis=1), size.max(axis=1, initial=0)
    short = steps < WIDTH
    bytes_each = np.where(most < 1 << 7, 1, np.where(most < 1 << 15, 2, 8))
    length = np.where(short, steps, WIDTH * bytes_each)
    offsets = np.concatenate([[0], np.cumsum(length)])
    data = np.zeros(offsets[-1], np.uint8)
    row, place = np.nonzero(sums * short[:, None])
    value = sums[row, place]
    data[np.repeat(short, length)] = np.repeat(place + WIDTH * (value < 0), np.abs(value))
    for kind in (np.int8, np.int16, np.int64):
        rows = ~short & (bytes_each == np.dtype(kind).itemsize)
        some = sums[rows].astype(kind).view(np.uint8)
        data[offsets[:-1][rows][:, None] + np.arange(some.shape[1])] = some
    return length.astype(np.uint16), data


def _unpacked(length: np.ndarray, data: np.ndarray) -> np.ndarray:
    """What ``_packed`` has written."""
    n, length = len(length), length.astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(length)])
    short = length < WIDTH
    code = data[np.repeat(short, length)]
    entry = np.repeat(np.arange(n), length * short) * WIDTH + code % WIDTH
    sums = np.bincount(entry, weights=np.where(code < WIDTH, 1, -1), minlength=n * WIDTH).astype(np.int64).reshape(n, WIDTH)
    for kind in (np.int8, np.int16, np.int64):
        width = WIDTH * np.dtype(kind).itemsize
        rows = np.flatnonzero(length == width)
        sums[rows] = data[offsets[rows][:, None] + np.arange(width)].view(kind)
    return sums


def _packed_in_parts(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts = [_packed(sums[at:at + PART]) for at in range(0, max(len(sums), 1), PART)]
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _sums(bits: int):
    """What many texts at a time give their tokens: sorted tokens and packed vectors, a row for each shard they belong to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, text in _held(batches):
            tokens, row = np.unique(hashes, return_inverse=True)
            row, size = row * WIDTH, len(tokens) * WIDTH
            total = np.zeros(size, np.int32)
            # An index vector has two entries, +1 or -1, at places that the token's upper hash bits choose.
            places = [((hashes >> np.uint64(s)).astype(np.int64) & (WIDTH - 1),
                       1 - 2 * ((hashes >> np.uint64(s + 8)) & np.uint64(1)).astype(np.int32)) for s in (40, 50)]
            for gap in range(1, NEIGHBOURS + 1):
                near = text[gap:] == text[:-gap]
                for at, sign in places:
                    np.add.at(total, row[:-gap] + at[gap:], sign[gap:] * near)
                    np.add.at(total, row[gap:] + at[:-gap], sign[:-gap] * near)
            length, data = _packed_in_parts(total.reshape(-1, WIDTH))
            shard, edges = mapped.shard_edges(tokens, bits)
            ends = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(shard), mapped.stretches(tokens, edges), mapped.stretches(length, edges),
                                              mapped.stretches(data, ends[edges])], ["shard", "tokens", "length", "data"])
    return run


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The file of each shard from rows sorted by shard."""
    def built(number: int, totals: mapped.Totals) -> pa.RecordBatch:
        tokens, sums = totals.total()
        length, data = _packed_in_parts(sums)
        blob = mapped.pack({"tokens": tokens, "ends": np.concatenate([[0], np.cumsum(length, dtype=np.int64)]), "data": data}, shard=number)
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([blob], pa.binary())], ["shard", "blob"])

    number, totals = None, None
    for batch in batches:
        for shard, *values in zip(*batch.columns, strict=True):
            if shard.as_py() != number:
                if totals:
                    yield built(number, totals)
                number, totals = shard.as_py(), mapped.Totals(PART)
            tokens, length, data = (np.frombuffer(v.as_py(), kind) for v, kind in zip(values, (np.uint64, np.uint16, np.uint8), strict=True))
            totals.add(tokens, _unpacked(length, data))
    if totals:
        yield built(number, totals)


@cache
def _open(files: mapped.Files) -> dict[int, dict[str, np.ndarray]]:
    return {head["shard"]: table for head, table in map(mapped.unpack, files.paths())}


@dataclass(frozen=True)
class WordVectors:
    """The sum that all documents give each token, by the token's hash."""

    files: mapped.Files
    bits: int

    def sums(self, tokens: np.ndarray) -> np.ndarray:
        """A row for each of the sorted ``tokens``, zero for those without a vector."""
        tables, out = _open(self.files), np.zeros((len(tokens), WIDTH), np.int64)
        shards, edges = mapped.shard_edges(tokens, self.bits)
        for number, a, b in zip(shards.tolist(), edges[:-1], edges[1:], strict=True):
            if (table := tables.get(number)) is None:
                continue
            at = np.searchsorted(table["tokens"], tokens[a:b])
            found = np.flatnonzero(table["tokens"][np.minimum(at, len(table["tokens"]) - 1)] == tokens[a:b])
            begin, end = table["ends"][at[found]], table["ends"][at[found] + 1]
            length = end - begin
            place = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
            out[a + found] = _unpacked(length, table["data"][place])
        return out


def word_vectors(docs: DataFrame) -> WordVectors:
    """The vectors of all tokens in the ``text`` of ``docs``."""
    bits = mapped.shard_bits(docs)
    if bits is None:
        return WordVectors(mapped.Files(), 1)
    rows = docs.select("text").mapInArrow(_sums(bits), "shard bigint, tokens binary, length binary, data binary")
    tables = rows.repartition("shard").sortWithinPartitions("shard").mapInArrow(_tables, "shard bigint, blob binary")
    return WordVectors(mapped.store(tables, "words")[0], bits)


def _with_features(docs: DataFrame, vectors: WordVectors, result: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
                   schema: str) -> DataFrame:
    """What ``result`` makes of the documents and their features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, offsets in tx.slices(batches):
            yield result(batch, features(raw, offsets, vectors))

    return docs.mapInArrow(run, schema)


def features(raw: np.ndarray, offsets: np.ndarray, vectors: WordVectors) -> np.ndarray:
    """(texts, FEATURES): the pooled word vectors and nine shares of each text."""
    n = len(offsets) - 1
    out = np.zeros((n, FEATURES), np.float32)
    hashes, start, end, text = _tokens(raw, offsets)
    count = np.bincount(text, minlength=n)
    size = np.diff(offsets)
    tokens, row = np.unique(hashes, return_inverse=True)
    units = np.zeros((len(tokens), WIDTH), np.float32)
    for at in range(0, len(tokens), PART):
        sums = vectors.sums(tokens[at:at + PART])
        units[at:at + PART] = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
    for at in range(0, len(text), PART):  # pooled in parts, to keep the gathered vectors small
        owner = text[at:at + PART]
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        out[owner[first], :WIDTH] += np.add.reduceat(units[row[at:at + PART]], first, axis=0)
    per_token = lambda x: np.bincount(text, weights=x, minlength=n) / np.maximum(count, 1)
    out[:, :WIDTH] /= np.maximum(count, 1)[:, None]
    again = lambda gap: np.concatenate([np.zeros(min(gap, len(text)), bool),
                                        (hashes[gap:] == hashes[:-gap]) & (text[gap:] == text[:-gap])])
    owner = np.repeat(np.arange(n), size)
    per_byte = lambda table: np.bincount(owner, weights=table[raw], minlength=n) / np.maximum(size, 1)
    order = np.lexsort((hashes, text))
    seen = np.zeros(len(text), bool)
    seen[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    out[:, WIDTH:] = np.stack([per_token(again(1)), per_token(again(2)), per_token(seen), per_token(_SIGN[raw[start]]),
                               per_token(np.minimum(end - start, 40)) / 10, per_byte(_UPPER), per_byte(_DIGIT),
                               per_byte(_SIGN), np.log1p(count) / 10], axis=1)
    return out


@dataclass
class Network:
    """Scores from standardised features, two layers and a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    last: np.ndarray
    last_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        h = np.maximum(np.clip((x - self.mean) / self.scale, -8, 8) @ self.hidden + self.hidden_bias, 0)
        return h @ self.last + self.last_bias

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def train(x: np.ndarray, y: np.ndarray, units: int = 32, epochs: int = 60, seed: int = 7) -> Network:
    """A network fitted by Adam on nine tenths of the rows; the rest sets its temperature."""
    rng = np.random.default_rng(seed)
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-4, rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], units)),
                  np.zeros(units), rng.normal(0, units ** -0.5, units), 0.0) if len(x) else None
    if net is None or y.min() == y.max():
        share = np.clip(y.mean() if len(y) else 0.5, 1e-6, 1 - 1e-6)
        return Network(np.zeros(FEATURES), np.ones(FEATURES), np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1),
                       float(np.log(share / (1 - share))))
    held = rng.random(len(x)) < 0.1
    z, t = np.clip((x[~held] - net.mean) / net.scale, -8, 8), y[~held]
    weights = [net.hidden, net.hidden_bias, net.last, np.zeros(1)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step = 0
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(len(z)), len(z) // 256 + 1):
            step += 1
            h = np.maximum(z[rows] @ weights[0] + weights[1], 0)
            p = 1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -50, 50)))
            d = (p - t[rows]) / len(rows)
            back = np.outer(d, weights[2]) * (h > 0)
            slopes = [z[rows].T @ back, back.sum(axis=0), h.T @ d, np.array([d.sum()])]
            for w, (m, v), g in zip(weights, moments, slopes, strict=True):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * 0.96 ** epoch * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    net.hidden, net.hidden_bias, net.last, net.last_bias = *weights[:3], float(weights[3][0])
    if held.any():
        logits, t = net.logits(x[held]), y[held]
        loss = lambda temp: np.mean(np.logaddexp(0, logits / temp) - t * logits / temp)
        net.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return net


def _chosen(labels: DataFrame, sample: int) -> DataFrame:
    """(doc_id, label) of about ``sample`` labelled documents at most. The bound lets them be sent to the texts."""
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    share = min(1.0, sample / max(known.count(), 1))
    return F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < int(share * 1_000_003) + (share == 1.0)))


def _learn(known: DataFrame) -> Network:
    """A network from the rows (doc_id, label, x)."""
    rows = known.toPandas().sort_values("doc_id")
    x = np.stack(rows["x"].to_list()).astype(np.float64) if len(rows) else np.zeros((0, FEATURES))
    return train(x, rows["label"].to_numpy(np.float64))


def _lists(x: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), FEATURES).cast(pa.list_(pa.float32()))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[WordVectors, Network]:
    """Word vectors from all ``docs``; a network from those with a ``label`` (0 or 1) in ``labels`` (doc_id, label)."""
    vectors = word_vectors(docs)

    def result(batch: pa.RecordBatch, x: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), _lists(x)], ["doc_id", "label", "x"])

    known = docs.select("doc_id", "text").join(_chosen(labels, sample), "doc_id")
    return vectors, _learn(_with_features(known, vectors, result, "doc_id bigint, label double, x array<float>"))


def score(docs: DataFrame, model: tuple[WordVectors, Network]) -> DataFrame:
    """``docs`` with ``score`` double: the probability of label 1. A column ``score`` of docs is replaced."""
    docs = docs.drop("score")
    vectors, net = model

    def result(batch: pa.RecordBatch, x: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(net.scores(x).astype(np.float64))], [*batch.schema.names, "score"])

    return _with_features(docs, vectors, result, f"{tx.schema_of(docs)}, score double")


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """A fixed fold for each id: crc32 of its decimal text, modulo ``folds``."""
    return (F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds).cast("int")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that a classifier trained on ``labels`` scores at ``threshold`` or more; columns unchanged."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    scored = score(docs.select("doc_id", "text", others), fit(docs, labels))
    return scored.where(F.col("score") >= threshold).select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
