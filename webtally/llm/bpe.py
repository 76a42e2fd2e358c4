"""Exact byte-pair encoding by dynamic programming, and decoding.

For every prefix of a piece of text, byte-pair encoding has one last token. A token
``t`` is the last one of a prefix if ``t`` is the whole prefix, or if the last token of
the text before it may stand beside ``t``: no merge would have joined bytes across
their border. An Aho-Corasick automaton, whose suffix links lead through all tokens
that end at a position, proposes the tokens; following the stored last tokens back
from the end gives the ids. The cost is linear in the piece and no merge is replayed.

Merge tables come from a tokenizer file of the ``tokenizers`` library with a
byte-level BPE model. Its contents (a few MB) are broadcast once; each Python worker
builds its tables from them on first use and keeps the ids of pieces it has met.

Defined results: a null or empty text has no ids and decodes to an empty text; the
strings of added tokens stand for those tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from webtally.llm import text as tx

#: How the text is cut into pieces before merging: contractions, words, numbers, other signs, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
#: Pieces and pairs of tokens a worker remembers before it starts afresh.
REMEMBERED = 400_000
NEVER = 1 << 60


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a vocabulary file: itself, or one past U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Codec(dict):
    """Maps a piece of text to the bytes of its ids (32-bit), computing those it has not met."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        pre, model = spec["pre_tokenizer"] or {}, spec["model"]
        if spec["normalizer"] or pre.get("type") != "ByteLevel" or pre["add_prefix_space"] or model["type"] != "BPE":
            raise ValueError("a byte-level BPE tokenizer without normalizer and prefix space is needed")
        signs = _byte_signs()
        of = lambda token: bytes(signs[c] for c in token).decode("latin-1")
        ids = {of(token): i for token, i in model["vocab"].items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (of(x) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges[ids[a], ids[b]] = rank
            self.parts.setdefault(ids[a + b], (rank, ids[a], ids[b]))
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.tokens = ahocorasick.Automaton()
        for token, i in ids.items():
            if i not in self.parts or self.fits(*self.parts[i][1:], whole=self.parts[i][0]):
                self.tokens.add_word(token, (i, len(token)))
        self.tokens.make_automaton()
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.pieces = regex.compile(PIECES)
        spelled = {i: t.encode("latin-1") for t, i in ids.items()} | {i: t.encode() for t, i in self.added.items()}
        table = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.lengths = np.array([len(t) for t in table])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.spelling = np.frombuffer(b"".join(table), np.uint8)

    def fits(self, a: int, b: int, whole: int = NEVER) -> bool:
        """Whether token ``b`` can follow ``a``: no merge older than ``whole`` crosses their border.

        Just left of the border stand, one after the other, the tokens that ``a`` was merged from; each
        lasts until the merge that took it in, and so on the right. A pair that can merge before both are
        taken in would have been merged. Of equal merges the leftmost comes first.
        """
        x, x_end = a, whole
        while True:
            y, y_end = b, whole
            while True:
                rank = self.merges.get((x, y), NEVER)
                if rank < x_end and (rank <= y_end if y_end != whole else rank < whole):
                    return False
                if y not in self.parts:
                    break
                y_end, y, _ = self.parts[y]
            if x not in self.parts:
                return True
            x_end, _, x = self.parts[x]

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        last: list = [None] * (len(data) + 1)
        pairs = self.pairs
        for end, (token, size) in self.tokens.iter(data):
            end += 1
            if last[end] is None:
                if size < end:
                    if last[end - size] is None:
                        continue
                    pair = last[end - size][0], token
                    fits = pairs.get(pair)
                    if fits is None:
                        if len(pairs) >= REMEMBERED:
                            pairs.clear()
                        fits = pairs[pair] = self.fits(*pair)
                    if not fits:
                        continue
                last[end] = token, size
        ids, at = [], len(data)
        while at:
            token, size = last[at]
            ids.append(token)
            at -= size
        out = np.array(ids[::-1], np.int32).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) < 100:
            self[piece] = out
        return out

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as 32-bit integers."""
        parts = self.cut.split(text) if self.cut else [text]
        return b"".join(np.int32(self.added[x]).tobytes() if x in self.added else
                        b"".join([self[piece] for piece in self.pieces.findall(x)]) for x in parts)

    def decode(self, ids: np.ndarray) -> bytes:
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)
        return self.spelling[at].tobytes()


@cache
def _codec(tokenizer_json: str) -> Codec:
    return Codec(tokenizer_json)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _share(spark: SparkSession, tokenizer: str):
    return spark.sparkContext.broadcast(read_tokenizer(tokenizer))


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``ids`` array<int>: the whole ``text`` encoded, no special tokens added.

    tokenizer: path of the tokenizer file. A column ``ids`` of docs is replaced.
    """
    docs = docs.drop("ids")
    shared = _share(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch, _, _ in tx.slices(batches):
            coded = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *(len(x) // 4 for x in coded)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(coded), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    return docs.mapInArrow(run, f"{tx.schema_of(docs)}, ids array<int>")


def decode(coded: DataFrame, tokenizer: str) -> DataFrame:
    """``coded`` with ``decoded`` string: the text that ``ids`` spell (bytes that aren't UTF-8 as U+FFFD)."""
    coded = coded.drop("decoded")
    shared = _share(coded.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [codec.decode(x.values.to_numpy()).decode("utf-8", "replace") if x.is_valid and len(x) else ""
                         for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "decoded"])

    return coded.mapInArrow(run, f"{tx.schema_of(coded)}, decoded string")
