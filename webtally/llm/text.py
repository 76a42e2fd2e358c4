"""Vectorised work on the UTF-8 bytes of many texts at once.

A text column's Arrow buffers already hold its texts as one run of bytes with
offsets. The helpers here find and hash all words of such a run with a few numpy
passes instead of a Python step per word. ``slices`` bounds the memory: a slice
holds about ``SLICE_BYTES`` of text, or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 2 << 20

#: Byte classes. White space is the six ASCII characters 0x09-0x0D and 0x20.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[*range(0x09, 0x0E), 0x20]] = False
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)

_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets of each text in them); a null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    n = len(column)
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + n + 1] if n else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Record batches cut to about ``size`` bytes of text, with their bytes and offsets."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(text))
        row, n = 0, batch.num_rows
        while row < n:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            yield (batch.slice(row, end - row), data[offsets[row]:offsets[end]],
                   offsets[row:end + 1] - offsets[row])
            row = end


def word_spans(data: np.ndarray, offsets: np.ndarray,
               in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text number) of every maximal run of ``in_word`` bytes; runs end with their text."""
    inside = in_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[first], ends[last] = inside[first], inside[last]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, "right") - 1


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` gets the hash of any span in constant time."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans' bytes: equal bytes give equal hashes in any text, task or run."""
    back = _power_table(pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def rolling_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """The hash, as by ``span_hashes``, of the ``size`` bytes from every position on."""
    back = _power_table(pow(_BASE, -1, 1 << 64), len(sums))
    return mix((sums[size:] - sums[:-size]) * back[:len(sums) - size] + np.uint64(size))


def schema_of(df: DataFrame) -> str:
    """The columns of ``df`` as the text that ``mapInArrow`` takes."""
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema)
