"""Lookup tables in files of the shared folder that workers map into memory.

A table is split into shards by the upper bits of its 64-bit keys. Tasks add up what all others
found for their shards, and each shard becomes one file. Readers then map the files and touch only the
pages they need: nothing is copied, joined or sent through the driver, and a lost executor's
successor maps the same files. Where the shared folder is storage that can't be mapped, such as an
object store, executors fetch the files first.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from webtally.session import work_dir

#: Bytes of text for each shard of a table made from its words.
SHARD = 4 << 20


def shard_bits(docs: DataFrame) -> int | None:
    """How many upper bits of a key name its shard, by the size of ``text`` in ``docs``. None without rows."""
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    return max(1, (size // SHARD).bit_length()) if rows else None


def shard_edges(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards that sorted ``keys`` belong to, and where each one's keys begin and the last one's end."""
    shard = (keys >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard))
    return shard[edges[:-1]], edges


def stretches(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """What lies between the ``edges`` of ``values``, as binary values."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1,
                                 [None, pa.py_buffer((edges * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


class Totals:
    """Sums by key of numbers or rows of numbers. Repeated keys are added up whenever ``held`` more have come."""

    def __init__(self, held: int):
        self.parts, self.new, self.held = [], 0, held

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.parts.append((keys, n))
        self.new += len(keys)
        if self.new >= self.held:
            self.parts, self.new = [self.total()], 0

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct keys and their sums."""
        if not self.parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys, n = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return keys[first], np.add.reduceat(n[order], first, axis=0)


def pack(arrays: dict[str, np.ndarray], **more: int) -> bytes:
    """One block of bytes: a JSON head of 4096 bytes, then the arrays."""
    places, blocks, at = {}, [], 4096
    for name, array in arrays.items():
        raw = array.tobytes()
        places[name] = (at, len(array), array.dtype.str)
        blocks.append(raw + b"\0" * (-len(raw) % 8))
        at += len(blocks[-1])
    return b"".join([json.dumps({"arrays": places} | more).encode().ljust(4096), *blocks])


def unpack(path: str) -> tuple[dict[str, int], dict[str, np.ndarray]]:
    """Head and arrays of a file that ``pack`` made. The arrays are read as they are used."""
    raw = np.memmap(path, np.uint8, "r")
    head = json.loads(raw[:4096].tobytes())
    return head, {k: raw[at:at + n * np.dtype(kind).itemsize].view(kind) for k, (at, n, kind) in head["arrays"].items()}


@dataclass(frozen=True)
class Files:
    """The files of a table. ``folder``: where executors keep them, if they had to be fetched."""

    names: tuple[str, ...] = ()
    folder: str | None = None

    def paths(self) -> list[str]:
        return [SparkFiles.get(f"{self.folder}/{n}") if self.folder else n for n in self.names]


def _can_be_mapped(path: str) -> bool:
    return path.startswith(("/", "file:"))


def store(shards: DataFrame, name: str) -> tuple[Files, list[Row]]:
    """Writes each row's ``blob`` to a file; the rows' other values, whole numbers, come back with the files."""
    spark = shards.sparkSession
    path = work_dir(spark, name)
    folder = path.rsplit("/", 1)[-1]
    path = f"{path}/{folder}"
    labels = [c for c in shards.columns if c != "blob"]
    # One row is one file, in folders named by the labels: the text writer puts the bytes down as they are.
    shards.withColumn("blob", F.col("blob").cast("string")).write.partitionBy(*labels).text(path, lineSep="\n")
    rows = spark.read.format("binaryFile").load(path).select("path", *labels).orderBy("path").collect()
    if _can_be_mapped(path):
        return Files(tuple(re.sub("^file:/+", "/", r.path) for r in rows)), rows
    spark.sparkContext.addFile(path, recursive=True)
    return Files(tuple(r.path.rsplit(f"/{folder}/", 1)[1] for r in rows), folder), rows
