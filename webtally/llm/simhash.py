"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint bit is set if more than half of the text's word shingles have it set in
their XXH64 hash. Two documents are linked when their fingerprints differ in at most
``radius`` bits; linked documents, directly or through others, form a group.

Equal fingerprints are folded into one first. Cut into ``radius + 2`` bands, two linked
fingerprints agree in at least two bands, so only fingerprints that share two bands meet
in a bucket. A bucket is compared bit-sliced: bit plane ``b`` holds bit ``b`` of all its
fingerprints side by side. One exclusive-or of a plane with its shifted self compares all
neighbours at a distance at once, carry-save counters add the differing bits up, and a
comparison ends as soon as every lane is beyond the radius. A bucket reports a tree of links
for each group inside it, not all its pairs.

A bucket with more than ``BLOCK`` fingerprints is split into blocks; each pair of blocks
is its own row, so a large group of near copies spreads over many tasks without losing a
link.

Defined results: null, empty and blank texts have fingerprint zero and are linked like any
others; a text with fewer words than a shingle is hashed whole; a group without any doc_id has a
null ``component_id``. Of each group one row stays, also where ids repeat or are missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm import text as tx
from webtally.operators.graph import connected_components
from webtally.session import checkpoint_root

BITS = 64
BLOCK = 4096
SEED = 42
_SPACE = np.full(1, 0x20, np.uint8)


def fingerprint(data: np.ndarray, start: list[int], end: list[int], shingle: int) -> int:
    """Fingerprint of one text; ``data`` has its words one space apart, at [start, end)."""
    if not start:
        return 0
    raw, h = data.tobytes(), xxhash.xxh64_intdigest
    ends = end[shingle - 1:] or end[-1:]
    hashes = np.array([h(raw[a:b], SEED) for a, b in zip(start, ends, strict=False)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, digest, fp bigint): XXH64 digest and fingerprint of every document's whole text, as signed 64-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw, offsets in tx.slices(batches):
            data = tx.LOWER[raw]
            start, end, owner = tx.word_spans(data, offsets, tx.NOT_SPACE)
            # Move the words together, one space apart.
            sizes = end - start + 1
            to = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(start - to, sizes)
            joined = np.concatenate([data, _SPACE])[at]
            joined[to + sizes - 1] = 0x20
            first = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            fps = []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                base = to[a] if a < b else 0
                fps.append(fingerprint(joined[base:to[b - 1] + sizes[b - 1]] if a < b else joined[:0],
                                       (to[a:b] - base).tolist(), (to[a:b] + sizes[a:b] - 1 - base).tolist(), shingle))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(np.array(fps, np.uint64).view(np.int64))],
                ["doc_id", "digest", "fp"])

    return (docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")
            .mapInArrow(run, "doc_id bigint, digest bigint, fp bigint"))


def close_pairs(fps: np.ndarray, radius: int, split: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j), i < j, of fingerprints that differ in at most ``radius`` bits.

    With ``split``, only pairs between the first ``split`` fingerprints and the others.
    Lane ``i`` of a shifted comparison holds the distance of fingerprints ``i`` and ``i + shift``.
    """
    n = len(fps)
    bits = np.unpackbits(fps.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    order = np.argsort(np.abs(bits.mean(axis=0) - 0.5))  # the most varied planes first: lanes drop out early
    planes = [int.from_bytes(np.packbits(bits[:, b], bitorder="little").tobytes(), "little") for b in order]
    width = (radius + 1).bit_length()
    for shift in range(1, n):
        lanes = n - shift
        alive = (1 << lanes) - 1
        if split:  # i below split, i + shift not
            alive = (1 << min(split, lanes)) - 1
            alive &= -1 << max(0, split - shift)
        counters = [0] * width
        for plane in planes:
            carry = (plane ^ (plane >> shift)) & alive
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over = alive
            for k in range(width):  # lanes that have reached radius + 1
                over &= counters[k] if (radius + 1) >> k & 1 else ~counters[k]
            alive &= ~over
            if not alive:
                break
        if alive:
            found = np.unpackbits(np.frombuffer(alive.to_bytes(lanes // 8 + 1, "little"), np.uint8), bitorder="little")
            i = np.flatnonzero(found)
            yield i, i + shift


def _tree(fps: np.ndarray, radius: int, split: int) -> list[tuple[int, int]]:
    """Links that join what ``close_pairs`` joins, one less than members for each group."""
    parent = list(range(len(fps)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links = []
    for many in close_pairs(fps, radius, split):
        for i, j in zip(*(x.tolist() for x in many), strict=True):
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, j))
    return links


def _bands(radius: int) -> list[int]:
    """Bit masks of all pairs of bands; linked fingerprints agree under at least one."""
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    band = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(band, 2)]


def links(prints: DataFrame, radius: int = 2, block: int = BLOCK) -> DataFrame:
    """Links (src, dst) between distinct fingerprints ``fp``, enough to join every group.

    prints: one row for each fingerprint, with its ``node`` number.
    """
    masks = F.array(*(F.lit(m) for m in _bands(radius)))
    keyed = prints.select("fp", "node", F.posexplode(masks).alias("band", "mask")) \
        .select("band", F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "fp", "node")
    sizes = keyed.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Block a fingerprint belongs to, and the pairs of blocks it takes part in: one pair where a bucket has one block.
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("fp"), blocks).cast("int")
    rows = (keyed.join(sizes, ["band", "key"])
            .select("band", "key", "fp", "node", own.alias("own"),
                    F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
            .groupBy("band", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
            .agg(F.collect_list(F.struct("own", "fp", "node")).alias("members"))
            .select("i", "j", "members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            members = batch.column("members")
            flat = members.flatten()
            own, fp, node = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            ends = np.cumsum([0, *members.value_lengths().to_numpy()])
            for row in range(batch.num_rows):
                at = slice(ends[row], ends[row + 1])
                i, j = batch.column("i")[row].as_py(), batch.column("j")[row].as_py()
                order = np.lexsort((fp[at], own[at]))
                split = int((own[at] == i).sum()) if i != j else 0
                if i != j and split in (0, len(order)):
                    continue
                ids = node[at][order]
                for a, b in _tree(fp[at][order].view(np.uint64), radius, split):
                    src.append(ids[a])
                    dst.append(ids[b])
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    return rows.mapInArrow(compare, "src bigint, dst bigint")


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """(doc_id, digest, fp, component, component_id) of every document; ``component`` is never null."""
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint(eager=True)
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    # Fingerprints are the nodes: unlike ids, they are never null and stand for one text each.
    found = connected_components(links(distinct.select("fp", F.col("fp").alias("node")), radius))
    joined = (distinct.join(found.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first", F.coalesce("component", "fp").alias("component")))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(joined.join(smallest, "component").select("fp", "component", "component_id"), "fp")


def groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fp, component_id): every document with the smallest doc_id of its group."""
    return _grouped(docs, shingle, radius).select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each group, the one with the smallest doc_id; columns unchanged.

    Rows without doc_id come last. Of rows with the same doc_id the one whose text has the smallest digest
    stays; of rows that repeat both, any one.
    """
    same = _grouped(docs, shingle, radius).groupBy("component", "doc_id", "digest").agg(F.count(F.lit(1)).alias("n"))
    first = (same.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest", "n")).alias("first"))
             .select(F.col("first.doc_id").alias("id"), "first.digest", "first.n").checkpoint(eager=True))

    def chosen(rows: DataFrame) -> DataFrame:
        return docs.join(rows, docs["doc_id"].eqNullSafe(rows["id"]) & (F.xxhash64(docs["text"]) == rows["digest"]), "left_semi")

    # Few rows repeat both id and text, if any; only these are brought together.
    return chosen(first.where("n = 1")).unionAll(chosen(first.where("n > 1")).dropDuplicates(["doc_id", "text"]))
