"""Groups of words that are spelled almost alike, such as a word and its misspellings.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Such
an edit changes the word's letter counts little: it adds at most one letter and takes away at
most one, a distance of at most two. So near words are found by range searches in k-d trees
over letter counts, one tree for each word length, searched by the words of that length and
by those one letter shorter. A branch is left out if its box of letter counts is too far
away; the words of the leaves that remain are compared letter by letter.

The tops of the trees are built from a sample of the words and cut the vocabulary into cells.
Each word belongs to one cell and visits the others within its reach, and each cell's task
builds and searches the rest of its tree. The sample only decides how even the cells are:
every pair of near words meets in just one cell, whatever the cuts.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, of which A-Z are lower-cased.
Null and empty texts have none. Of two near words with equal counts, the first in code-point
order ranks higher.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm import text as tx
from webtally.session import work_dir

LETTERS = np.array([chr(b).isalpha() and b < 0x80 or b == 0xC3 for b in range(256)])
#: Bytes of text from which words are counted at once.
COUNTED_BYTES = 8 << 20
#: Letter counts are kept for a-z and for six groups of accented letters. Grouping brings words closer, never apart.
GROUPS = np.array([b - 97 if 97 <= b < 123 else 26 + b % 6 for b in range(256)])
N_GROUPS = 32
#: Words in a leaf, words meant for a cell, and words in the sample that the cells are cut by.
LEAF, CELL, SAMPLE = 64, 20_000, 200_000


def letter_bytes(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes where both bytes of U+00C0 to U+00FF are 0xC3, so that ``LETTERS`` tells all letters' bytes."""
    marked = data.copy()
    marked[1:][data[:-1] == 0xC3] = 0xC3
    return marked


def word_counts(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of all words of the column ``text`` with enough letters and occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in tx.slices(batches, size=COUNTED_BYTES):
            marked = letter_bytes(data)
            start, end, _ = tx.word_spans(marked, offsets, LETTERS)
            accents = np.concatenate([[0], np.cumsum(marked == 0xC3)])
            size = end - start
            long = size - (accents[end] - accents[start]) // 2 >= min_letters
            edges = np.zeros(len(data) + 1, np.int8)
            edges[start[long]] += 1
            edges[end[long]] -= 1
            letters = tx.LOWER[data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]]
            at = np.concatenate([[0], np.cumsum(size[long])]).astype(np.int64)
            words = pa.LargeStringArray.from_buffers(int(long.sum()), pa.py_buffer(at), pa.py_buffer(letters))
            found = pc.value_counts(words)
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")],
                                             ["word", "n"])

    return (docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def letter_matrix(words: np.ndarray, length: int) -> np.ndarray:
    """One row of letters for each of ``words`` (Latin-1 bytes), which have ``length`` letters each."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word has the letters of each group: a row a group, a column a word.

    Counts stop at 100, which again only brings words closer.
    """
    n = len(letters)
    cells = GROUPS[letters] * n + np.arange(n)[:, None]
    return np.minimum(np.bincount(cells.ravel(), minlength=N_GROUPS * n), 100).astype(np.int8).reshape(N_GROUPS, n)


def cut(counts: np.ndarray) -> tuple[int, int] | None:
    """(group, least count of the upper half) that halves the words best; None if all have equal counts."""
    group = int(counts.var(1, dtype=np.float32).argmax())
    low, middle, high = counts[group].min(), int(np.median(counts[group])), counts[group].max()
    return None if low == high else (group, max(middle, low + 1))


class Reach:
    """Words that search a tree, with what their way down has cost them.

    ``more`` and ``fewer`` are letters that a word lacks, or has too many of, for the boxes it
    went into. A replaced letter allows one of each, an inserted one (``longer``) only a lack.
    """

    def __init__(self, words: np.ndarray, more: np.ndarray, fewer: np.ndarray, low: np.ndarray, high: np.ndarray,
                 longer: bool):
        self.words, self.more, self.fewer, self.low, self.high, self.longer = words, more, fewer, low, high, longer

    @classmethod
    def start(cls, words: np.ndarray, longer: bool) -> Reach:
        none = np.zeros(len(words), np.int16)
        return cls(words, none, none, np.zeros(N_GROUPS, np.int16), np.full(N_GROUPS, 100, np.int16), longer)

    def into(self, counts: np.ndarray, group: int, least: int, upper: bool) -> Reach:
        """Those that reach the words with at least (``upper``) or fewer than ``least`` letters of ``group``."""
        has = counts[group][self.words].astype(np.int16)
        low, high, more, fewer = self.low, self.high, self.more, self.fewer
        if upper:
            more = more + np.maximum(least - has, 0) - np.maximum(low[group] - has, 0)
            low = low.copy()
            low[group] = max(least, low[group])
        else:
            fewer = fewer + np.maximum(has - least + 1, 0) - np.maximum(has - high[group], 0)
            high = high.copy()
            high[group] = min(least - 1, high[group])
        near = (more <= 1) & (fewer <= (0 if self.longer else 1))
        return Reach(self.words[near], more[near], fewer[near], low, high, self.longer)


def grow(counts: np.ndarray, size: float) -> tuple | int:
    """The top of a tree whose ends hold about ``size`` of the sampled words: nested (group, least, upper, lower)."""
    at = cut(counts) if counts.shape[1] > size else None
    if not at:
        return 0
    upper = counts[at[0]] >= at[1]
    return *at, grow(counts[:, upper], size), grow(counts[:, ~upper], size)


def ends(tree: tuple | int, reach: Reach, counts: np.ndarray, name: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(end of ``tree``, words that reach it); an end is named by the turns that lead to it."""
    if not tree:
        yield name, reach.words
        return
    group, least, upper, lower = tree
    yield from ends(upper, reach.into(counts, group, least, True), counts, 2 * name + 1)
    yield from ends(lower, reach.into(counts, group, least, False), counts, 2 * name)


def home(tree: tuple | int, counts: np.ndarray) -> np.ndarray:
    """The end of ``tree`` that each word belongs to."""
    out = np.ones(counts.shape[1], np.int64)
    todo = [(tree, np.arange(len(out)))]
    while todo:
        tree, words = todo.pop()
        if tree:
            upper = counts[tree[0]][words] >= tree[1]
            out[words] = 2 * out[words] + upper
            todo += [(tree[2], words[upper]), (tree[3], words[~upper])]
    return out


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which words of ``a`` (rows) and ``b`` (columns), all of one length, differ in just one letter."""
    differ = np.zeros((len(a), len(b)), np.min_scalar_type(a.shape[1]))
    for x, y in zip(a.T, b.T):
        differ += x[:, None] != y
    return differ == 1


def one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which words of ``b`` (columns) are a word of ``a`` (rows) with one letter more.

    That is so if the equal letters from the start and those from the end make up the shorter word.
    """
    size = a.shape[1]
    equal = np.zeros((len(a), len(b)), np.min_scalar_type(2 * size))
    for at, others in ((range(size), b), (range(size - 1, -1, -1), b[:, 1:])):
        run = np.ones(equal.shape, bool)
        for k in at:
            run &= a[:, k, None] == others[:, k]
            equal += run
    return equal >= size


def near_pairs(letters: np.ndarray, counts: np.ndarray, searching: np.ndarray,
               searching_counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(searching word, near word) numbers, from a k-d tree over the words of ``letters``."""
    longer = letters.shape[1] > searching.shape[1]
    compare = one_inserted if longer else one_replaced
    todo = [(np.arange(len(letters)), Reach.start(np.arange(len(searching)), longer))]
    while todo:
        words, reach = todo.pop()
        if not len(reach.words):
            continue
        at = cut(counts[:, words]) if len(words) > LEAF else None
        if at:
            upper = counts[at[0]][words] >= at[1]
            todo += [(words[upper], reach.into(searching_counts, *at, True)),
                     (words[~upper], reach.into(searching_counts, *at, False))]
            continue
        for k in range(0, len(words), LEAF):
            leaf = words[k:k + LEAF]
            box, has = counts[:, leaf], searching_counts[:, reach.words]
            lacks = np.maximum(box.min(1)[:, None] - has, 0).sum(0, dtype=np.int16)
            extra = np.maximum(has - box.max(1)[:, None], 0).sum(0, dtype=np.int16)
            visitors = reach.words[(lacks <= 1) & (extra <= (0 if longer else 1))]
            a, b = np.nonzero(compare(searching[visitors], letters[leaf]))
            yield visitors[a], leaf[b]


def search_cell(rows: pa.Table) -> pa.Table:
    """Near words within one cell.

    ``rows``: word, n, and whether the cell is the word's ``home``. A row of the result gives a word, how many
    near words were met here and the one that ranks highest; words at home have one even without near words.
    """
    rows = rows.sort_by([("n", "descending"), ("word", "ascending")])  # a word's place is its rank
    size = pc.utf8_length(rows["word"]).to_numpy()
    words = np.array([w.encode("latin-1") for w in rows["word"].to_pylist()], object)
    at_home = rows["home"].to_numpy()
    home_at, found, best = np.flatnonzero(at_home), np.zeros(len(words), np.int64), np.full(len(words), len(words))
    if len(home_at):
        length = size[home_at[0]]
        letters = letter_matrix(words[home_at], length)
        counts = letter_counts(letters)
        for own in (length, length - 1):
            visitors = np.flatnonzero(size == own)
            if not len(visitors) or not own:
                continue
            visiting = letter_matrix(words[visitors], own)
            for a, b in near_pairs(letters, counts, visiting, letter_counts(visiting)):
                a, b = visitors[a], home_at[b]
                found += np.bincount(a, minlength=len(words))
                np.minimum.at(best, a, b)
                if own < length:
                    found += np.bincount(b, minlength=len(words))
                    np.minimum.at(best, b, a)
    keep = np.flatnonzero(at_home | (found > 0))
    form = pa.array(best[keep], mask=best[keep] == len(words))
    return pa.table({"word": rows["word"].take(keep), "n": rows["n"].take(keep), "n_near": found[keep],
                     "near": rows["word"].take(form), "near_n": rows["n"].take(form)})


def _by_length(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, places, letter counts) of the words of each length."""
    size = pc.utf8_length(batch["word"]).to_numpy()
    words = np.array([w.encode("latin-1") for w in batch["word"].to_pylist()], object)
    for length in np.unique(size):
        at = np.flatnonzero(size == length)
        yield int(length), at, letter_counts(letter_matrix(words[at], length))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, n_near, near, near_n) of distinct ``words`` (word, n): near words and the most frequent of them."""
    total = words.count()
    share = -(-total // SAMPLE) or 1
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0).select("word").toArrow()
    trees = {length: grow(counts, CELL / share) for length, _, counts in _by_length(sample)}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sent = [(np.zeros(0, np.int64),) * 4]
            for length, at, counts in _by_length(batch):
                own = home(trees.get(length, 0), counts)
                for tree, longer in ((length, False), (length + 1, True)):
                    start = Reach.start(np.arange(len(at)), longer)
                    for cell, visitors in ends(trees.get(tree, 0), start, counts):
                        sent.append((at[visitors], np.full(len(visitors), tree), np.full(len(visitors), cell),
                                     (own[visitors] == cell) & (not longer)))
            at, length, cell, at_home = map(np.concatenate, zip(*sent))
            part = batch.take(pa.array(at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(length), pa.array(cell), pa.array(at_home.astype(bool)), part["word"], part["n"]],
                ["length", "cell", "home", "word", "n"])

    found = (words.mapInArrow(send, "length bigint, cell bigint, home boolean, word string, n bigint")
             .groupBy("length", "cell")
             .applyInArrow(search_cell, "word string, n bigint, n_near bigint, near string, near_n bigint"))
    # Of several cells' best near words the most frequent wins, then the first in order.
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near"))).alias("best")
    return (found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best)
            .select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")))


def _roots(forms: DataFrame, path: str) -> DataFrame:
    """(word, root) of ``forms`` (word, form): where following forms ends.

    Each pass doubles the steps that a word has followed. Words that have met their root don't take part any more.
    """
    spark = forms.sparkSession
    up = forms.select("word", F.coalesce("form", "word").alias("root"), F.col("form").isNull().alias("done"))
    k = 0
    while True:
        up.write.parquet(f"{path}/pass={k}")
        up = spark.read.parquet(f"{path}/pass={k}")
        open_words = up.where(~F.col("done"))
        if open_words.isEmpty():
            return up.select("word", "root")
        ahead = up.select(F.col("word").alias("root"), F.col("root").alias("next"), F.col("done").alias("last"))
        moved = open_words.join(ahead, "root").select("word", F.col("next").alias("root"), F.col("last").alias("done"))
        up = up.where("done").unionByName(moved)
        k += 1


def variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of distinct ``words`` (word, n).

    ``form`` is the most frequent near word if it is at least ``ratio`` (over 1) times as frequent as the word,
    else null. ``root`` is where following forms ends: the word itself if it has none. Words that share a root
    are one group.
    """
    spark, path = words.sparkSession, work_dir(words.sparkSession, "spelling")
    words.write.parquet(f"{path}/words")
    near_words(spark.read.parquet(f"{path}/words")).write.parquet(f"{path}/near")
    led = F.col("near_n") >= ratio * F.col("n")
    found = spark.read.parquet(f"{path}/near").select("word", "n", "n_near", F.when(led, F.col("near")).alias("form"),
                                                      F.when(led, F.col("near_n")).alias("form_n"))
    return found.join(_roots(found.select("word", "form"), path), "word")
