"""Spelling variants: every word of a corpus with its commoner near words, by bit-sliced comparison.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Such words have half of their letters in common at the start or at the end, so
words meet in buckets by their halves. In a bucket, an index holds for each position and letter
the set of words that have it, as bits. Reading a word letter by letter, a few
bitwise operations keep the sets of all words that agree so far without error and
with one error: a replaced letter stays in step, an inserted or deleted one compares
with positions shifted by one. 64 words are compared at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.groups import whole_groups
from kerbside.llm.storage import stored
from kerbside.llm.words import LOWER, text_chunks

LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A form must be so many times as frequent as its variant.
RATIO = 2
#: Runs of the letters A to Z, a to z and U+00C0 to U+00FF, as UTF-8 bytes.
LETTERS = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\xBF])+")
#: Words counted in a task before the counts are passed on.
COUNTED = 1 << 18
#: Words compared with each other at once, and words that a bucket's index may hold in one task.
BLOCK = 1024
INDEX = 8192


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch.column(0)):
            low, bounds = LOWER[data].tobytes(), offsets.tolist()
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                counts.update(LETTERS.findall(low, start, end))
            if len(counts) > COUNTED:
                yield out()
                counts.clear()
    if counts:
        yield out()


def count_words(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """(word, n): how often each run of letters occurs, with A to Z lowered; null texts have none."""
    return (docs.select(F.col(text)).mapInArrow(_counts, "word string, n long").where(F.length("word") >= least_length)
                .groupBy("word").agg(F.sum("n").alias("n")))


def in_buckets(words: DataFrame, least_length: int) -> DataFrame:
    """The words under each half that a near word may share: (shorter, side, piece, word, n).

    ``shorter`` is the length of the shorter word of a pair, so a word stands
    under its own length and the one below. side is 0 for the start and 1 for the end.
    """
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("shorter")
    half = F.floor(F.col("shorter") / 2).cast("int")
    sides = F.array(F.struct(F.lit(0).alias("side"), F.expr("left(word, shorter div 2)").alias("piece")),
                    F.struct(F.lit(1).alias("side"), F.expr("right(word, shorter - shorter div 2)").alias("piece")))
    return (words.select("word", "n", lengths).where(F.col("shorter") >= least_length).where(half > 0)
                 .select("shorter", "word", "n", F.inline(sides)))


class _Index:
    """Bitsets over the words of a block: which have a value at a position."""

    def __init__(self, columns: list[np.ndarray]):
        self.tables = [self._table(column) for column in columns]

    @staticmethod
    def _table(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values, at = np.unique(column, return_inverse=True)
        bits = np.zeros((len(values) + 1, -(-len(column) // 64) * 64), dtype=bool)  # the last row is for values that no word has
        bits[at, np.arange(len(column))] = True
        return values, np.packbits(bits, axis=1, bitorder="little").view(np.uint64)

    def having(self, position: int, wanted: np.ndarray) -> np.ndarray:
        values, bits = self.tables[position]
        at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
        return bits[np.where(values[at] == wanted, at, len(values))]


def _letters(words: np.ndarray, width: int) -> np.ndarray:
    """Code points of each word, 0 beyond its end."""
    return np.ascontiguousarray(words.astype(f"<U{width}")).view(np.uint32).reshape(len(words), width)


def near_words(queries: np.ndarray, query_groups: np.ndarray, index: np.ndarray, index_groups: np.ndarray, shorter: int,
               by_end: np.ndarray) -> np.ndarray:
    """Whether each query (row) is near each word of the index (column) in its group.

    Only pairs whose shorter word has ``shorter`` letters count. Where ``by_end`` is set, pairs that
    also share their first half are left out, since they meet by that one too.
    """
    width = shorter + 2
    letters = _letters(index, width)
    lengths = np.count_nonzero(letters, axis=1)
    found = _Index([*letters.T, index_groups, lengths])
    near = np.zeros((len(queries), -(-len(index) // 64)), dtype=np.uint64)
    query_letters = _letters(queries, width)
    query_lengths = np.count_nonzero(query_letters, axis=1)
    for length in (shorter, shorter + 1):
        rows = np.flatnonzero(query_lengths == length)
        if not len(rows):
            continue
        exact = found.having(width, query_groups[rows])
        replaced, inserted, deleted, first_half = (np.zeros_like(exact) for _ in range(4))
        for i in range(length):
            letter = query_letters[rows, i]
            here = found.having(i, letter)
            if length == shorter:
                replaced = (replaced & here) | (exact & ~here)
                inserted = (inserted | exact) & found.having(i + 1, letter)
            else:
                deleted = (deleted & found.having(i - 1, letter) | exact) if i else exact
            exact = exact & here
            if i + 1 == shorter // 2:
                first_half = exact
        same, longer = (found.having(width + 1, np.array([n])) for n in (shorter, shorter + 1))
        hit = (replaced & same) | ((inserted | exact) & longer) if length == shorter else deleted & same
        near[rows] = hit & ~np.where(by_end[rows, None], first_half, np.uint64(0))
    return np.unpackbits(near.view(np.uint8), axis=1, bitorder="little", count=len(index)).view(bool)


def _compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """For each word with near words: their number, and the most frequent of them."""
    words, n = np.array(rows["word"].to_pylist(), dtype=object).astype(str), rows["n"].to_numpy()
    group, side, indexed = rows["group"].to_numpy(), rows["side"].to_numpy(), rows["indexed"].to_numpy()
    own = np.flatnonzero(indexed)
    own = own[np.lexsort((words[own], -n[own]))]  # so that the first near word is the one to name
    shorter = rows["shorter"][0].as_py()
    for at in range(0, len(words), BLOCK):
        part = slice(at, at + BLOCK)
        near = near_words(words[part], group[part], words[own], group[own], shorter, side[part] == 1)
        hits = np.flatnonzero(near.any(axis=1))
        best = own[near[hits].argmax(axis=1)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words[part][hits].tolist(), pa.string()), pa.array(near[hits].sum(axis=1), pa.int64()),
             pa.array(-n[best], pa.int64()), pa.array(words[best].tolist(), pa.string())], ["word", "n_near", "minus_n", "near"])


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in whole_groups(batches, "group", BLOCK):
        lengths = rows["shorter"].to_numpy()
        groups = rows["group"].to_numpy()
        heads = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
        start = 0
        for head, end in zip(heads, [*heads[1:], len(rows)], strict=True):
            if head > start and (lengths[head] != lengths[start] or end - start > 2 * BLOCK):
                yield from _compare(rows.slice(start, head - start))
                start = head
        yield from _compare(rows.slice(start))


def best_near_words(words: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(word, n_near, near, near_n): the number of near words and the most frequent one; words without any are left out."""
    rows = in_buckets(words, least_length)
    keys = ["shorter", "side", "piece"]
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / INDEX).cast("int").alias("parts"), F.count(F.lit(1)).alias("size"))
    # The words of a large bucket are looked up in several indexes, each in a task of its own.
    met = (rows.join(sizes.where("size > 1"), keys).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("shorter", "side", F.xxhash64(*keys, "part").alias("group"), "word", "n",
                       (F.pmod(F.xxhash64("word"), "parts") == F.col("part")).alias("indexed")))
    found = (met.repartition("group").sortWithinPartitions("shorter", "group")
                .mapInArrow(_compare_groups, "word string, n_near long, minus_n long, near string"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "near")).alias("best"))
                 .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.minus_n")).alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the links from word to form end; each round doubles the distance looked ahead."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """Every word of the corpus with the word it is a variant of: word, form, root, n, n_near, form_n.

    Words are runs of letters of ``least_length`` or more that occur ``least_count`` times or more.
    The form of a word is its most frequent near word (of several, the first in
    code-point order) if that is at least ``ratio`` times as frequent; root follows the forms to
    the last one and is the word itself if it has none. Null and empty texts have no words,
    repeated rows count each time, and a table without words gives an empty result.
    Other columns are ignored.
    """
    if ratio < 2 or least_length < 2:
        raise ValueError("ratio and least_length must be at least 2")
    words = stored(count_words(docs, text, least_length).where(F.col("n") >= least_count), "words")
    is_variant = F.col("near_n") >= ratio * F.col("n")
    near = stored(words.join(best_near_words(words, least_length), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_variant, F.col("near")).alias("form"),
        F.when(is_variant, F.col("near_n")).alias("form_n")), "near-words")
    roots = last_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
