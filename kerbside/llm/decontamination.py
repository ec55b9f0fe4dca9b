"""Benchmark decontamination by winnowing.

A benchmark item is cut into windows of ten consecutive words; an item of
fewer words is one window. A window's fingerprint is its smallest hash of six
consecutive words, so documents and items that share ten words in a row
choose the same fingerprint, wherever the passage begins. Document windows
whose fingerprint is none of the benchmark's are dropped where they are read; the rest are
joined with the benchmark's windows, and the matches are extended over the
document's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.sieve import without
from kerbside.llm.storage import stored
from kerbside.llm.words import grams, words_of

WINDOW = 10
GRAM = 6
#: Bits of the filter that holds the benchmark's fingerprints: it never takes more than
#: 2**22 bytes. A benchmark that fills it sends more windows to the join, with the same result.
FILTER_BITS = 22

_FOUND = pa.struct([("n_words", pa.int64()), ("windows", pa.list_(pa.struct(
    [("start", pa.int32()), ("length", pa.int32()), ("hash", pa.int64())])))])
_FOUND_DDL = "n_words long, windows array<struct<start: int, length: int, hash: long>>"


def fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of each window of ``length`` words: the smallest hash of its runs of GRAM words."""
    size = min(GRAM, length)
    runs = grams(hashes, size)
    least = runs[:max(0, len(hashes) - length + 1)].copy()
    for i in range(1, length - size + 1):
        np.minimum(least, runs[i:len(least) + i], out=least)
    return least ^ np.uint64(length)


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(1)):
            item, length, window, print_ = [], [], [], []
            for row in range(words.last_row - words.first_row):
                own = words.hashes[words.first[row]:words.first[row + 1]]
                size = min(WINDOW, len(own))
                if size:
                    count = len(own) - size + 1
                    item.append(np.full(count, words.first_row + row))
                    length.append(np.full(count, size, dtype=np.int32))
                    window.append(grams(own, size).view(np.int64))
                    print_.append((fingerprints(own, size) >> np.uint64(64 - FILTER_BITS)).astype(np.int64))
            if item:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(item))), *(pa.array(np.concatenate(x)) for x in (length, window, print_))],
                    ["item_id", "length", "hash", "slot"])


def _candidates(lengths: list[int], wanted: np.ndarray):
    """An Arrow function: number of words, and the windows whose fingerprint the benchmark may have."""
    def find(texts: pa.Array) -> pa.Array:
        parts = []
        for words in words_of(texts):
            rows = words.last_row - words.first_row
            starts, sizes, hashes = [], [], []
            for length in lengths:
                at = np.flatnonzero(wanted[fingerprints(words.hashes, length) >> np.uint64(64 - FILTER_BITS)])
                ends = words.first[np.searchsorted(words.first, at, side="right")]
                at = at[at + length <= ends]  # not across two texts
                starts.append(at)
                sizes.append(np.full(len(at), length, dtype=np.int32))
                runs = np.zeros(len(at), dtype=np.uint64)
                if len(at):
                    runs = grams(words.hashes[at[:, None] + np.arange(length)].T, length)[0]
                hashes.append(runs)
            at, size, run = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, sizes, hashes))
            row = np.searchsorted(words.first, at, side="right") - 1
            order = np.argsort(row, kind="stable")
            at, size, run, row = at[order], size[order], run[order], row[order]
            found = pa.StructArray.from_arrays(
                [pa.array((at - words.first[row]).astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(run.astype(np.uint64).view(np.int64))],
                fields=list(_FOUND[1].type.value_type))
            offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(words.first)), pa.ListArray.from_arrays(pa.array(offsets), found)], fields=list(_FOUND)))
        return pa.concat_arrays(parts) if parts else pa.array([], _FOUND)
    return find


def _slots(items: DataFrame) -> np.ndarray:
    """Whether the benchmark has each fingerprint; Spark packs 64 of them into each row it returns."""
    bits = (items.groupBy(F.expr("slot DIV 64").alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 AS int))")).alias("bits")).toArrow())
    packed = np.zeros((1 << FILTER_BITS) // 64, dtype="<i8")
    packed[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return np.unpackbits(packed.view(np.uint8), bitorder="little").astype(bool)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", id_col: str = "doc_id",
               item_col: str = "item_id") -> DataFrame:
    """One row per document: id, n_words, n_hit, n_items, items_sha256, contaminated and row_key.

    n_hit counts the document's words inside any occurrence of a window of the
    benchmark, n_items the items with such windows; items_sha256 is the SHA-256 of their
    ids, sorted as strings and joined by commas. Null and empty texts have no words.
    Repeated documents each get their row; repeated item ids count once, and items with
    a null id mark words but aren't counted. row_key is the hash of id and text. Other
    columns are ignored; an empty benchmark finds nothing.
    """
    items = stored(benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(text).alias("text"))
                            .mapInArrow(_item_windows, "item_id string, length int, hash long, slot long")
                            .distinct(), "benchmark-windows")
    lengths = [r[0] for r in items.select("length").distinct().collect()]  # 1 to WINDOW
    find = F.arrow_udf(_candidates(lengths, _slots(items)), _FOUND_DDL)
    read = stored(docs.select(F.col(id_col).alias("doc_id"), row_key(id_col, text).alias("row_key"),
                              find(F.col(text)).alias("found")), "document-windows")
    hits = (read.where(F.size("found.windows") > 0).select("row_key", F.inline("found.windows"))
                .join(items.drop("slot"), ["hash", "length"])
                .groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("ranges"),
                                        F.array_sort(F.collect_set("item_id")).alias("items")))
    covered = F.expr("""aggregate(ranges, struct(0L AS upto, 0L AS n),
        (s, r) -> struct(greatest(s.upto, r.start + r.length) AS upto,
                         s.n + greatest(0L, r.start + r.length - greatest(s.upto, r.start)) AS n), s -> s.n)""")
    hits = hits.select("row_key", covered.alias("n_hit"), "items")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return read.join(hits, "row_key", "left").select(
        "doc_id", F.col("found.n_words").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"), F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"), "row_key")


def row_key(id_col: str, text: str):
    """Tells rows apart by id and text; rows equal in both have the same result."""
    return F.xxhash64(F.col(id_col), F.col(text))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The documents that share no window with the benchmark, with their columns."""
    leaks = stored(find_leaks(docs, benchmark, text, id_col).where("contaminated").select("row_key").distinct(), "leaks")
    return without(docs, row_key(id_col, text), leaks)
