"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy on the UTF-8 bytes.

A word is a run of digits, letters a to z (A to Z are lowered first) and
non-ASCII characters. Texts are handled in chunks of half a megabyte, so a
task's memory does not depend on the batch; one longer text is one chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[ord("0"):ord("9") + 1] = IN_WORD[ord("a"):ord("z") + 1] = IN_WORD[128:] = True

BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be inverted modulo 2**64
GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers: list[np.ndarray] = []


class Words(NamedTuple):
    """Words of the texts ``first_row`` to ``last_row`` (excluded) of a column."""

    first_row: int
    last_row: int
    hashes: np.ndarray     # of each word
    first: np.ndarray      # index of each text's first word, and the number of words at the end
    data: np.ndarray       # lowered bytes of the chunk
    offsets: np.ndarray    # of each text in data
    starts: np.ndarray     # byte range of each word
    ends: np.ndarray
    sums: np.ndarray       # prefix sums from which any byte range is hashed

    def hash_of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * powers(len(self.data))[1][starts])


def said_again(words: Words) -> np.ndarray:
    """For each word, whether the one before it in the same text is the same."""
    again = np.zeros(len(words.hashes), dtype=bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    heads = words.first[:-1]
    again[heads[heads < len(again)]] = False
    return again


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def powers(n: int) -> list[np.ndarray]:
    """BASE**i and its inverse for i = 0..n, modulo 2**64; kept for later chunks."""
    if not _powers or len(_powers[0]) <= n:
        size = max(n, CHUNK_BYTES) + 1
        _powers.clear()
        for factor in (BASE, pow(BASE, -1, 1 << 64)):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            _powers.append(np.multiply.accumulate(table))
    return _powers


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, bytes, offsets) of slices of a text column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, last, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def words_of(column: pa.Array, in_word: np.ndarray = IN_WORD) -> Iterator[Words]:
    """The words of each chunk; ``in_word`` says of each lowered byte whether it belongs to a word."""
    for first_row, last_row, data, offsets in text_chunks(column):
        low = LOWER[data]
        inside = in_word[low]
        heads = offsets[:-1][offsets[:-1] < len(low)]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        starts[heads] = inside[heads]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        tails = heads[heads > 0] - 1
        ends[tails] = inside[tails]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(len(low) + 1, dtype=np.uint64)
        np.cumsum((low.astype(np.uint64) + np.uint64(1)) * powers(len(low))[0][:len(low)], out=sums[1:])
        found = Words(first_row, last_row, np.zeros(0, np.uint64), np.searchsorted(starts, offsets), low, offsets,
                      starts, ends, sums)
        yield found._replace(hashes=found.hash_of(starts, ends))


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each position on; k - 1 shorter than the input."""
    if len(hashes) < k:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:len(hashes) - k + 1].copy()
    for i in range(1, k):
        out = out * GRAM_BASE + hashes[i:len(hashes) - k + 1 + i]
    return mixed(out)
