"""Token counts of a document's sections, from one encoding of the whole document.

Encoding each section by itself would split tokens that cross a boundary, so the
counts would not add up to the document's. Here the whole text is encoded once,
and token spans are joined with the sections' spans. A token that crosses a
boundary belongs to the section that holds its middle byte, the earlier of two middle ones.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.words import text_chunks

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How text is split before byte pairs are merged; it belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SECTIONS = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.int64()), ("n_shared", pa.int64())])
_encoders: dict[int, tuple] = {}


def _encoder(ranks: bytes) -> tuple:
    """The tokenizer and the length in bytes of each token; built once per process."""
    import tiktoken

    key = hash(ranks)
    if key not in _encoders:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        lengths = np.zeros(max(table.values()) + 1, dtype=np.int64)
        lengths[list(table.values())] = [len(t) for t in table]
        _encoders[key] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), lengths
    return _encoders[key]


def line_starts(data: np.ndarray) -> np.ndarray:
    """Byte offsets at which the lines of a text start; a line holds its line break."""
    starts = np.flatnonzero(data == ord("\n")) + 1
    return np.concatenate(([0], starts[starts < len(data)]))


def count_by_section(starts: np.ndarray, size: int, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens whose middle byte each section holds, and how many of them reach into other sections.

    ``starts`` are the sections' first bytes, ascending from 0, in a text of ``size`` bytes;
    ``lengths`` are the tokens' lengths. Both lists of spans are sorted, so one merge joins them.
    """
    ends = np.cumsum(lengths)
    begins = ends - lengths
    section = np.searchsorted(starts, (begins + ends - 1) // 2, side="right") - 1
    over = (begins < starts[section]) | (ends > np.append(starts[1:], size)[section])
    return np.bincount(section, minlength=len(starts)), np.bincount(section[over], minlength=len(starts))


def _counted(texts: pa.Array, ranks: bytes) -> pa.Array:
    encoding, lengths = _encoder(ranks)
    rows, sizes = [], [0]
    for _, _, data, offsets in text_chunks(texts):
        # A character's first byte is no continuation byte, so this counts characters before each byte.
        chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            own = data[a:b]
            tokens = encoding.encode_ordinary(own.tobytes().decode("utf-8"))
            starts = line_starts(own)
            whole, shared = count_by_section(starts, len(own), lengths[np.array(tokens, dtype=np.int64)])
            edges = chars[a + np.append(starts, len(own))] - chars[a]
            rows.append(np.stack([edges[:-1], edges[1:], whole, shared]))
            sizes.append(len(starts))
    columns = np.concatenate(rows, axis=1) if rows else np.zeros((4, 0), np.int64)
    found = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_SECTIONS))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), found)


def read_ranks(spark: SparkSession, path: str | None = None):
    """A vocabulary's rank file, broadcast to the executors (about a megabyte).

    ``path`` defaults to the multilingual vocabulary in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def tokens_by_line(docs: DataFrame, text: str = "text", id_col: str = "doc_id", ranks_path: str | None = None) -> DataFrame:
    """One row per line of each document: id, line, start_char, end_char, n_tokens and n_shared.

    A line runs up to and including its line break, so the lines tile the text and their
    n_tokens add up to the document's. n_shared counts those of them that reach into
    other lines. A null or empty text is one line without tokens. Repeated rows each
    get their lines; other columns are ignored, and an empty table gives an empty result.
    """
    ranks = read_ranks(docs.sparkSession, ranks_path)
    count = F.arrow_udf(lambda texts: _counted(texts, ranks.value),
                        "array<struct<start: long, end: long, n_tokens: long, n_shared: long>>")
    lines = docs.select(F.col(id_col).alias("doc_id"), count(F.col(text)).alias("lines"))
    return lines.select("doc_id", F.posexplode("lines").alias("line", "_at")).select(
        "doc_id", "line", F.col("_at.start").alias("start_char"), F.col("_at.end").alias("end_char"), "_at.n_tokens", "_at.n_shared")
