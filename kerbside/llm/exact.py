"""Exact duplicate removal that shuffles only texts that may be repeated.

First pass: every text's hash marks slots of a fixed-size filter, and slots
that were marked more than once are kept. Second pass: a text all of whose
slots were marked more than once may be repeated; only those rows are shuffled
and grouped by their SHA-256. The rest are unique for certain and pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of the filter. It is broadcast as at most ``slots / 64`` rows of two integers.
#: About 16 slots a text keep nearly all unique texts out of the shuffle; with fewer,
#: more rows are shuffled and the result stays the same.
SLOTS = 1 << 26


def _slot(text: Column, probe: int, slots: int) -> Column:
    return F.pmod(F.xxhash64(text, F.lit(probe)), F.lit(slots))


def repeated_slots(texts: DataFrame, text: str, slots: int) -> DataFrame:
    """(word, bits): the filter's slots marked more than once, 64 to a row."""
    marks = texts.select(F.explode(F.array(*[_slot(F.col(text), i, slots) for i in (0, 1)])).alias("slot"))
    seen = marks.groupBy("slot").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bit = F.expr("shiftleft(1L, cast(slot % 64 AS int))")
    return seen.groupBy(F.expr("slot DIV 64").alias("word")).agg(F.bit_or(bit).alias("bits"))


def mark_duplicates(docs: DataFrame, text: str = "text", id_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical; null counts as empty. Of equal texts the row
    with the largest id stays. Rows repeated with the same id and text count in
    group_size, and each is marked as kept. A null id sorts below any other; a
    group with null ids only has a null keep_id and keeps its rows. Other columns
    are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    marked = F.broadcast(repeated_slots(rows, "_text", slots))
    hashed = rows.select("doc_id", F.sha2("_text", 256).alias("text_sha256"),
                         *[_slot(F.col("_text"), i, slots).alias(f"_slot{i}") for i in (0, 1)])
    for i in (0, 1):
        side = marked.select(F.col("word").alias(f"_word{i}"), F.col("bits").alias(f"_bits{i}"))
        hashed = hashed.join(side, F.expr(f"_slot{i} DIV 64") == F.col(f"_word{i}"), "left")
    maybe = F.lit(True)
    for i in (0, 1):
        bit = F.expr(f"shiftright(_bits{i}, cast(_slot{i} % 64 AS int)) & 1L")
        maybe = maybe & (F.coalesce(bit, F.lit(0)) == 1)
    alone = hashed.where(~maybe).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                        F.lit(True).alias("kept"), "text_sha256")
    shared = hashed.where(maybe).select("doc_id", "text_sha256")
    groups = shared.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = shared.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return alone.unionByName(grouped)
