"""Licence scan: MinHash bands over overlapping text windows find known notices, exact containment verifies them.

A notice may be a line in a long text, so texts are cut into short windows that
overlap. A band is the smallest hash of a window's shingles under one hash
function. A band in common with a notice means a shingle in common, with few
false hits, so bands have one row. A window that holds one shingle of a notice
among WINDOW shares a band with probability 1 - (1 - 1/WINDOW)**BANDS, which is 0.986,
and every shingle lies in two windows. A longer common passage is found nearly always.

A notice of fewer than SHINGLE words is a single shingle of its own length. Its only band
would be the hash of that shingle, so the texts' runs of that length are looked up directly.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
WINDOW = 8
STRIDE = 4
BANDS = 32
CONTAINED = 0.8

# Standard notices by SPDX identifier, as their licences and stewards word them. What has no identifier has a LicenseRef.
NOTICES = {
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
            " the following conditions are met"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3",
                "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}


_KNOWN = "license string, notice int, _text string"


def _notice_words(notice: str) -> list[str]:
    return re.findall(r"[^\W_]+", notice.lower())


def _needed_words(notices: list[str]) -> list[str]:
    """Words such that any text containing enough of a notice's shingles has one of them.

    A notice is settled once its chosen words lie in more shingles than a match may lack.
    """
    shingles = [[words[i:i + SHINGLE] for i in range(max(1, len(words) - SHINGLE + 1))] for words in map(_notice_words, notices)]
    chosen: list[str] = []
    while open_ := [s for s in shingles
                    if sum(any(w in chosen for w in x) for x in s) <= (1 - CONTAINED) * len(s)]:
        common = Counter(w for s in open_ for w in {w for x in s for w in x} - set(chosen))
        chosen.append(max(common, key=lambda w: (common[w] * len(w) ** 2, w)))
    return chosen


def _with_shingles(texts: DataFrame, text: str, length: int = SHINGLE) -> DataFrame:
    """Adds _shingles, the hashes of each run of ``length`` words; a word is a run of letters and digits."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    runs = F.expr(f"transform(sequence(1, greatest(1, size(_words) - {length - 1})), i -> xxhash64(slice(_words, i, {length})))")
    return texts.withColumn("_words", words).where(F.size("_words") >= length).withColumn("_shingles", runs)


def _bands(start: str, stride: int) -> Column:
    """The bands of each window: its smallest shingle hash under each hash function."""
    lows = ", ".join(f"array_min(transform(slice(_shingles, s, {WINDOW}), x -> xxhash64(x, {i})))" for i in range(BANDS))
    return F.expr(f"transform(sequence(1, size(_shingles), {stride}), s -> struct(s AS {start}, array({lows}) AS bands))")


def _with_words(docs: DataFrame, known: list[tuple[str, int, str]]) -> DataFrame:
    """The documents that hold a word which any match of the known notices must contain."""
    low = F.lower("_text")
    needed = F.lit(False)
    for word in _needed_words([notice for _, _, notice in known]):
        needed = needed | low.contains(word)
    return docs.where(needed)


def _long_hits(docs: DataFrame, known: list[tuple[str, int, str]]) -> DataFrame:
    """(doc_id, _row, license, _start, containment) of notices of SHINGLE words or more, for each band that finds one."""
    # Only a number tells one version of a licence from another, so a shingle that holds it must be there.
    numbered = F.expr(f"filter(_shingles, (x, i) -> exists(slice(_words, i + 1, {SHINGLE}), w -> w RLIKE '^[0-9]+$'))")
    listed = _with_shingles(docs.sparkSession.createDataFrame(known, _KNOWN), "_text").withColumn("_numbered", numbered)
    bands = [r[0] for r in listed.select(F.explode(_bands("s", 1)).alias("w")).select(F.explode("w.bands")).distinct().collect()]
    table = F.broadcast(listed.select("license", "notice", F.col("_shingles").alias("_known"), "_numbered", F.explode(_bands("s", 1)).alias("w"))
                              .select("license", "notice", "_known", "_numbered", F.explode("w.bands").alias("_band")).distinct())
    windows = _with_shingles(_with_words(docs, known), "_text").select(
        "doc_id", F.xxhash64("_text").alias("_row"), "_shingles", F.explode(_bands("_start", STRIDE)).alias("_window"))
    hits = (windows.select("doc_id", "_row", "_shingles", F.col("_window._start").alias("_start"),
                           F.explode(F.array_distinct(F.filter("_window.bands", lambda b: b.isin(bands)))).alias("_band"))
                   .join(table, "_band"))
    near = F.expr(f"slice(_shingles, greatest(1, _start - size(_known)), 2 * size(_known) + {WINDOW})")
    share = F.size(F.array_intersect(near, F.col("_known"))) / F.size(F.array_distinct("_known"))
    versioned = (F.size("_numbered") == 0) | F.arrays_overlap(near, F.col("_numbered"))
    return hits.where(versioned).select("doc_id", "_row", "license", "_start", share.alias("containment"))


def _short_hits(docs: DataFrame, known: list[tuple[str, int, str]], length: int) -> DataFrame:
    """The same for each place of the notices of ``length`` words, which is less than SHINGLE."""
    listed = _with_shingles(docs.sparkSession.createDataFrame(known, _KNOWN), "_text", length)
    table = F.broadcast(listed.select("license", F.element_at("_shingles", 1).alias("_shingle")).distinct())
    # The outer form keeps Spark from filtering by the size of _shingles, for which it would split the text once per word.
    runs = _with_shingles(_with_words(docs, known), "_text", length).select(
        "doc_id", F.xxhash64("_text").alias("_row"), F.posexplode_outer("_shingles").alias("_place", "_shingle"))
    return runs.join(table, "_shingle").select("doc_id", "_row", "license", (F.col("_place") + 1).alias("_start"),
                                               F.lit(1.0).alias("containment"))


def find_licenses(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                  notices: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per document and licence whose notice it holds: id, license, containment and first_shingle.

    containment is the share of the notice's five-word shingles in the text around the
    place found, at least 0.8, and a number in the notice must be there; the best place counts, and first_shingle is the earliest
    window, in words from 0, that found the notice. A notice of fewer than five words must stand
    in the text whole, and first_shingle is its first word. Documents without a notice, null and empty
    texts have no row. Rows repeated with the same id and text give one row per licence. A notice
    without words is an error. Other columns are ignored.
    """
    of_length: dict[int, list[tuple[str, int, str]]] = {}
    for name, all_ in (notices or NOTICES).items():
        for number, notice in enumerate(all_):
            length = min(SHINGLE, len(_notice_words(notice)))
            if not length:
                raise ValueError(f"a notice of {name} has no words")
            of_length.setdefault(length, []).append((name, number, notice))
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("_text"))
    hits = reduce(DataFrame.unionByName, [_long_hits(read, known) if length == SHINGLE else _short_hits(read, known, length)
                                          for length, known in sorted(of_length.items())])
    return (hits.where(F.col("containment") >= CONTAINED)
                .groupBy("doc_id", "_row", "license").agg(F.max("containment").alias("containment"),
                                                          (F.min("_start") - 1).alias("first_shingle")).drop("_row"))
