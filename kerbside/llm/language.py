"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language's texts in order. A
document's own most frequent n-grams are compared with each profile by
out-of-place distance: the sum of the differences in rank, where an n-gram
missing from the profile counts as out of place by the profile's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.words import text_chunks

PROFILE = 300
LONGEST = 3
#: Labelled texts that profiles are learned from at most, nearly, chosen by a hash of the text.
SAMPLE = 50_000
UNKNOWN = "und"
_SPACE = np.uint64(32)
_BITS = np.uint64(21)

_fold: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For each character below U+20000: its lower-case letter, or a space if it is none; later ones count as letters."""
    if not _fold:
        chars = map(chr, range(0x20000))
        _fold.append(np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in chars], dtype=np.uint64))
    return _fold[0]


class Profiles(NamedTuple):
    """n-grams in any profile, sorted, and their rank in each language's."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text as lower-case letters, with one space between words and around the text."""
    for _, _, data, offsets in text_chunks(column):
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        heads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
        table = _letters()
        folded = np.where(points < len(table), table[np.minimum(points, len(table) - 1)], points.astype(np.uint64))
        for a, b in zip(heads[:-1], heads[1:], strict=True):
            own = np.concatenate(([_SPACE], folded[a:b], [_SPACE]))
            yield own[np.concatenate(([True], (own[1:] != _SPACE) | (own[:-1] != _SPACE)))]


def _grams(letters: np.ndarray) -> np.ndarray:
    """All n-grams of up to LONGEST characters, packed into integers, but for the lone space."""
    runs, found = letters, [letters[letters != _SPACE]]
    for n in range(1, LONGEST):
        runs = (runs[:-1] << _BITS) | letters[n:]
        found.append(runs)
    return np.concatenate(found)


def _counted(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = np.sort(found)
    at = np.flatnonzero(np.concatenate((found[:1] == found[:1], found[1:] != found[:-1])))
    return found[at], np.diff(np.append(at, len(found)))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(at, 256) for whole in batches for at in range(0, len(whole), 256)):
        languages = np.array(batch.column(0).to_pylist())
        grams = [_grams(x) for x in _texts(batch.column(1))]
        for language in np.unique(languages):
            found, count = _counted(np.concatenate([grams[i] for i in np.flatnonzero(languages == language)]))
            yield pa.RecordBatch.from_arrays([pa.array([str(language)] * len(found)), pa.array(found.view(np.int64)),
                                              pa.array(count)], ["lang", "gram", "n"])


def learn_profiles(texts: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Profiles:
    """The PROFILE most frequent n-grams of each language; ties go to the smaller n-gram. Null labels and texts are left out."""
    known = texts.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    share = min(1.0, sample / max(1, known.count()))
    part = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int((1 << 20) * share)
    counts = (known.where(part).mapInArrow(_count_by_language, "lang string, gram long, n long")
                   .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    top = (counts.withColumn("rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY n DESC, gram)") - 1)
                 .where(F.col("rank") < PROFILE).select("lang", "gram", "rank").toPandas())
    languages = sorted(top["lang"].unique())
    grams, at = np.unique(top["gram"].to_numpy(dtype=np.int64), return_inverse=True)
    ranks = np.full((len(grams), len(languages)), PROFILE, dtype=np.int32)
    ranks[at, np.searchsorted(languages, top["lang"])] = top["rank"]
    return Profiles(languages, grams.view(np.uint64), ranks)


def identify(texts: pa.Array, profiles: Profiles) -> pa.Array:
    """(lang_pred, score) of each text; ties go to the language that sorts first."""
    names, scores = [], []
    for letters in _texts(texts):
        if len(letters) < 2 or not profiles.languages:
            names.append(UNKNOWN)
            scores.append(0.0)
            continue
        found, count = _counted(_grams(letters))
        top = found[np.argsort(-count, kind="stable")[:PROFILE]]
        at = np.minimum(np.searchsorted(profiles.grams, top), len(profiles.grams) - 1)
        ranks = np.where((profiles.grams[at] == top)[:, None], profiles.ranks[at], PROFILE)
        missing = ranks == PROFILE
        distance = np.where(missing, PROFILE, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(distance.argmin())
        names.append(profiles.languages[best])
        scores.append(1 - float(distance[best]) / (PROFILE * len(top)))
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])


def identify_language(docs: DataFrame, profiles: Profiles, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: id, lang_pred and score, from 0 to 1, which falls with the distance to the profile.

    lang_pred is ``und`` and the score 0 if the text is null or has no letter, or if no
    language is known. Only the text is looked at; repeated rows each get their row.
    """
    found = F.arrow_udf(lambda texts: identify(texts, profiles), "lang_pred string, score double")
    return docs.select(F.col(id_col).alias("doc_id"), found(F.col(text)).alias("found")).select("doc_id", "found.*")
