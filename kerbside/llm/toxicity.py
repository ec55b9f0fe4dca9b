"""Severity of toxic language: a cumulative-link ordinal regression on sparse word features.

A text is read in overlapping passages; its severity is that of its worst
passage, so a short insult counts in a long text too. A word's features are the
word and its first bytes, which inflected and compounded forms share. All severity
grades share one weight per feature and differ only in their thresholds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.words import Words, said_again, words_of

#: Labelled texts that the fit reads at most, nearly; they are chosen by a hash of their id.
SAMPLE = 5_000
FEATURE_BITS = 18
NO_FEATURE = 0
PREFIXES = (4, 5, 6)
PASSAGE = 40
STRIDE = 20
#: Features found in fewer labelled texts have no weight.
LEAST_TEXTS = 5
#: A feature has no weight unless it makes up for so many misjudged passages (an L1 penalty).
LEAST_GAIN = 3.0
ROUNDS = 6
STEPS = 25
REJECT_FROM = 0.5


class Severity(NamedTuple):
    """weights of the features, and the thresholds between the grades."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray


def _features(words: Words) -> np.ndarray:
    """Feature numbers, one row for each kind and one column for each word; a word said again has none."""
    kinds = [words.hashes, *(words.hash_of(words.starts, np.minimum(words.starts + n, words.ends)) * np.uint64(2 * n + 1)
                             for n in PREFIXES)]
    numbers = np.stack([(x >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for x in kinds])
    numbers[:, said_again(words)] = NO_FEATURE
    return numbers


def _passages(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end word of each text's passages, and the number of the text; texts without words have none."""
    n = np.diff(first)
    count = np.where(n > 0, np.maximum(1, -(-(n - PASSAGE) // STRIDE) + 1), 0)
    text = np.repeat(np.arange(len(n)), count)
    start = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    return start, np.minimum(start + PASSAGE, first[text + 1]), text


def _sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[end] - total[start]


def _scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Each word's weight, summed over its kinds of features one at a time to save memory."""
    score = weights[features[0]]
    for kind in features[1:]:
        score += weights[kind]
    return score


def _chances(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chance of exceeding each threshold."""
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -30, 30)))


def _fit_passages(features: np.ndarray, start: np.ndarray, end: np.ndarray, rank: np.ndarray, weights: np.ndarray,
                  thresholds: np.ndarray, common: np.ndarray, steps: int) -> np.ndarray:
    """Lowers the negative log-likelihood of the passages' grades in place; returns the thresholds.

    Each feature's step is scaled by the passages that have it, so that rare and frequent
    features learn at a like pace; momentum carries on over the steps.
    """
    length = end - start
    owner = np.repeat(np.arange(len(start)), length)
    word = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length - start, length)
    own, heads = features[:, word], np.cumsum(length) - length
    found = sum(np.bincount(kind, minlength=len(weights)) for kind in own)
    pace = common / (0.25 * len(own) * PASSAGE * (found + 3 * LEAST_TEXTS) / 4)
    speed, speed_t = np.zeros(len(weights)), np.zeros(len(thresholds))
    row, cuts = np.arange(len(start)), len(thresholds)
    for _ in range(steps):
        score = np.add.reduceat(_scores(weights, own), heads)
        # A grade's likelihood is the difference of the chances to exceed its two thresholds.
        chance = np.pad(_chances(score, thresholds), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        upper, lower = chance[row, rank], chance[row, rank + 1]
        likely = np.maximum(upper - lower, 1e-9)
        rise, fall = upper * (1 - upper) / likely, lower * (1 - lower) / likely
        by_word = (rise - fall)[owner]
        slope = sum(np.bincount(kind, by_word, minlength=len(weights)) for kind in own)
        speed = 0.9 * speed + pace * slope
        weights += speed
        weights[:] = np.sign(weights) * np.maximum(np.abs(weights) - LEAST_GAIN * pace, 0)
        slope_t = np.bincount(rank + 1, fall, minlength=cuts + 2)[1:-1] - np.bincount(rank, rise, minlength=cuts + 1)[1:]
        speed_t = 0.9 * speed_t + slope_t / len(start)
        thresholds = np.sort(thresholds + speed_t)
    return thresholds


def fit_severity(texts: pa.Array, grades: np.ndarray, rounds: int = ROUNDS, steps: int = STEPS) -> Severity:
    """Fits the regression to passages: first to every fourth, then, round by round, to each text's worst.

    With no more than one grade among the labels the model predicts that grade.
    """
    known = sorted(set(grades.tolist()))
    size = 1 << FEATURE_BITS
    parts, first = [np.zeros((1 + len(PREFIXES), 0), np.int32)], [np.zeros(1, dtype=np.int64)]
    for words in words_of(texts):
        parts.append(_features(words))
        first.append(words.first[1:] + first[-1][-1])
    features, first = np.concatenate(parts, axis=1), np.concatenate(first)
    start, end, text = _passages(first)
    weights = np.zeros(size)
    if len(known) < 2 or not len(text):
        return Severity(known[:1] or [0], weights, np.zeros(0))
    texts_with = np.zeros((len(features), size), dtype=np.int32)
    for a, b in zip(first[:-1], first[1:], strict=True):
        for count, kind in zip(texts_with, features[:, a:b], strict=True):
            count[np.unique(kind)] += 1
    common = (texts_with >= LEAST_TEXTS).any(axis=0)
    common[NO_FEATURE] = False
    heads = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    rank = np.searchsorted(known, grades)
    share = np.clip((rank[:, None] > np.arange(len(known) - 1)).mean(axis=0), 1e-3, 1 - 1e-3)
    thresholds = np.log(1 / share - 1)
    chosen = np.arange(0, len(text), 4)
    for _ in range(rounds):
        thresholds = _fit_passages(features, start[chosen], end[chosen], rank[text[chosen]], weights, thresholds, common, steps)
        score = _sums(_scores(weights, features), start, end)
        best = np.repeat(np.maximum.reduceat(score, heads), np.diff(np.append(heads, len(text))))
        at = np.flatnonzero(score == best)
        chosen = at[np.unique(text[at], return_index=True)[1]]
    return Severity(known, weights.astype(np.float32), thresholds)


def severities(texts: pa.Array, model: Severity) -> pa.Array:
    """Expected grade of each text; texts without words have the lowest."""
    out = []
    for words in words_of(texts):
        start, end, text = _passages(words.first)
        expected = np.full(words.last_row - words.first_row, float(model.grades[0]))
        if len(text):
            score = _sums(_scores(model.weights, _features(words)), start, end)
            heads = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
            chance = _chances(np.maximum.reduceat(score, heads), model.thresholds)
            expected[text[heads]] += chance @ np.diff(np.array(model.grades, dtype=float))
        out.append(pa.array(expected))
    return pa.concat_arrays(out) if out else pa.array([], pa.float64())


def learn_severity(docs: DataFrame, graded: DataFrame, text: str = "text", id_col: str = "doc_id",
                   grade: str = "grade", sample: int = SAMPLE) -> Severity:
    """Fits the model on about ``sample`` of the graded documents at most; null grades and texts are left out."""
    labels = graded.select(F.col(id_col).alias("_id"), F.col(grade).cast("int").alias("_grade")).dropna().distinct()
    among = labels.count()
    part = F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, sample / max(1, among)))
    chosen = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")).where(part & F.col("_text").isNotNull())
    rows = chosen.join(labels.where(part), "_id").select("_text", "_grade").toArrow()
    return fit_severity(rows["_text"].combine_chunks(), rows["_grade"].to_numpy())


def severity_of(model: Severity, text: str = "text") -> Column:
    """The expected severity of a text column."""
    return F.arrow_udf(lambda texts: severities(texts, model), "double")(F.col(text))


def score_toxicity(docs: DataFrame, graded: DataFrame, text: str = "text", id_col: str = "doc_id",
                   grade: str = "grade", reject_from: float = REJECT_FROM) -> DataFrame:
    """One row per document: id, severity (expected grade) and toxic (severity of at least ``reject_from``).

    Null and empty texts have the lowest grade, repeated rows each get their row, and
    other columns are ignored. Without labels nothing is toxic.
    """
    model = learn_severity(docs, graded, text, id_col, grade)
    return (docs.select(F.col(id_col).alias("doc_id"), severity_of(model, text).alias("severity"))
                .withColumn("toxic", F.col("severity") >= reject_from))


def without_toxic(docs: DataFrame, graded: DataFrame, text: str = "text", id_col: str = "doc_id",
                  grade: str = "grade", reject_from: float = REJECT_FROM) -> DataFrame:
    """The documents below ``reject_from``, with their columns."""
    model = learn_severity(docs, graded, text, id_col, grade)
    return docs.where(severity_of(model, text) < reject_from)
