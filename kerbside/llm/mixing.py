"""Mixing a corpus to target weights without knowing each document's domain.

A softmax classifier, fitted on a labelled table, gives each document a chance
for every domain. Documents then get nonnegative rates, such that the expected
tokens of each domain, over all documents, match the targets. The rates are the
least-squares solution found by projected gradient steps; each step is one aggregate
over the documents' chances, and only totals of domains and of pairs of them reach the driver.
Where small steps stall, since a target is hard or impossible to reach, one long step
follows that is solved for, so the passes over the documents stay few for any corpus.
Only domains named as spare may lose documents; all others are taken once at least,
and a target that cannot be met that way is logged.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.storage import stored
from kerbside.llm.words import Words, said_again, words_of

#: Labelled texts that the classifier reads at most, nearly; they are chosen by a hash of their id.
SAMPLE = 3_000
FEATURE_BITS = 15
FIT_STEPS = 80
#: Steps of the rates, and the relative miss of every target at which they stop.
STEPS = 25
CLOSE = 0.002
#: Once a step no longer halves the misses, a last one goes about as far as all small ones would.
LONG_STEP = STEPS
#: Unless a caller sets another limit or none, documents are repeated until the mix has so many times the corpus's tokens at most.
GROWTH = 1.5
#: A domain's share of the mix is logged if it misses its target by more than this part of it.
MISSED = 0.02

_log = logging.getLogger(__name__)


class Domains(NamedTuple):
    """Names of the domains and the classifier's weights, a row for each feature."""

    names: list[str]
    weights: np.ndarray


def _style(words: Words) -> np.ndarray:
    """Per text: share of repeated words, share of bytes that are neither words nor spaces, and 1."""
    rows = words.last_row - words.first_row
    again = said_again(words)
    inside = np.concatenate(([0], np.cumsum(words.ends - words.starts)))[words.first]
    spaces = np.concatenate(([0], np.cumsum((words.data == 32) | (words.data == 10))))[words.offsets]
    size = np.maximum(1, np.diff(words.offsets))
    repeats = np.diff(np.concatenate(([0], np.cumsum(again)))[words.first]) / np.maximum(1, np.diff(words.first))
    return np.stack([repeats, (np.diff(words.offsets) - np.diff(inside) - np.diff(spaces)) / size, np.ones(rows)], axis=1)


class _Features(NamedTuple):
    """Per chunk of texts: each word's feature, each text's first word and its style."""

    number: np.ndarray
    first: np.ndarray
    style: np.ndarray


def _features(words: Words) -> _Features:
    return _Features((words.hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), words.first, _style(words))


def _logits(found: _Features, weights: np.ndarray) -> np.ndarray:
    """Mean weight of the words, plus that of the style."""
    out = found.style @ weights[1 << FEATURE_BITS:]
    for k in range(weights.shape[1]):
        total = np.concatenate(([0.0], np.cumsum(weights[:, k][found.number])))[found.first]
        out[:, k] += np.diff(total) / np.maximum(1, np.diff(found.first))
    return out


def _softmax(logits: np.ndarray) -> np.ndarray:
    chance = np.exp(logits - logits.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def fit_domains(texts: pa.Array, labels: np.ndarray, names: list[str]) -> Domains:
    """Fits the softmax classifier by gradient steps with momentum; without labels all domains are equally likely."""
    size = 1 << FEATURE_BITS
    weights = np.zeros((size + 3, len(names)))
    chunks = [(words.first_row, words.last_row, _features(words)) for words in words_of(texts)]
    truth = np.zeros((len(labels), len(names)))
    truth[np.arange(len(labels)), np.searchsorted(names, labels)] = 1
    speed = np.zeros_like(weights)
    for _ in range(FIT_STEPS if len(labels) else 0):
        slope = -1e-5 * weights * len(labels)
        for first_row, last_row, found in chunks:
            miss = truth[first_row:last_row] - _softmax(_logits(found, weights))
            slope[size:] += found.style.T @ miss
            n = np.diff(found.first)
            for k in range(len(names)):
                slope[:size, k] += np.bincount(found.number, np.repeat(miss[:, k] / np.maximum(1, n), n), minlength=size)
        speed = 0.9 * speed + 20 * slope / len(labels)
        weights += speed
    return Domains(names, weights)


def learn_domains(docs: DataFrame, labelled: DataFrame, names: list[str], text: str = "text", id_col: str = "doc_id",
                  domain: str = "domain", sample: int = SAMPLE) -> Domains:
    """Fits the classifier on about ``sample`` of the labelled documents at most; other labels than ``names`` are left out."""
    labels = labelled.select(F.col(id_col).alias("_id"), F.col(domain).alias("_domain")).where(F.col("_domain").isin(names)).distinct()
    part = F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, sample / max(1, labels.count())))
    chosen = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")).where(part & F.col("_text").isNotNull())
    rows = chosen.join(labels.where(part), "_id").select("_text", "_domain").toArrow()
    return fit_domains(rows["_text"].combine_chunks(), np.array(rows["_domain"].to_pylist(), dtype=object), sorted(names))


def _memberships(texts: pa.Array, model: Domains) -> pa.Array:
    fields = ["tokens", "chances"]
    parts = [pa.StructArray.from_arrays(
        [pa.array(np.diff(words.first)), pa.FixedSizeListArray.from_arrays(
            pa.array(_softmax(_logits(_features(words), model.weights)).ravel()), len(model.names)).cast(pa.list_(pa.float64()))], fields)
        for words in words_of(texts)]
    empty = pa.array([], pa.struct([("tokens", pa.int64()), ("chances", pa.list_(pa.float64()))]))
    return pa.concat_arrays(parts) if parts else empty


class Rates(NamedTuple):
    """The steps that lead to the rates, each domain's least rate of the documents likeliest to be in it, and the shares reached."""

    steps: list[list[float]]
    least: list[float]
    shares: dict[str, float] = {}


def _rates(chances: np.ndarray, plan: Rates) -> np.ndarray:
    """The documents' rates after the steps: from 1 on, each adds the expected push of its domains, but never goes below the least."""
    rates = np.ones(len(chances))
    least = np.array(plan.least)[chances.argmax(axis=1)] if len(chances) else rates
    for push in plan.steps:
        rates = np.maximum(least, rates + chances @ np.array(push))
    return rates


def _rate(plan: Rates) -> Column:
    """The rate, from a column of chances."""
    def find(chances: pa.Array) -> pa.Array:
        return pa.array(_rates(chances.flatten().to_numpy().reshape(-1, len(plan.least)), plan))
    return F.arrow_udf(find, "double")(F.col("chances"))


def _text_rate(model: Domains, plan: Rates, text: str) -> Column:
    """The rate, from a column of texts."""
    def find(texts: pa.Array) -> pa.Array:
        return pa.chunked_array([_rates(_softmax(_logits(_features(words), model.weights)), plan)
                                 for words in words_of(texts)], pa.float64()).combine_chunks()
    return F.arrow_udf(find, "double")(F.col(text))


def goals(now: list[float], share: list[float], spare: list[bool], growth: float | None = GROWTH) -> list[float]:
    """The tokens to reach per domain: at the target shares if no domain but the spare ones loses any.

    If that takes more than ``growth`` times the corpus, domains with too many tokens keep what
    they have, and the others divide the rest in proportion to their targets. Without a limit every
    target is met that the corpus has any tokens for.
    """
    total = max([n / s for n, s, free in zip(now, share, spare, strict=True) if not free and s > 0], default=sum(now)) or sum(now)
    room, kept = total if growth is None else min(total, growth * sum(now)), [not free and not s for s, free in zip(share, spare, strict=True)]
    while True:
        left = room - sum(n for n, k in zip(now, kept, strict=True) if k)
        weight = sum(s for s, k in zip(share, kept, strict=True) if not k)
        goal = [n if k else left * s / weight if weight else 0.0 for n, s, k in zip(now, share, kept, strict=True)]
        over = [k or not free and g < n * (1 - 1e-9) for g, n, k, free in zip(goal, now, kept, spare, strict=True)]
        if over == kept:
            return goal
        kept = over


def _reach(members: DataFrame, plan: Rates) -> tuple[list[float], np.ndarray]:
    """Each domain's expected tokens, and how many more it would get for a small push of each domain."""
    domains = range(len(plan.least))
    tokens, rate, chances = F.col("tokens"), F.col("_rate"), F.col("chances")
    likeliest = F.array_position(chances, F.array_max(chances)).cast("int")
    moves = rate > F.element_at(F.array(*[F.lit(x) for x in plan.least]), likeliest)
    mass = [F.sum(tokens * rate * chances[k]) for k in domains]
    pairs = [F.sum(F.when(moves, tokens * chances[j] * chances[k])) for j in domains for k in range(j + 1)]
    found = [x or 0.0 for x in members.withColumn("_rate", _rate(plan)).agg(*mass, *pairs).first()]
    gain = np.zeros((len(domains), len(domains)))
    gain[np.tril_indices(len(domains))] = found[len(domains):]
    return found[:len(domains)], np.maximum(gain, gain.T)


def _misses(reached: list[float], goal: list[float], now: list[float]) -> np.ndarray:
    """What each domain lacks, in parts of its tokens in the corpus; 0 for domains without any."""
    return np.array([(g - r) / n if n > 0 else 0.0 for r, g, n in zip(reached, goal, now, strict=True)])


def _long_step(members: DataFrame, plan: Rates, reached: list[float], gain: np.ndarray, goal: list[float], now: list[float],
               steps: int) -> tuple[Rates, list[float]]:
    """The plan with one more step, and the tokens reached.

    The push is ``LONG_STEP`` times the misses that are left after it. Newton's method finds it in a few
    passes, for the tokens change linearly with the push until a document meets its least rate.
    """
    push, rest = np.zeros(len(now)), _misses(reached, goal, now)
    size = np.array([n or 1.0 for n in now])
    longer = plan
    for _ in range(steps):
        push = push + np.linalg.solve(gain / size[:, None] + np.eye(len(now)) / LONG_STEP, rest)
        longer = plan._replace(steps=[*plan.steps, push.tolist()])
        reached, gain = _reach(members, longer)
        rest = _misses(reached, goal, now) - push / LONG_STEP
        if (np.abs(rest) * now <= CLOSE / 10 * np.array(goal)).all():
            break
    return longer, reached


def fit_rates(members: DataFrame, targets: dict[str, float], spare: set[str], steps: int = STEPS,
              growth: float | None = GROWTH) -> Rates:
    """The rates for a table with the columns tokens and chances.

    Documents likeliest to be in a domain outside ``spare`` have a rate of 1 at least. Targets that
    are missed are logged: those of domains that the corpus lacks, or that only a loss of such
    documents or a larger growth could meet.
    """
    names = sorted(targets)
    share = [targets[n] / sum(targets.values()) for n in names]

    plan = Rates([], [0.0 if n in spare else 1.0 for n in names])
    now, gain = _reach(members, plan)
    reached, goal, last = now, goals(now, share, [n in spare for n in names], growth), np.inf
    for _ in range(steps):
        if all(abs(r - g) <= CLOSE * g or not n for r, g, n in zip(reached, goal, now, strict=True)):
            break
        push = _misses(reached, goal, now)
        if np.abs(push).max() > last / 2:
            plan, reached = _long_step(members, plan, reached, gain, goal, now, steps)
            break
        last = np.abs(push).max()
        plan.steps.append(push.tolist())
        before, (reached, gain) = reached, _reach(members, plan)
        if all(abs(r - b) <= CLOSE / 10 * g for r, b, g in zip(reached, before, goal, strict=True)):
            break
    for name, wanted, tokens in zip(names, share, reached, strict=True):
        if sum(reached) and abs(tokens / sum(reached) - wanted) > MISSED * wanted:
            _log.warning("the mix misses a target: %s has a share of %.4f instead of %.4f", name, tokens / sum(reached), wanted)
    return plan._replace(shares={n: tokens / (sum(reached) or 1) for n, tokens in zip(names, reached, strict=True)})


def _copies(rate: Column, key: Column) -> Column:
    """Whole copies of a row that its rate stands for; the fraction is settled by a hash of the row."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("int")


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], spare: set[str] = frozenset(),
        text: str = "text", id_col: str = "doc_id", growth: float | None = GROWTH) -> DataFrame:
    """One row per document: id, tokens (words), domain (the likeliest), chance, rate and copies to take.

    ``targets`` gives each domain's weight in the mix; ``labelled`` has an id and a domain. Every document
    is taken once at least, unless its domain is in ``spare``. ``growth`` limits the mix to so many times the
    corpus's tokens, None does not; targets missed for either are logged.
    Null and empty texts have no tokens and keep a rate like any other. Repeated rows each get
    their row, other columns are ignored, and an empty table gives an empty result.
    """
    model = learn_domains(docs, labelled, list(targets), text, id_col)
    find = F.arrow_udf(lambda texts: _memberships(texts, model), "tokens long, chances array<double>")
    members = stored(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text).alias("_key"), find(F.col(text)).alias("found"))
                         .select("doc_id", "_key", "found.*"), "domain-chances")
    names = F.array(*[F.lit(n) for n in model.names])
    return (members.withColumn("rate", _rate(fit_rates(members, targets, set(spare), growth=growth))).withColumn("chance", F.array_max("chances"))
                   .select("doc_id", "tokens", F.element_at(names, F.array_position("chances", F.col("chance")).cast("int")).alias("domain"),
                           "chance", "rate", _copies(F.col("rate"), F.col("_key")).alias("copies")))


def mixed_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], spare: set[str] = frozenset(),
                    text: str = "text", id_col: str = "doc_id", growth: float | None = GROWTH) -> DataFrame:
    """The documents with their columns, each as often as its rate says; nulls, empty texts and repeated rows as in ``mix``."""
    model = learn_domains(docs, labelled, list(targets), text, id_col)
    find = F.arrow_udf(lambda texts: _memberships(texts, model), "tokens long, chances array<double>")
    members = stored(docs.select(find(F.col(text)).alias("found")).select("found.*"), "domain-chances")
    rate = _text_rate(model, fit_rates(members, targets, set(spare), growth=growth), text)
    copies = _copies(F.col("_rate"), F.xxhash64(*[F.col("_row")[c] for c in (id_col, text)]))
    return (docs.select(F.struct(*docs.columns).alias("_row"), rate.alias("_rate")).withColumn("_copies", copies).where("_copies > 0")
                .select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).select("_row.*"))
