"""What corpus jobs keep small: batches for Python functions, shuffled n-grams, and passes over the documents."""

from __future__ import annotations

import re
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.llm import jobs, mixing, similarity
from kerbside.llm.storage import stored


def test_long_texts_come_in_small_batches(spark):
    base = tempfile.mkdtemp(prefix="kerbside-batches-")
    spark.range(0, 9_000, 1, 1).select(F.repeat(F.lit("word "), 400).alias("text")).write.parquet(f"{base}/documents.parquet")
    size = F.arrow_udf(lambda texts: pa.array([texts.nbytes] * len(texts)), "long")
    texts = jobs.table(spark, base, "documents")
    assert texts.select(size("text").alias("size")).agg(F.max("size")).first()[0] < 6 << 20


def test_ngrams_are_shuffled_twice_at_most(spark):
    tokens = [F.lit(1).cast("long").alias(f"t{i}") for i in range(similarity.TOKENS)]
    sets = stored(spark.range(100).select(F.col("id").alias("set_key"), F.col("id").alias("place"), F.lit(b"1234").alias("grams")), "test-sets")
    entries = sets.select("set_key", "place", F.lit(1).cast("long").alias("copies"), *tokens)
    places = sets.select("set_key", F.lit(7).cast("long").alias("bucket"), F.lit(0).alias("path"), F.lit(100).cast("long").alias("size"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = spark._jvm.PythonSQLUtils.explainString(
            similarity._compared(places, entries, sets, 4, 0.8)._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*\bgrams#", plan)) == 2


def test_unreachable_mix_takes_few_passes(spark, monkeypatch):
    pick = np.random.default_rng(7)
    chances = pick.dirichlet([0.2, 0.2, 0.2], 600)
    tokens = pick.integers(0, 200, 600)
    members = spark.createDataFrame([(int(t), c.tolist()) for t, c in zip(tokens, chances, strict=True)], "tokens long, chances array<double>")
    passes, rate = [], mixing._rate
    monkeypatch.setattr(mixing, "_rate", lambda plan: passes.append(plan) or rate(plan))
    # No document of y or z may be left out, and they hold more of x than the mix wants.
    found = mixing.fit_rates(members, {"x": 0.02, "y": 0.49, "z": 0.49}, {"x"}, growth=None)
    assert len(passes) <= 10

    # As near to the targets as 25 small steps come.
    now = tokens @ chances
    goal = np.array(mixing.goals(now.tolist(), [0.02, 0.49, 0.49], [True, False, False], None))
    least = np.array([0.0, 1.0, 1.0])[chances.argmax(axis=1)]
    rates = np.ones(600)
    for _ in range(25):
        rates = np.maximum(least, rates + chances @ ((goal - (tokens * rates) @ chances) / now))
    plain = (tokens * rates) @ chances
    wanted = np.array([0.02, 0.49, 0.49])
    assert np.abs(np.array(list(found.shares.values())) - wanted).sum() <= np.abs(plain / plain.sum() - wanted).sum() + 1e-3
    reached = (tokens * mixing._rates(chances, found)) @ chances
    assert list(found.shares.values()) == pytest.approx(reached / reached.sum())
