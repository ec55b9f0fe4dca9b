"""Rows picked by key equal those of a plain join, whatever the filter lets through."""

import pytest
from pyspark.sql import functions as F

from kerbside.llm import sieve


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_sieve_equals_joins(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    rows = spark.range(3000).select("id", F.xxhash64("id").alias("k")).union(spark.sql("SELECT -1L, CAST(NULL AS BIGINT)"))
    wanted = spark.range(0, 3000, 7).select(F.xxhash64("id").alias("k"))
    assert {r["id"] for r in sieve.without(rows, F.col("k"), wanted).collect()} == {i for i in range(3000) if i % 7} | {-1}
    maybe = [r["id"] for r in sieve.possible(rows, F.col("k"), wanted).collect()]
    assert set(maybe) >= set(range(0, 3000, 7)) and (words == 1 or len(maybe) < 500)
    assert sieve.without(rows, F.col("k"), wanted.limit(0)).count() == 3001
