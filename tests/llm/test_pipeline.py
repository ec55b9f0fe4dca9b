"""The pipeline end to end, on the smallest table."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def size(docs) -> int:
    return docs.selectExpr("sum(length(text))").first()[0]


def test_stages_hand_on_documents(spark):
    base = data_dir("sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns = docs.columns
    assert len(corpus_pipeline.STAGES) == 5
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = size(docs), corpus_pipeline.stored(stage(spark, docs, base), "test-stage")
        assert docs.columns == columns, name
        assert 0.7 * before < size(docs) < 1.7 * before
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert placed.columns == [*columns, "shard"]
    assert placed.count() == docs.count()
    assert {r[0] for r in placed.select("shard").distinct().collect()} <= set(range(8))
