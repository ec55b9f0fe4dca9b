"""The corpus pipeline: from raw documents to balanced shards of a clean, mixed training corpus.

Each stage takes (spark, docs, folder of tables) and works on all that the one
before it kept. Between stages the documents are written to the cluster's shared
folder and read back, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm import decontamination, jobs, mixing, sharding, similarity, toxicity
from kerbside.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose expected severity of toxic language is low."""
    return toxicity.without_toxic(docs, jobs.toxicity_grades(spark, base))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of similar texts."""
    return similarity.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontamination.without_leaks(docs, jobs.table(spark, base, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix needs them: some twice, and few of low quality."""
    return mixing.mixed_documents(docs, jobs.domain_labels(spark, base), jobs.MIX, jobs.SPARE, growth=None)


def place_in_shards(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with the shard they go to; copies made by the mix share one."""
    return sharding.with_shard(docs, shards=jobs.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar texts", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_domains),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies the stages to the table documents and returns the sharded corpus."""
    docs = jobs.table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"pipeline-{name.replace(' ', '-')}")
    return docs
