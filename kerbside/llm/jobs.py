"""Corpus jobs: each takes (spark, folder), reads whole tables and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import (
    attribution,
    collisions,
    decontamination,
    exact,
    extraction,
    language,
    licenses,
    mixing,
    sharding,
    similarity,
    toxicity,
)
from kerbside.session import bound_text_batches

SHARDS = 8
#: The mix that a model is trained on: four languages, and a little of the low-quality text.
MIX = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.12, "low_quality": 0.01}
#: Domains that may lose text to reach the mix.
SPARE = frozenset({"low_quality"})


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    bound_text_batches(spark)
    return spark.read.parquet(f"{base}/{name}.parquet")


def toxicity_grades(spark: SparkSession, base: str) -> DataFrame:
    """(doc_id, grade) of the labelled documents; the labels know two grades, 0 and 1."""
    return table(spark, base, "labels").select("doc_id", F.col("toxic").alias("grade"))


def domain_labels(spark: SparkSession, base: str) -> DataFrame:
    """(doc_id, domain) of the labelled documents: their language, or low_quality."""
    quality = table(spark, base, "labels").select("doc_id", "quality")
    domain = F.when(F.col("quality") == 0, "low_quality").otherwise(F.col("lang"))
    return table(spark, base, "documents").select("doc_id", "lang").join(quality, "doc_id").select("doc_id", domain.alias("domain"))


def count_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every line of every document."""
    return attribution.tokens_by_line(table(spark, base, "documents"))


def scan_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.find_licenses(table(spark, base, "documents"))


def mark_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document, whether it stays and which equal document stays instead."""
    return exact.mark_duplicates(table(spark, base, "documents"))


def find_benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """For every document, its words that also stand in benchmark items."""
    return decontamination.find_leaks(table(spark, base, "documents"), table(spark, base, "benchmark")).drop("row_key")


def plan_mix(spark: SparkSession, base: str) -> DataFrame:
    """For every document, its likeliest domain and how often it is taken to reach the mix."""
    return mixing.mix(table(spark, base, "documents"), domain_labels(spark, base), MIX, SPARE, growth=None)


def plan_shards(spark: SparkSession, base: str) -> DataFrame:
    """For every document, its place in shards of nearly equal bytes; equal texts share a shard."""
    found = sharding.assign_shards(table(spark, base, "documents"), shards=SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, from profiles that leave out a quarter of the ids."""
    docs = table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = language.learn_profiles(docs.where(~held_out))
    found = language.identify_language(docs, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def grade_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The expected severity of toxic language in every document."""
    return toxicity.score_toxicity(table(spark, base, "documents"), toxicity_grades(spark, base))


def join_similar(spark: SparkSession, base: str) -> DataFrame:
    """For every document, its class of near copies and its number of links."""
    return similarity.similar_texts(table(spark, base, "documents"))


def extract_pages(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_text(table(spark, base, "pages"))


def mark_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the group of near copies it belongs to and whether it stays."""
    return collisions.near_duplicates(table(spark, base, "documents"))
