"""Balanced shards: longest-processing-time scheduling of groups that must stay together.

Equal texts form a group. A group larger than a small share of the corpus is
a unit of its own; all smaller groups are pooled into a fixed number of units by
their text's hash. Units, sorted by size, go to the least-loaded shard through a
heap. The units are a bounded summary, whatever the size of the corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.storage import stored

#: Pools for small groups. A group is scheduled on its own from 1/POOLS of all bytes on,
#: so there are at most POOLS such groups.
POOLS = 4096
#: Runs of rows that are numbered separately within each shard.
RUNS = 512


def longest_first(sizes: dict, shards: int) -> dict:
    """Unit to shard: units by falling size, each to the shard with the fewest bytes so far."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = heapq.heappop(loads)
        placed[unit] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def _sized(docs: DataFrame, text: str) -> DataFrame:
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    return docs.withColumns({"_size": size, "_group": F.xxhash64(F.coalesce(F.col(text), F.lit("")))})


def _placed(sized: DataFrame, shards: int, pools: int) -> DataFrame:
    """Adds a shard column to rows with _size and _group; what is broadcast has at most two entries per pool."""
    spark = sized.sparkSession
    groups = stored(sized.groupBy("_group").agg(F.sum("_size").alias("bytes")), "shard-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    pool = F.pmod("_group", F.lit(pools))
    large = F.col("bytes") * pools >= F.lit(total)
    units = (groups.groupBy(large.alias("alone"), F.when(large, F.col("_group")).otherwise(pool).alias("unit"))
                   .agg(F.sum("bytes").alias("bytes")).collect())
    placed = longest_first({(u["alone"], u["unit"]): u["bytes"] for u in units}, shards)

    def side(alone: bool, key: str, shard: str) -> DataFrame:
        rows = [(unit, place) for (own, unit), place in placed.items() if own is alone]
        return F.broadcast(spark.createDataFrame(rows, f"{key} long, {shard} int"))

    return (sized.withColumn("_pool", pool)
                 .join(side(True, "_group", "_own"), "_group", "left").join(side(False, "_pool", "_pooled"), "_pool", "left")
                 .withColumn("shard", F.coalesce("_own", "_pooled")))


def with_shard(docs: DataFrame, text: str = "text", shards: int = 8, pools: int = POOLS) -> DataFrame:
    """The rows with a shard column (0 to shards - 1); equal texts share a shard, and null counts as empty.

    A column named shard is replaced. The texts themselves are not shuffled.
    """
    columns = [c for c in docs.columns if c != "shard"]
    return _placed(_sized(docs.select(columns), text), shards, pools).select(*columns, "shard")


def assign_shards(docs: DataFrame, text: str = "text", id_col: str = "doc_id", shards: int = 8,
                  pools: int = POOLS) -> DataFrame:
    """One row per input row: id, size, text_crc32, shard and slot.

    size is the text's UTF-8 bytes plus 1 (null: 1). slot numbers the rows of a shard
    from 0 without gaps, repeated rows and null ids included. An empty table gives an
    empty result.
    """
    rows = _sized(docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("_text")), "_text").select(
        "doc_id", "_size", "_group", F.crc32(F.coalesce(F.col("_text"), F.lit(""))).alias("text_crc32"))
    run = F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)).cast("int")
    placed = _placed(stored(rows, "shard-rows"), shards, pools).withColumn("_run", run)
    counts = sorted((r["shard"], r["_run"], r["count"]) for r in placed.groupBy("shard", "_run").count().collect())
    before, last, seen = [], None, 0
    for shard, number, count in counts:
        seen = seen if shard == last else 0
        before.append((shard, number, seen))
        seen, last = seen + count, shard
    starts = F.broadcast(docs.sparkSession.createDataFrame(before, "shard int, _run int, _before long"))
    place = F.expr("row_number() OVER (PARTITION BY shard, _run ORDER BY doc_id, text_crc32, _size)")
    return (placed.withColumn("_place", place).join(starts, ["shard", "_run"])
                  .select("doc_id", F.col("_size").alias("size"), "text_crc32", "shard",
                          (F.col("_before") + F.col("_place") - 1).alias("slot")))
