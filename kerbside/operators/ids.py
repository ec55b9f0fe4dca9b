"""Dense, repeatable ids in arrival order.

``monotonically_increasing_id`` depends on partitioning and a global window
runs in one task. Instead the rows are range-partitioned on the order
columns (balanced even when one timestamp is very common, because the
request id splits ties), sorted within each range, and checkpointed so that
positions are fixed. Each range's row count (one small row per partition)
gives its offset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import scratch_root


def max_value(df: DataFrame, column: str) -> int:
    """The largest value of an id column, 0 when empty (one scalar to the driver)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def dense_ids(df: DataFrame, order: list[str], base: int, id_col: str) -> DataFrame:
    """Add ``id_col`` = base + 1, base + 2, ... following the order columns.

    The order columns must be unique together (ts and request_id are). No task ever
    holds more than one range of rows.
    """
    scratch_root(df.sparkSession)
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    part_id = F.spark_partition_id()
    ranged = (df.repartitionByRange(parts, *order)
                .sortWithinPartitions(*order)
                .withColumn("_part", part_id)
                .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part_id.cast("long"), 33))
                .checkpoint(eager=True))
    counts = sorted((r["_part"], r["_n"]) for r in
                    ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    if not offsets:
        return ranged.withColumn(id_col, F.lit(None).cast("long")).drop("_part", "_pos")
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    return (ranged.join(F.broadcast(offset_df), "_part")
                  .withColumn(id_col, F.lit(base) + F.col("_offset") + F.col("_pos") + 1)
                  .drop("_part", "_pos", "_offset"))


def running_max_before(df: DataFrame, order: str, value: str, initial: dt.datetime | None, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` of all rows before each row in ``order``, and ``initial``.

    The same range-partitioned scan as ``dense_ids``: per-range maxima (one row
    per partition) give each range its carry-in, and a window within each
    range adds the running part; no window spans the whole table.
    """
    spark = df.sparkSession
    scratch_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (df.repartitionByRange(parts, order).sortWithinPartitions(order)
                .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    maxima = sorted((r["_part"], r["_m"]) for r in ranged.groupBy("_part").agg(F.max(value).alias("_m")).collect())
    carries, running = [], initial
    for part, m in maxima:
        carries.append((part, running))
        if m is not None and (running is None or m > running):
            running = m
    if not carries:
        return ranged.withColumn(out, F.lit(None).cast("timestamp")).drop("_part")
    carry_df = spark.createDataFrame(carries, "_part int, _carry timestamp")
    before = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(carry_df), "_part")
                  .withColumn(out, F.greatest(F.max(value).over(before), F.col("_carry")))
                  .drop("_part", "_carry"))
