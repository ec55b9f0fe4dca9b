"""Picking few rows out of many by key without shuffling the many.

The wanted keys set bits in a filter of fixed size that every task gets. Rows whose bit is not set
are surely not wanted, and stay where they are; only the rest meets the wanted keys in a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has 64 bits in each of so many rows of two integers, so its broadcast takes some 20 MB at most. When
#: there are so many wanted keys that it fills up, more rows are shuffled and the result stays the same.
WORDS = 1 << 19


def _flagged(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """The rows with _sieve_hit: whether their key may be among those of the one-column table."""
    def place(k: Column) -> Column:
        return F.pmod(k, F.lit(WORDS))

    def bit(k: Column) -> Column:
        return F.pmod(F.shiftright(k, 24), F.lit(64)).cast("int")

    own = F.col(wanted.columns[0])
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit(own))
    bits = wanted.groupBy(place(own).alias("_sieve_word")).agg(F.bit_or(one).alias("_sieve_bits"))
    hit = F.call_function("shiftright", F.col("_sieve_bits"), bit(key)).bitwiseAND(F.lit(1)) == 1
    return (rows.join(F.broadcast(bits), place(key) == F.col("_sieve_word"), "left")
                .withColumn("_sieve_hit", F.coalesce(hit, F.lit(False))).drop("_sieve_word", "_sieve_bits"))


def possible(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """The rows whose 64-bit hash ``key`` may be in the one-column table ``wanted``."""
    return _flagged(rows, key, wanted).where("_sieve_hit").drop("_sieve_hit")


def without(rows: DataFrame, key: Column, unwanted: DataFrame) -> DataFrame:
    """The rows whose 64-bit hash ``key`` is not in the one-column table ``unwanted``; rows with a null key stay."""
    flagged = _flagged(rows, key, unwanted)
    rest = flagged.where("_sieve_hit").drop("_sieve_hit").join(unwanted.toDF("_sieve_key"), key == F.col("_sieve_key"), "left_anti")
    return flagged.where("NOT _sieve_hit").drop("_sieve_hit").union(rest)
