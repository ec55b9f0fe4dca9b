"""Approximate reports: distinct counts, quantiles and heavy hitters.

The sketches are Spark's own mergeable aggregates (HyperLogLog++ and the
Greenwald-Khanna quantile summary), so each task builds a partial sketch and
only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.timecols import event_day
from kerbside.operators.lookups import with_zone
from kerbside.sources.register import Register

# HyperLogLog++ relative standard deviation: about 1 %, so 95 % of estimates
# fall within 2 % and practically all within 5 %.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_plates_per_zone_day(checks: DataFrame, register: Register) -> DataFrame:
    zoned = with_zone(checks.select("request_id", "ts", "plate_number", "street"), register)
    return (zoned.where(F.col("zone_id").isNotNull() & F.col("plate_number").isNotNull())
                 .groupBy("zone_id", event_day(F.col("ts")).alias("check_day"))
                 .agg(F.approx_count_distinct("plate_number", DISTINCT_RSD).alias("distinct_plates")))


def approx_payment_delay_quantiles(register: Register) -> DataFrame:
    paid = register.issued_fines.where((F.col("already_paid") == "YES") & F.col("fine_date").isNotNull()
                                       & F.col("payment_date").isNotNull())
    delay = (F.unix_micros(F.col("payment_date")) - F.unix_micros(F.col("fine_date"))) / F.lit(86_400_000_000.0)
    zoned = with_zone(paid, register, "street_name").withColumn("delay_days", delay)
    q = F.percentile_approx("delay_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (zoned.groupBy("zone_id").agg(F.count(F.lit(1)).alias("paid_fines"), q.alias("_q"))
                 .select("zone_id", "paid_fines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                         F.col("_q")[2].alias("p99")))


def top_streets_by_checks(checks: DataFrame, share: float = 0.01) -> DataFrame:
    """Streets carrying at least ``share`` of all checks with a street, with exact counts.

    Counting per street is a map-side combined aggregate (one row per street
    per task), so exact counts cost no more than a sketch here; the total is
    one scalar.
    """
    with_street = checks.where(F.col("street").isNotNull())
    counts = with_street.groupBy("street").agg(F.count(F.lit(1)).alias("checks"))
    total = with_street.count()
    return counts.where(F.col("checks") >= F.lit(share * total))
