"""Raw request feeds: repeated deliveries removed, malformed requests quarantined.

Values pass through unchanged (no trimming or case change); only ts is
truncated to whole seconds. Whether ids and streets exist is judged by the
write jobs, not here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.sources.register import distinct_requests


def _with_reason(df: DataFrame, reason: F.Column) -> DataFrame:
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def ingest_session_log(feed: DataFrame) -> DataFrame:
    r = distinct_requests(feed)
    reason = (F.when(~F.coalesce(F.col("kind").isin("start", "stop"), F.lit(False)), "bad_kind")
               .when(F.col("plate_number").isNull(), "missing_plate")
               .when((F.col("kind") == "start") & F.col("street").isNull(), "missing_street"))
    return _with_reason(r, reason).select("request_id", "ts", "kind", "plate_number", "street", "valid", "reason")


def ingest_patrol_checks(feed: DataFrame) -> DataFrame:
    r = distinct_requests(feed)
    reason = (F.when(F.col("plate_number").isNull(), "missing_plate")
               .when(F.col("street").isNull(), "missing_street"))
    return _with_reason(r, reason).select("request_id", "ts", "officer_id", "plate_number", "street", "valid",
                                          "reason")


def ingest_fine_requests(feed: DataFrame) -> DataFrame:
    r = distinct_requests(feed)
    issue, pay = F.col("kind") == "issue", F.col("kind") == "pay"
    reason = (F.when(~F.coalesce(F.col("kind").isin("issue", "pay"), F.lit(False)), "bad_kind")
               .when(F.col("plate_number").isNull(), "missing_plate")
               .when(issue & F.col("officer_id").isNull(), "missing_officer")
               .when(issue & F.col("street_name").isNull(), "missing_street")
               .when(pay & F.col("fine_id").isNull(), "missing_fine_id"))
    return _with_reason(r, reason).select("request_id", "ts", "kind", "officer_id", "plate_number", "street_name",
                                          "fine_id", "valid", "reason")


def registry_kinds(requests: DataFrame) -> DataFrame:
    """Per kind as written: distinct requests and the first and last ts."""
    return requests.groupBy("kind").agg(F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_ts"),
                                        F.max("ts").alias("last_ts"))
