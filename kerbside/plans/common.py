"""Shared steps of the jobs: reading, writing outputs, reporting instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kerbside.session import new_output_dir
from kerbside.sources.register import Register, distinct_requests, load_feed, load_register

# Reporting instants of the scheduled reports.
REPORT_AS_OF = dt.datetime(2024, 2, 10, 12, 0, 0)
MONTH_AS_OF = dt.datetime(2024, 1, 10, 12, 0, 0)
EXPORT_AS_OF = dt.datetime(2024, 1, 15, 0, 0, 0)
PERMIT_DAY = dt.date(2024, 2, 1)
SUMMER_START, SUMMER_END = dt.date(2023, 6, 1), dt.date(2023, 9, 1)


def register(spark: SparkSession, base: str) -> Register:
    return load_register(spark, base)


def requests(spark: SparkSession, base: str, feed: str, kind: str | None = None) -> DataFrame:
    """Distinct requests of a feed (one row per request_id), optionally of one kind."""
    df = load_feed(spark, base, feed)
    return distinct_requests(df.where(df["kind"] == kind) if kind is not None else df)


class Outputs:
    """A new folder for one run of a job; each written table is read back from it."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_output_dir(spark, job)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))
